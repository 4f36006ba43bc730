"""Batch jobs that take paths, orchestrate the other packages and write the results."""
