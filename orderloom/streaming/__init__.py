"""Structured Streaming jobs that process all available data, write the result and stop."""
