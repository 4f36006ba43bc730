"""Sinks for tables and job state, designed so that an interrupted job can be safely rerun."""
