"""Data quality profiling and audits for the raw exports."""
