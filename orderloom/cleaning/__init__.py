"""Cleaning rules for each source table, and denormalized tables built from the cleaned data."""
