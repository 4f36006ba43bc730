"""Schemas and readers for the raw marketplace exports."""
