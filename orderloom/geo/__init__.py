"""Geospatial analyses of customer and seller locations."""
