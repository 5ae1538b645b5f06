"""Geospatial analysis of sensor locations."""
