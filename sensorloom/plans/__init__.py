"""Analyses that read stored tables and return a result, grouped by subject."""
