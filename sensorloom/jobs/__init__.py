"""Batch jobs that load, maintain and publish stored tables."""
