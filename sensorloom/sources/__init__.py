"""Data sources and sinks: tables, topics, input files and scratch storage."""
