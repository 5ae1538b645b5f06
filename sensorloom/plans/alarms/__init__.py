"""Alarm analyses: counts, durations, co-occurrence and root causes."""
