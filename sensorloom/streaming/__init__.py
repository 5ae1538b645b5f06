"""Structured Streaming jobs. All resume from checkpoints without data loss or duplicates."""
