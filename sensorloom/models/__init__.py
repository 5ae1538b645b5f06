"""Models trained on sensor readings and persisted for scoring new data."""
