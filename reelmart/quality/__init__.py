"""Data quality checks for each layer: the raw feed, the bronze loads and the gold tables."""
