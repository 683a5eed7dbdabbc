"""Data quality checks for the feeds and the manually maintained period table."""
