"""Reports on closure durations, overlapping closures and post-closure activity."""
