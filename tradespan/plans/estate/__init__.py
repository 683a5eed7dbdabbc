"""Estate-wide and per-shop reports."""
