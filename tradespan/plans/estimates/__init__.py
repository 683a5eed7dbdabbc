"""Estimates computed from compact summaries and samples of the data."""
