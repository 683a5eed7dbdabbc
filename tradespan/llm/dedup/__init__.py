"""Similarity joins for clustering near-duplicate texts and vectors."""
