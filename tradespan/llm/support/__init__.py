"""Utilities shared by multiple operators."""
