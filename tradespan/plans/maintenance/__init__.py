"""Maintenance of the stored dimension for late-arriving and corrected data."""
