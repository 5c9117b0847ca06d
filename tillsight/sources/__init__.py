"""Readers and writers for the raw and published tables."""
