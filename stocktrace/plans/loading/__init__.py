"""Generating, loading and overwriting the five business tables."""
