"""Parsing, merging and history tracking for raw change records."""
