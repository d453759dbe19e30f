"""Approximate aggregations with documented error bounds."""
