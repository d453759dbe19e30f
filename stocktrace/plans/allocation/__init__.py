"""Proposals for allocating limited stock to orders."""
