"""Shared utilities for corpus operators: document keys, word hashing, batching and tiling."""
