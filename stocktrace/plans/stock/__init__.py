"""Stock levels, receipts and reorder recommendations."""
