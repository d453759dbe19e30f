"""The shortage report and related lookups and aggregations."""
