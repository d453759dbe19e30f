"""Data quality validation, diagnostics and quarantine."""
