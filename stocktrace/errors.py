"""Exceptions that callers are expected to handle."""


class StocktraceError(Exception):
    """Base class for all stocktrace exceptions."""


class WriteRejectedError(StocktraceError):
    """A safety check rejected a write before any data was modified."""


class InvalidDataError(StocktraceError):
    """The data violates a declared type or a business rule."""


class VerificationError(StocktraceError):
    """Stored data or an answer does not match the expected result."""
