"""Data-related exceptions raised by this library, as distinct from Spark's own errors."""


class InvalidLedgerError(ValueError):
    """Raised when a ledger is empty, is missing a field or contains unparseable values."""


class InvalidDirectoryError(ValueError):
    """Raised when a directory cannot be used as the requested input or output location."""


class ReconciliationError(RuntimeError):
    """Raised when a job's outputs do not reconcile with its input."""
