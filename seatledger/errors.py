"""Custom exceptions raised by the library."""


class InputError(ValueError):
    """Raised when an input is invalid, before the failing step has written anything."""


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer modified the table first. The job is safe to retry."""
