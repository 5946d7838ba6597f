"""Exceptions raised by jobs."""

from collections.abc import Iterable


class CytocohortError(Exception):
    """Base class for the errors raised by this library."""


class MissingInputError(CytocohortError, FileNotFoundError):
    """An input path, a store or a table doesn't exist."""


class MissingColumnsError(CytocohortError, ValueError):
    """An input is missing required columns."""

    def __init__(self, columns: Iterable[str]):
        self.columns = sorted(columns)
        super().__init__(f"Required columns are absent: {', '.join(self.columns)}")


class IntegrityError(CytocohortError):
    """Newly written tables violate the store's integrity constraints and were not published."""


class ConcurrentWriteError(CytocohortError):
    """Another job published to the same location first."""


class UnknownResultError(CytocohortError, LookupError):
    """No published result has the requested name."""


class ModelFitError(CytocohortError):
    """A model can't be fitted to the given data."""
