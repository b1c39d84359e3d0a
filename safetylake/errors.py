"""Exceptions for job failures caused by data or stored state rather than by bugs."""


class SafetyLakeError(Exception):
    """Base class for the library's expected errors."""


class InvalidInputError(SafetyLakeError, ValueError):
    """An input is missing required rows or columns, or violates a uniqueness constraint."""


class QualityGateError(SafetyLakeError):
    """A refresh exceeded the maximum allowed collision reject rate."""


class LoadMismatchError(SafetyLakeError):
    """The loaded warehouse does not match the run's output, or contains orphaned foreign keys."""


class NotPublishedError(SafetyLakeError, LookupError):
    """The requested table, warehouse, champion, model version or report has not been published yet."""
