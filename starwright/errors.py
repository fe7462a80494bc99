"""Exceptions for data errors, as opposed to cluster failures."""


class DataQualityError(ValueError):
    """Raised when data violates a rule that the job enforces. None of the job's writes are committed."""
