"""Exceptions that fail a job."""


class InputError(ValueError):
    """Raised when an input is missing or invalid."""


class DataQualityError(RuntimeError):
    """Raised when a required data quality check fails."""
