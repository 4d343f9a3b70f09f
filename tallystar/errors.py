"""Errors raised when data must not be loaded."""


class DataQualityError(ValueError):
    """A validation rule, constraint or post-load check failed. Previously published data is unaffected."""
