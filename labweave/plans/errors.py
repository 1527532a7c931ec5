"""Errors raised by validating jobs."""


class ValidationError(ValueError):
    """A dataset failed a check that must pass before it is written."""
