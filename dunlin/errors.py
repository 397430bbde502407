"""Errors raised by the jobs."""


class InputError(ValueError):
    """Raised to fail a job when its input violates a constraint required for correct results."""
