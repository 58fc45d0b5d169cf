"""Exception raised by jobs on invalid input."""


class InputError(ValueError):
    """Raised when an input is missing, malformed, or too small or too large for the job."""
