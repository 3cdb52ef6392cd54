"""Exceptions for errors that the user can fix."""


class InputError(ValueError):
    """Raised when an input is unusable; the message identifies the input and the problem."""


class RejectedLinesError(InputError):
    """Raised in strict mode when sale lines cannot be parsed."""
