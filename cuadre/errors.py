"""Exceptions raised when invalid data causes a job to fail."""


class CuadreError(Exception):
    """Base class for data errors."""


class LoadFailedError(CuadreError):
    """Raised when more than half of the entities finish a bronze load with a failed listing."""


class IntegrityError(CuadreError):
    """Raised when a built table violates a declared key constraint."""


class MalformedLinesError(CuadreError):
    """Raised when a strict build encounters line arrays or amounts that cannot be parsed."""
