"""Errors that a caller may want to handle."""


class TallyhouseError(Exception):
    """Base class of this library's errors."""


class DataValidationError(TallyhouseError):
    """Raised when data violates a rule that the job was asked to enforce."""


class TargetExistsError(TallyhouseError):
    """Raised when a job would replace existing data and overwriting is not enabled."""


class MissingTableError(TallyhouseError):
    """Raised when a requested table has never been written."""


class IncompleteBuildError(TallyhouseError):
    """Raised when a warehouse contains tables from two different builds, whose keys are incompatible."""
