"""Exceptions raised by tunefold jobs."""


class TunefoldError(Exception):
    """Base class for all tunefold exceptions."""


class SchemaError(TunefoldError):
    """Raised when an input column is missing or has the wrong type."""


class OutputExistsError(TunefoldError):
    """Raised when a write would overwrite existing output."""


class UnknownKeyError(TunefoldError):
    """Raised when strict encoding encounters a key that is null or missing from its dictionary."""


class ModelNotFoundError(TunefoldError):
    """Raised when a model does not exist or was only partially saved."""


class ResumeMismatchError(TunefoldError):
    """Raised when an output folder contains completed results from different inputs or parameters."""


class UnsolvableFitError(TunefoldError):
    """Raised when the least-squares systems of a fit have no unique solution."""
