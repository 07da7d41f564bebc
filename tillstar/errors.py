"""Exceptions that callers can handle separately from Spark errors."""


class VerificationError(RuntimeError):
    """A table failed a validation check required for publishing."""


class WarehouseError(RuntimeError):
    """The warehouse is in an invalid state for the requested operation."""


class ConfigurationError(RuntimeError):
    """The Spark session is missing a setting required to run the job on a cluster."""
