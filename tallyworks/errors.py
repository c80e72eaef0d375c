"""Exceptions that abort a job."""


class TallyworksError(Exception):
    """Base class for all errors raised by this package."""


class MissingTableError(TallyworksError):
    """A table does not exist, or its last write did not complete."""


class DataQualityError(TallyworksError):
    """The input violates a data quality rule enforced by the job."""


class ConfigurationError(TallyworksError):
    """An invalid setting or argument prevents the job from running."""
