"""Exceptions for expected job failures, so callers can distinguish them from crashes."""


class JobError(Exception):
    """Raised when a job cannot continue because of its input or configuration."""


class MissingInputError(JobError):
    """Raised when an input table or directory does not exist."""


class IntegrityError(JobError):
    """Raised when rows violate a key or format constraint that the job was asked to enforce."""


class TooFewRowsError(JobError):
    """Raised when there are too few reports to fit a meaningful model."""
