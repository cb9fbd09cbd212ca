"""Exception types for load failures."""


class LoadError(Exception):
    """Base class for all errors explicitly raised by this library."""


class SpecError(LoadError, ValueError):
    """A job spec is invalid. ``problem`` is a short code identifying the invalid setting."""

    def __init__(self, problem: str, message: str):
        super().__init__(message)
        self.problem = problem


class SchemaError(LoadError, ValueError):
    """A schema file is invalid, or a batch's columns do not match the target table."""


class CheckpointError(LoadError):
    """A stored checkpoint is unreadable or no longer compatible with its source."""


class MergeError(LoadError):
    """A merge is malformed, references the wrong table or matches a row more than once."""


class TableError(LoadError):
    """A table or table version is missing, or unexpectedly already exists."""


class CommitConflict(LoadError):
    """A concurrent writer committed first, and the write cannot be retried safely."""
