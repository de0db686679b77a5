"""Exceptions raised by Quayline jobs."""


class QuaylineError(Exception):
    """Base class for all exceptions in this library."""


class ConfigError(QuaylineError, ValueError):
    """A config or argument is invalid."""


class ColumnMismatchError(QuaylineError):
    """The data's columns do not match the entity's column list."""


class RowCountMismatchError(QuaylineError):
    """Row counts differ between two steps of a job."""


class IncompleteRunError(QuaylineError):
    """The requested run has not finished landing."""


class StaleRunError(QuaylineError):
    """A run was retried after other runs had changed the target's watermark."""


class TableNotFoundError(QuaylineError, LookupError):
    """The requested table does not exist in the warehouse."""


class CommitConflictError(QuaylineError):
    """The warehouse does not match the commit's expected base state, so nothing was committed."""


class StepFailedError(QuaylineError):
    """A configured SQL step failed, and the remaining steps were skipped."""


class HealthCheckError(QuaylineError):
    """A health check raised alarms and was configured to fail on them."""
