"""Exceptions that fail a job when its input does not match expectations."""


class BadRecordsError(ValueError):
    """The input contains invalid records and no quarantine directory is configured."""


class SchemaMismatchError(ValueError):
    """A stored log's field names or types do not match its declared schema."""


class CheckpointMismatchError(ValueError):
    """The output was not written with the given checkpoint directory, so resuming would lose or duplicate rows."""


class BatchConflictError(RuntimeError):
    """Another writer has already committed a batch with the same batch ID."""


class ConvergenceError(RuntimeError):
    """A model did not converge within the maximum number of iterations."""


class OffsetOutOfOrderError(ValueError):
    """A stream delivered offsets lower than those the job has already processed."""
