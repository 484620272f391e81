"""Exceptions for invalid or missing data and commit conflicts."""


class DataError(Exception):
    """Base class for non-retryable data errors: the same input will fail again."""


class EmptyExtract(DataError):
    """The extract returned no records for any channel."""


class RawDateNotFound(DataError, FileNotFoundError):
    """The raw archive has no file for the date."""


class TableNotFound(DataError, LookupError):
    """The table does not exist in the store."""


class ConstraintViolation(DataError):
    """Rows to be written violate a uniqueness, foreign key or not-null constraint."""


class RowsRejected(DataError):
    """A strict merge encountered rows that failed validation."""


class QualityGateFailed(DataError):
    """Quality checks could not be evaluated (`errors`) or did not pass (`failures`).

    `values` holds the measured value of every check.
    """

    def __init__(
        self, errors: list[str], failures: list[str], values: dict[str, float | None]
    ):
        super().__init__(errors, failures, values)
        self.errors = errors
        self.failures = failures
        self.values = values

    def __str__(self) -> str:
        sections = (("faulty checks", self.errors), ("failed checks", self.failures))
        return "; ".join(
            f"{label}: {', '.join(check_names)}"
            for label, check_names in sections
            if check_names
        )


class ConcurrentCommit(Exception):
    """Another writer modified the store after this writer opened it."""
