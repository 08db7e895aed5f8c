"""Exceptions raised by jobs. Their class names are recorded in the error log as `error_type`."""


class DataRejected(Exception):
    """The input is invalid and cannot be loaded. Retrying with the same input would fail again."""


class RosterParseError(DataRejected):
    """The latest roster page for an index has no table with a Symbol column."""


class UnreadableDate(DataRejected):
    """A bar with no missing values has a date that cannot be parsed."""


class MissingColumn(DataRejected):
    """A DataFrame or file is missing a required column."""


class ConstraintViolation(DataRejected):
    """Rows violate a constraint of the target table."""


class ConcurrentWriteError(Exception):
    """Another writer modified a table after this writer read it."""

    def __init__(self, *changed_tables: str):
        super().__init__(
            f"another writer has changed {', '.join(changed_tables)}; run the job again"
        )
        self.changed = set(changed_tables)
