"""Fault injection helpers for store writes."""

from itertools import count

from closebell.sinks.store import Store
from closebell.tables import Table


class SimulatedCrash(BaseException):
    """Simulates a process crash. Extends BaseException so that job error handlers do not catch it."""


def inject_write_failure(
    store: Store, target_table: Table, error: BaseException, after: int = 0
) -> None:
    """Allow the first `after` writes to `target_table`, then raise `error` on every subsequent write to it."""
    original_write_files = store.write_files
    write_counter = count()

    def failing_write_files(table, df):
        if table is target_table and next(write_counter) >= after:
            raise error
        return original_write_files(table, df)

    store.write_files = failing_write_files
