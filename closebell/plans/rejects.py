"""Reject tables that quarantine invalid input rows for manual review."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from closebell.sinks.store import Changes
from closebell.tables import Partitioning, Table

logger = logging.getLogger(__name__)


def define_reject_table(
    name: str, columns: Mapping[str, str], source_key: Sequence[str] = ()
) -> Table:
    """Define a table with the given columns plus `reason`, partitioned by reason.

    If `source_key` lists the columns that identify an input row, reruns do not quarantine that row again.
    """
    key = (*source_key, "reason") if source_key else ()
    return Table(
        name,
        {**columns, "reason": "string"},
        key,
        partitioning=Partitioning("rejected_for", "reason"),
    )


def quarantine_rows(changes: Changes, table: Table, df: DataFrame) -> None:
    """Append rows with a non-null `reason` to a reject table and log a warning listing the reasons."""

    def log_reasons(reasons: list[str]) -> None:
        if reasons:
            logger.warning(
                "rows were set aside in %s for: %s", table.name, ", ".join(reasons)
            )

    changes.append_new(table, df.filter("reason IS NOT NULL"), on_written=log_reasons)
