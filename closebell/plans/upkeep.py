"""Maintenance for a store with many incremental writes: compaction and listing of unused folders."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from closebell.catalog import TABLES_BY_NAME
from closebell.plans.price_history import RECENT_DATES, recent_dates
from closebell.sinks.store import Store
from closebell.tables import PRICES, Table

_PATHS = Table("paths", {"path": "string"})


def compact_tables(
    store: Store, tables: Iterable[Table] = TABLES_BY_NAME.values()
) -> None:
    """Rewrite tables into one folder of evenly sized files per partition, without changing any rows.

    Patches are merged into the data, and the tables no longer depend on the folder they were seeded from.
    """
    with store.changes() as changes:
        for table in filter(store.has, tables):
            if table is not RECENT_DATES:
                changes.replace(table, store.read(table).hint("rebalance"))
            if table is PRICES:
                changes.replace(RECENT_DATES, recent_dates(store.read(PRICES)))


def unused_folders(spark: SparkSession, store_dir: str) -> DataFrame:
    """List the folders that the latest commit does not reference: replaced data and output of aborted runs.

    They are safe to delete once no job is writing and nothing reads an older commit, including
    stores seeded from this one.
    """
    store = Store(spark, store_dir)
    in_use, folder, unused = store.folders_in_use(), store.folder, []
    for table_name in TABLES_BY_NAME:
        for write_dir in folder.children(table_name):
            rel_path = f"{table_name}/{write_dir}"
            partitions = {
                f"{rel_path}/{child}"
                for child in folder.children(rel_path)
                if "=" in child
            }
            unused += (
                partitions - in_use if partitions & in_use else {rel_path} - in_use
            )
    return _PATHS.rows(
        spark, [{"path": folder.path(rel_path)} for rel_path in sorted(unused)]
    )
