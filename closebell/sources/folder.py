"""Read tables stored in a folder as `<name>.parquet`, either a single file or a directory."""

from pyspark.sql import DataFrame, SparkSession

from closebell.sinks.store import Store
from closebell.tables import Table


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table with its declared schema, avoiding schema inference.

    If the folder is also a store that contains the table, its latest commit is read instead.
    """
    store = Store(spark, folder)
    return (
        store.read(table)
        if store.has(table)
        else store.read_files(table, table.file_name)
    )


def stream_table(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream, with at most `files_per_batch` files per micro-batch."""
    reader = spark.readStream.schema(table.ddl)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a directory or a glob. This glob matches the table as either a file or a directory.
    return reader.parquet(f"{folder.rstrip('/')}/{{{table.file_name}}}")
