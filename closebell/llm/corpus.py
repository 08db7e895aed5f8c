"""Corpus table reader and helpers shared by the text operators."""

import gc
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from closebell.sinks.files import escape_glob

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

Batches = Iterator[pa.RecordBatch]

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `data_dir`. The path may be a single file or a directory."""
    return spark.read.parquet(f"{escape_glob(data_dir.rstrip('/'))}/{name}.parquet")


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def or_empty(name: str) -> Column:
    """Cast a column to string and replace nulls with the empty string, keeping the column name."""
    return F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)


def sanitized_text() -> Column:
    """Make `text` safe to decode in Python by converting nulls to empty strings and replacing invalid UTF-8."""
    return F.make_valid_utf8(or_empty("text")).alias("text")


def text_digest(name: str = "text") -> Column:
    """Return a 16-byte hash of a text column for use as a join or grouping key. Nulls are treated as empty."""
    return F.unhex(F.substring(F.sha2(or_empty(name), 256), 1, 32)).alias("digest")


def map_text_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Apply `mapInArrow` to rows containing full texts while keeping memory usage low.

    Spark's default batch holds tens of megabytes of text and is copied several times on its way to Python,
    so this sets a batch size limit on the session if none is configured. Python workers are reused across
    tasks, so each task releases unused memory when it finishes.
    """

    def map_and_release(batches: Batches) -> Batches:
        yield from function(batches)
        gc.collect()
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    conf = df.sparkSession.conf
    conf.set(_MAX_BATCH_BYTES_KEY, conf.get(_MAX_BATCH_BYTES_KEY, "4m"))
    return df.mapInArrow(map_and_release, schema)
