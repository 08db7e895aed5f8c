"""Read bars delivered as CSV files in folders named `landing_day=yyyy-MM-dd`."""

import csv
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from closebell.errors import MissingColumn
from closebell.functions.dates import MICROS_PER_DAY
from closebell.operators.cleaning import BAR_FIELDS, LANDED_FIELDS, PROVIDER_FIELDS
from closebell.session import materialize
from closebell.sinks.files import escape_glob
from closebell.tables import RAW_BARS, Table

DELIVERED_BARS = Table(
    "delivered_bars",
    {"ingest_seq": "long", "landing_day": "date", "ticker": "string", **BAR_FIELDS},
)

# Maps each required CSV header name to its output column name.
_REQUIRED_COLUMNS = {
    "ingest_seq": "ingest_seq",
    "ticker": "ticker",
    **dict(zip(PROVIDER_FIELDS, BAR_FIELDS)),
}

# Quoting follows RFC 4180. Spark validates each file's header against the schema, and a value
# that does not match its type fails the read instead of becoming null.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
}
_LISTING_OPTIONS = {"recursiveFileLookup": True, "pathGlobFilter": "*.csv"}

_HEADER_BYTES = 2**14


def read_bar_files(spark: SparkSession, root: str) -> DataFrame:
    """Read all `*.csv` files under `root` into one typed DataFrame, matching columns by name.

    Spark's CSV reader matches columns by position, so files are first grouped by header and each
    group is read in one scan with a schema in that column order. Extra columns are dropped, values
    are not cleaned, and a file that lacks a required column raises `MissingColumn`.
    Quoted values may span lines, so files are not splittable: deliver large days as several files.
    """
    scans = [
        _read_files_with_header(spark, header, paths)
        for header, paths in group_paths_by_header(spark, root).items()
    ]
    return reduce(DataFrame.unionByName, scans, DELIVERED_BARS.empty(spark))


def to_raw_bars(delivered_bars: DataFrame) -> DataFrame:
    """Convert delivered bars to the `RAW_BARS` schema, setting `landed_at` to midnight UTC of `landing_day`."""
    landed_at_expr = (
        f"timestamp_micros(unix_date(landing_day) * {MICROS_PER_DAY}) AS landed_at"
    )
    renamed_df = delivered_bars.withColumnsRenamed(dict(zip(BAR_FIELDS, LANDED_FIELDS)))
    return RAW_BARS.conform(
        renamed_df.selectExpr("*", "NULL AS repaired", landed_at_expr)
    )


def group_paths_by_header(spark: SparkSession, root: str) -> dict[str, list[str]]:
    """Map each distinct header to its paths: whole folders, or individual files where headers or subfolders mix."""
    files_df = _read_headers(spark, root).withColumn(
        "folder", F.regexp_replace("path", "[^/]*$", "")
    )
    groups = files_df.groupBy("folder", "header").agg(
        F.count("*").alias("files"), F.min("path").alias("example")
    )
    groups = sorted(groups.collect())
    for group in groups:
        if missing := [
            name
            for name in _REQUIRED_COLUMNS
            if name not in _parse_column_names(group.header)
        ]:
            raise MissingColumn(
                f"{group.files} files lack {', '.join(missing)}, such as {group.example}"
            )

    # In sorted order, a folder is immediately followed by its other header groups and its subfolders.
    mixed_folders = {
        group.folder
        for group, next_group in pairwise(groups)
        if next_group.folder.startswith(group.folder)
    }
    header_paths = [
        (group.header, group.folder)
        for group in groups
        if group.folder not in mixed_folders
    ]
    header_paths += (
        files_df.filter(F.col("folder").isin(mixed_folders))
        .select("header", "path")
        .collect()
    )
    paths_by_header = defaultdict(list)
    for header, path in header_paths:
        paths_by_header[header].append(unquote(path))
    return dict(paths_by_header)


def _read_headers(spark: SparkSession, root: str) -> DataFrame:
    """Return each file's `path` and `header`. Executors read only the first block if Arrow can access the file."""

    def read_first_line(path: str) -> str | None:
        try:
            filesystem, file_path = FileSystem.from_uri(path)
            with filesystem.open_input_stream(file_path) as stream:
                block = stream.read(_HEADER_BYTES)
        except (OSError, pa.ArrowException):
            return None
        lines = block.removeprefix(b"\xef\xbb\xbf").lstrip(b"\r\n").splitlines() or [
            b""
        ]
        return (
            lines[0].decode(errors="replace")
            if len(lines) > 1 or len(block) < _HEADER_BYTES
            else None
        )

    def add_header_column(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "header",
                pa.array(map(read_first_line, batch["path"].to_pylist()), pa.string()),
            )

    paths_df = (
        spark.read.format("binaryFile")
        .load(root, **_LISTING_OPTIONS)
        .selectExpr("_metadata.file_path AS path")
    )
    headers_df = materialize(
        paths_df.mapInArrow(add_header_column, "path string, header string")
    )
    if headers_df.filter("header IS NULL").isEmpty():
        return headers_df

    # Arrow could not read every header. Fall back to Spark's text reader, which cannot stop after one line.
    lines_df = spark.read.text(root, **_LISTING_OPTIONS).filter(
        "_metadata.file_block_start = 0 AND value != ''"
    )
    numbered_df = lines_df.selectExpr(
        "_metadata.file_path AS path", "value", "monotonically_increasing_id() AS line"
    )
    return materialize(
        numbered_df.groupBy("path").agg(F.min_by("value", "line").alias("header"))
    )


def _parse_column_names(header: str) -> list[str]:
    return next(csv.reader([header]))


def _read_files_with_header(
    spark: SparkSession, header: str, paths: list[str]
) -> DataFrame:
    schema = StructType()
    for name in _parse_column_names(header):
        schema.add(
            name,
            (
                DELIVERED_BARS.columns[_REQUIRED_COLUMNS[name]]
                if name in _REQUIRED_COLUMNS
                else "string"
            ),
        )
    landing_day_expr = "try_cast(regexp_extract(_metadata.file_path, '.*/landing_day=([0-9-]+)/') AS date) AS landing_day"
    df = (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, **_LISTING_OPTIONS)
        .csv(list(map(escape_glob, paths)))
    )
    return df.selectExpr(
        landing_day_expr,
        *(f"`{source}` AS {target}" for source, target in _REQUIRED_COLUMNS.items()),
    )
