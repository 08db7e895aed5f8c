"""Upserts and last-write-wins deduplication."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.tables import Table


def upsert(
    stored: DataFrame, batch: DataFrame, key: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Upsert `batch` into `stored` by `key`. Both sides must have unique keys.

    A batch row overwrites every column, even with nulls, except that non-null stored values in the
    `keep` columns are preserved. Rows not in the batch are unchanged.
    """
    joined = stored.alias("old").join(
        batch.withColumn("in_batch", F.lit(True)).alias("new"), list(key), "full"
    )
    merge_exprs = (
        (
            f"coalesce(old.{name}, new.{name}) AS {name}"
            if name in keep
            else f"if(in_batch, new.{name}, old.{name}) AS {name}"
        )
        for name in stored.columns
        if name not in key
    )
    return joined.selectExpr(*key, *merge_exprs)


def get_changed_rows(
    stored: DataFrame, batch: DataFrame, key: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Return only the rows that `upsert` would insert or change. `is_stored` is true for updates."""
    compare_cols = [name for name in stored.columns if name not in (*key, *keep)]
    existing = stored.select(*key, F.struct(*compare_cols, *keep).alias("old"))
    change_condition = " OR ".join(
        ["old IS NULL", *(f"NOT {name} <=> old.{name}" for name in compare_cols)]
    )
    preserved_exprs = (f"coalesce(old.{name}, {name}) AS {name}" for name in keep)
    changed = batch.join(existing, list(key), "left").filter(change_condition)
    return changed.selectExpr(
        *key, *compare_cols, *preserved_exprs, "old IS NOT NULL AS is_stored"
    )


def deduplicate_by_latest(
    df: DataFrame, key: Sequence[str], sequence_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return the row with the highest `sequence_col` for each key. Sequence values must be unique.

    Rows with a null sequence are never selected; a key with only such rows is returned with null values.
    This uses an aggregation instead of a window, so each task reduces a hot key to one row before the
    shuffle. `extra_aggs` are additional aggregates over all of the key's rows.
    """
    value_cols = [name for name in df.columns if name not in (*key, sequence_col)]
    latest_exprs = [
        f"max({sequence_col}) AS {sequence_col}",
        *(f"max_by({name}, {sequence_col}) AS {name}" for name in value_cols),
    ]
    return df.groupBy(*key).agg(*map(F.expr, latest_exprs), *extra_aggs)


def with_defaults(df: DataFrame, table: Table, now: datetime) -> DataFrame:
    """Add columns missing from `df` using the table's default values, and `now` for its timestamp column."""
    defaults = {**table.defaults, **({table.stamp: now} if table.stamp else {})}
    missing_cols = defaults.keys() - df.columns
    return df.withColumns(
        {name: F.lit(value) for name, value in defaults.items() if name in missing_cols}
    )
