"""Skew-aware joins to a lookup table that has one or a few rows per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.session import materialize
from closebell.tables import COMPANY, Table

BROADCAST_BYTES = 32 * 2**20

# Estimated size of one value in a broadcast table, excluding string contents.
_BYTES_PER_VALUE = 16

# Keys with more than ROWS_PER_SPLIT rows are hot. The MAX_HOT_KEYS most frequent are salted here and
# the rest are left to Spark's adaptive skew join; none of those holds over 1 / MAX_HOT_KEYS of all rows.
ROWS_PER_SPLIT = 250_000
MAX_HOT_KEYS = 10_000


def broadcast_if_small(tickers: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint if `count` company tickers, with a date or two each, fit the broadcast limit.

    Spark cannot estimate the size of a materialized result on its own.
    """
    return F.broadcast(tickers) if can_broadcast_tickers(count) else tickers


def can_broadcast_tickers(count: int) -> bool:
    """Return whether `broadcast_if_small` would broadcast `count` tickers."""
    return (
        count * (2 * _BYTES_PER_VALUE + 4 * COMPANY.max_lengths["ticker"])
        <= BROADCAST_BYTES
    )


def can_broadcast_rows(count: int, table: Table) -> bool:
    """Return whether `count` rows of a flat table fit the broadcast limit at their declared maximum lengths."""
    string_lengths = [
        table.max_lengths.get(name, BROADCAST_BYTES)
        for name, dtype in table.columns.items()
        if dtype == "string"
    ]
    return (
        count * (_BYTES_PER_VALUE * len(table.columns) + 4 * sum(string_lengths))
        <= BROADCAST_BYTES
    )


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Compute a skew-aware `rows.join(lookup_df, key, how)` for an inner, left, semi or anti join.

    `lookup_df` is scanned to estimate its size, so it should be cheap to evaluate and contain only the
    required flat columns. If it is small, it is broadcast. Otherwise the rows of each hot key are salted
    with the hash of `spread_by`, an expression that varies within a key, and only those keys are
    replicated in `lookup_df`.
    """
    if _fits_broadcast(lookup_df):
        return rows.join(F.broadcast(lookup_df), list(key), how)

    # Match keys by hash so that null can also be a hot key.
    key_hash = f"xxhash64({', '.join(key)}) AS _key"
    hot_keys = (
        rows.groupBy(F.expr(key_hash)).count().filter(f"count > {ROWS_PER_SPLIT}")
    )
    top_hot_keys = hot_keys.orderBy(F.desc("count")).limit(MAX_HOT_KEYS)
    split_counts = F.broadcast(
        materialize(
            top_hot_keys.selectExpr(
                "_key", f"ceil(count / {ROWS_PER_SPLIT}) AS _splits"
            )
        )
    )

    def with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined = (
            df.selectExpr("*", key_hash)
            .join(split_counts, "_key", "left")
            .fillna({"_splits": 1})
        )
        return joined.selectExpr(*df.columns, f"{salt_expr} AS _salt")

    salted = with_salt(rows, f"pmod(xxhash64({spread_by}), _splits)")
    return salted.join(
        with_salt(lookup_df, "explode(sequence(0L, _splits - 1))"), [*key, "_salt"], how
    ).drop("_salt")


def _fits_broadcast(df: DataFrame) -> bool:
    variable_length_cols = [
        name for name, dtype in df.dtypes if dtype in ("string", "binary")
    ]
    length_exprs = [
        f"coalesce(octet_length({name}), 0)" for name in variable_length_cols
    ]
    row_bytes = " + ".join([f"{_BYTES_PER_VALUE * len(df.columns)}L", *length_exprs])
    return df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0] <= BROADCAST_BYTES
