"""Range pruning for selective joins, such as to each ticker's latest days, without shuffling the whole table.

The leading key columns are hashed into buckets, and each bucket records the min and max of the last key column.
These ranges are small enough to broadcast for any number of keys. A hash collision only widens a range, so no
match is lost.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 2**20


def filter_by_key_ranges(
    rows: DataFrame, keys: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows that may match `keys`, without shuffling `rows`. May include false positives, but keeps every match."""
    return _with_in_range_flag(rows, keys, key).filter("_in_range").drop("_in_range")


def range_pruned_join(
    rows: DataFrame, other: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Compute `rows.join(other, key, how)` for a left or anti join without shuffling out-of-range rows.

    Both sides are evaluated twice, so they should be stored or materialized.
    """
    flagged = _with_in_range_flag(rows, other, key)
    joined = flagged.filter("_in_range").join(other, list(key), how)
    return joined.unionByName(
        flagged.filter("NOT _in_range"), allowMissingColumns=True
    ).drop("_in_range")


def _with_in_range_flag(
    rows: DataFrame, keys: DataFrame, key: Sequence[str]
) -> DataFrame:
    *leading_cols, range_col = key
    bucket_expr = (
        f"xxhash64({', '.join(leading_cols or key)}) & {BUCKETS - 1} AS _bucket"
    )
    ranges = keys.groupBy(F.expr(bucket_expr)).agg(
        F.min(range_col).alias("_low"), F.max(range_col).alias("_high")
    )
    joined = rows.selectExpr("*", bucket_expr).join(
        F.broadcast(ranges), "_bucket", "left"
    )
    return joined.selectExpr(
        *rows.columns, f"({range_col} BETWEEN _low AND _high) IS TRUE AS _in_range"
    )
