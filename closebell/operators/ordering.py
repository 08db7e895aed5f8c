"""Skew-aware row numbers, lags and running aggregates, for groups too large for a single window partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebell.session import materialize

# Up to this many rows can be processed in a single task.
ROWS_PER_TASK = 2**16

# Positions are split into one block per shuffle partition, up to this limit.
_MAX_BLOCKS = 8192

# Hash buckets per shuffle partition for counting groups. Keeps a typical bucket well below the hot threshold.
_BUCKETS_PER_TASK = 16

# monotonically_increasing_id stores the row counter in this many low bits, with the partition ID above them.
_ROW_COUNTER_BITS = 33

# SQL templates that combine a range's running aggregate with the aggregate of all preceding ranges.
_CARRY_OVER_EXPRS = {
    "sum": "coalesce(_before_{0}, 0) + {0}",
    "min": "least(_before_{0}, {0})",
}


def with_global_row_number(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    after: int = 0,
    count: int | None = None,
) -> DataFrame:
    """Add consecutive row numbers in `order_by` order, starting at `after` + 1.

    Rows are range-partitioned and numbered within each partition. Only one offset per partition is
    computed centrally and broadcast. Range boundaries are sampled, so a checkpoint keeps them stable.
    If the row `count` is known and small, a single task numbers all rows.
    """
    if count is not None and count <= ROWS_PER_TASK:
        return df.withColumn(
            output_col,
            F.row_number().over(Window.orderBy(*order_by)).cast("long") + after,
        )
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = materialize(
        sorted_df.withColumn("_place", F.monotonically_increasing_id())
    ).selectExpr("*", f"shiftright(_place, {_ROW_COUNTER_BITS}) AS _range")
    partition_sizes = indexed.groupBy("_range").count()
    offsets = partition_sizes.selectExpr(
        "_range", "sum(count) OVER (ORDER BY _range) - count AS _offset"
    )
    row_number_expr = (
        f"{after} + _offset + _place % {2**_ROW_COUNTER_BITS} + 1 AS {output_col}"
    )
    return indexed.join(F.broadcast(offsets), "_range").selectExpr(
        *df.columns, row_number_expr
    )


def hot_group_condition(df: DataFrame, group_cols: Sequence[str]) -> str:
    """Build a SQL condition that matches groups with more than half the rows of an average shuffle partition.

    Only counts per hash bucket are shuffled, so the condition also matches smaller groups in a hot bucket.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_expr = (
        f"pmod(xxhash64({', '.join(group_cols)}), {_BUCKETS_PER_TASK * num_partitions})"
    )
    bucket_sizes = dict(df.groupBy(F.expr(bucket_expr)).count().collect())
    avg_partition_size = sum(bucket_sizes.values()) / num_partitions
    hot_buckets = ", ".join(
        str(bucket)
        for bucket, size in sorted(bucket_sizes.items())
        if size > avg_partition_size / 2
    )
    return f"{bucket_expr} IN ({hot_buckets})" if hot_buckets else "false"


def with_group_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    position: str,
    output_col: str,
    is_hot: str = "true",
) -> DataFrame:
    """Number each group's rows from 1, ordered by `position`, an integer that is unique within the group.

    Each block of positions is numbered independently, then offset by the sizes of the preceding blocks.
    Groups that do not match `is_hot`, a SQL condition such as `hot_group_condition` returns, use a single block.
    """
    blocked = _with_block_id(df, position, is_hot)
    block_key = [*group_cols, "_block"]
    preceding_blocks = (
        Window.partitionBy(*group_cols)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        blocked.filter(is_hot)
        .groupBy(*block_key)
        .count()
        .select(*block_key, F.sum("count").over(preceding_blocks).alias("_offset"))
    )
    numbered = blocked.withColumn(
        "_number", F.row_number().over(Window.partitionBy(*block_key).orderBy(position))
    )
    return numbered.join(offsets.filter("_offset > 0"), block_key, "left").selectExpr(
        *df.columns, f"coalesce(_offset, 0) + _number AS {output_col}"
    )


def with_lag(
    df: DataFrame,
    group_cols: Sequence[str],
    position: str,
    value_col: str,
    output_col: str,
    is_hot: str = "true",
) -> DataFrame:
    """Add the previous row's `value_col` within each group, ordered by `position`; null on a group's first row.

    `position` is an integer expression that is unique within the group; negate it to compute a lead.
    The lag is computed within each block. Only the first row of each block needs a second window, to get
    the last value of the previous block. In small groups that would be most rows, so groups that do not
    match `is_hot`, a SQL condition such as `hot_group_condition` returns, use one plain window instead.
    """
    group_window = Window.partitionBy(*group_cols).orderBy(F.expr(position))
    non_hot_rows = df.filter(f"NOT ({is_hot})").withColumn(
        output_col, F.lag(value_col).over(group_window)
    )
    block_window = Window.partitionBy(*group_cols, "_block").orderBy(F.expr(position))
    full_block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    hot_rows = _with_block_id(df.filter(is_hot), position).withColumns(
        {
            output_col: F.lag(value_col).over(block_window),
            "_number": F.row_number().over(block_window),
            "_last": F.last(value_col).over(full_block_window),
        }
    )
    previous_block_value = F.lag("_last").over(
        Window.partitionBy(*group_cols).orderBy("_block")
    )
    first_rows = hot_rows.filter("_number = 1").withColumn(
        output_col, previous_block_value
    )
    return (
        hot_rows.filter("_number > 1")
        .unionByName(first_rows)
        .select(*df.columns, output_col)
        .unionByName(non_hot_rows)
    )


def with_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, tuple[str, str]],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add running aggregates per group. `aggregates` maps each output column to ("sum" or "min", expression).

    This takes one shuffle by group unless a group has more than `rows_per_task` rows. In that case rows
    are range-partitioned, and a group that spans several partitions carries its aggregates across them.
    """

    def apply_running_window(input_df: DataFrame, *partition_cols: str) -> DataFrame:
        running_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return input_df.withColumns(
            {name: agg.over(running_window) for name, agg in agg_exprs.items()}
        )

    agg_exprs = {
        name: F.expr(f"{func}({expr})") for name, (func, expr) in aggregates.items()
    }
    if df.groupBy(*group_cols).count().filter(F.col("count") > rows_per_task).isEmpty():
        return apply_running_window(df, *group_cols)

    partitioned = df.repartitionByRange(*group_cols, *order_by)
    indexed = materialize(
        partitioned.withColumns(
            {"_group": F.struct(*group_cols), "_range": F.spark_partition_id()}
        )
    )
    range_aggs = indexed.groupBy("_group", "_range").agg(
        *(agg.alias(name) for name, agg in agg_exprs.items())
    )
    preceding_ranges = (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_aggs = {
        f"_before_{name}": F.expr(f"{func}({name})").over(preceding_ranges)
        for name, (func, _) in aggregates.items()
    }
    later_ranges = range_aggs.withColumns(
        preceding_aggs | {"_earlier": F.count("*").over(preceding_ranges)}
    ).filter("_earlier > 0")
    carry_over = later_ranges.select("_group", "_range", *preceding_aggs)
    joined = apply_running_window(indexed, "_group", "_range").join(
        carry_over, ["_group", "_range"], "left"
    )
    output_exprs = (
        f"{_CARRY_OVER_EXPRS[func].format(name)} AS {name}"
        for name, (func, _) in aggregates.items()
    )
    return joined.selectExpr(*df.columns, *output_exprs)


def _with_block_id(df: DataFrame, position: str, is_hot: str = "true") -> DataFrame:
    """Add `_block`, the quantile bucket of `position`, so blocks stay balanced even when values are sparse.

    Quantiles are computed only over rows that match `is_hot`. All other rows are assigned to block 0.
    """
    num_blocks = min(
        _MAX_BLOCKS, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    probabilities = ", ".join(f"{i / num_blocks}D" for i in range(num_blocks))
    quantiles_expr = f"percentile_approx(bigint({position}), array({probabilities}), {8 * num_blocks})"
    boundaries = df.filter(is_hot).selectExpr(quantiles_expr).first()[0] or [0]
    boundaries_expr = f"array({', '.join(f'{boundary}L' for boundary in boundaries)})"
    blocked = df.selectExpr("*", "0 AS _block")
    for step in (2**bit for bit in reversed(range((len(boundaries) - 1).bit_length()))):
        binary_search_step = f"if(get({boundaries_expr}, _block + {step}) <= {position}, _block + {step}, _block)"
        blocked = blocked.withColumn("_block", F.expr(binary_search_step))
    return blocked.withColumn("_block", F.expr(f"if({is_hot}, _block, 0)"))
