"""Streaming monitors for the bar feed and incoming error reports.

None of them uses a watermark, because late rows must be counted no matter how late they arrive.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from closebell.functions.bars import is_complete
from closebell.functions.dates import MICROS_PER_SECOND, time_bucket
from closebell.operators.cleaning import (
    filter_dated_bars,
    quality_measures,
    standardize,
)
from closebell.operators.incremental import filter_by_tickers, latest_bars
from closebell.operators.lookup import lookup
from closebell.operators.merge import deduplicate_by_latest
from closebell.plans.trials import create_trial_store
from closebell.session import materialize
from closebell.sinks.store import Changes, Store
from closebell.sources.folder import stream_table
from closebell.streaming.batches import start_stream
from closebell.tables import (
    BAR_KEY,
    BAR_VALUE_FIELDS,
    BY_RUN_PAGE,
    PENDING_ERRORS,
    RAW_BARS,
    Table,
)

BURST_GAP_SECONDS = 300

HOURLY_FEED_QUALITY = Table(
    "hourly_feed_quality",
    {
        "hour_start": "timestamp",
        **dict.fromkeys(
            ("raw_rows", "dropped_rows", "flagged_rows", "inverted_rows"), "bigint"
        ),
    },
    key=("hour_start",),
)

PRICE_BOARD = Table(
    "price_board",
    {
        "ticker": "string",
        "trade_date": "date",
        "ingest_seq": "bigint",
        "adj_close_price": "double",
        "previous_date": "date",
        "previous_seq": "bigint",
        "previous_close": "double",
        "daily_return": "double",
    },
    key=("ticker",),
)

SEEN_ERROR_REPORTS = Table(
    "seen_error_reports",
    PENDING_ERRORS.pick("job_id", "msg_id", "sent_at", "ticker"),
    key=("job_id", "msg_id"),
    partitioning=BY_RUN_PAGE,
)

ERROR_BURSTS = Table(
    "error_bursts",
    {
        "job_id": "bigint",
        "first_at": "timestamp",
        "last_at": "timestamp",
        "error_count": "bigint",
        "ticker_count": "bigint",
    },
    key=("job_id", "first_at"),
    partitioning=BY_RUN_PAGE,
)


def follow_feed_quality(
    store: Store, raw_bars: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Count raw, incomplete and inconsistent bars per UTC hour. Streaming state holds one row per hour."""
    inverted_count = F.count_if(is_complete() & F.expr("high_price < low_price")).alias(
        "inverted_rows"
    )
    windowed_counts = (
        standardize(raw_bars)
        .groupBy(F.window("landed_at", "1 hour"))
        .agg(*quality_measures(), inverted_count)
    )
    hourly_counts = windowed_counts.withColumn("hour_start", F.col("window.start"))
    return start_stream(
        store,
        "feed_quality",
        hourly_counts,
        _apply_hourly_counts,
        every,
        output_mode="update",
    )


def _apply_hourly_counts(store: Store, changes: Changes, updated: DataFrame) -> None:
    changes.upsert(HOURLY_FEED_QUALITY, updated)


def follow_price_board(
    store: Store, raw_bars: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain each ticker's latest price and return. The output table doubles as state: two bars per ticker."""
    return start_stream(store, "price_board", raw_bars, _update_price_board, every)


def _update_price_board(store: Store, changes: Changes, batch: DataFrame) -> None:
    latest_cols = "trade_date, ingest_seq, adj_close_price"
    previous_cols = "previous_date, previous_seq, previous_close"
    stored_bars = (
        store.read(PRICE_BOARD)
        .selectExpr(
            "ticker", f"stack(2, {latest_cols}, {previous_cols}) AS ({latest_cols})"
        )
        .dropna()
    )
    finite_bars = filter_dated_bars(batch).filter(
        " AND ".join(f"abs({name}) < double('inf')" for name in BAR_VALUE_FIELDS)
    )
    incoming_bars = materialize(
        latest_bars(
            deduplicate_by_latest(
                finite_bars.select(stored_bars.columns), BAR_KEY, "ingest_seq"
            ),
            2,
        )
    )
    candidates = deduplicate_by_latest(
        incoming_bars.drop("recency").unionByName(
            filter_by_tickers(stored_bars, incoming_bars)
        ),
        BAR_KEY,
        "ingest_seq",
    )
    over_clause = "OVER (PARTITION BY ticker ORDER BY trade_date DESC)"
    bars_with_previous = latest_bars(candidates, 2).selectExpr(
        "*",
        f"lead(trade_date) {over_clause} AS previous_date",
        f"lead(ingest_seq) {over_clause} AS previous_seq",
        f"lead(adj_close_price) {over_clause} AS previous_close",
    )
    daily_return = F.expr("try_divide(adj_close_price, previous_close) - 1")
    board_rows = PRICE_BOARD.conform(
        bars_with_previous.filter("recency = 1").withColumn(
            "daily_return", daily_return
        )
    )
    if not (
        changed_rows := materialize(board_rows.subtract(store.read(PRICE_BOARD)))
    ).isEmpty():
        changes.upsert(PRICE_BOARD, changed_rows)


def follow_error_bursts(
    store: Store, reports: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Sessionize each run's error reports into bursts, which indicate outages and throttling.

    A late report can merge two bursts, so each micro-batch recomputes the bursts of the affected runs.
    """
    return start_stream(
        store,
        "error_bursts",
        reports.filter("job_id IS NOT NULL"),
        _apply_error_reports,
        every,
    )


def _apply_error_reports(store: Store, changes: Changes, batch: DataFrame) -> None:
    incoming_reports = materialize(SEEN_ERROR_REPORTS.conform(batch).distinct())
    partitions = ERROR_BURSTS.partitions_in(incoming_reports)
    affected_runs = incoming_reports.select("job_id").distinct()
    seen_reports = lookup(
        store.read(SEEN_ERROR_REPORTS, partitions),
        affected_runs,
        ["job_id"],
        "msg_id",
        "left_semi",
    )
    new_reports = incoming_reports.join(seen_reports, "msg_id", "left_anti")
    unaffected_bursts = store.read(ERROR_BURSTS, partitions).join(
        affected_runs, "job_id", "left_anti"
    )
    changes.append(SEEN_ERROR_REPORTS, new_reports)
    changes.replace(
        ERROR_BURSTS,
        unaffected_bursts.unionByName(
            sessionize_error_reports(seen_reports.unionByName(new_reports))
        ),
        partitions,
    )


def sessionize_error_reports(
    reports: DataFrame, gap_seconds: int = BURST_GAP_SECONDS
) -> DataFrame:
    """Group each run's reports into bursts, starting a new burst after a gap of more than `gap_seconds`.

    Reports in the same time bucket of that length always belong to the same burst, so only one row
    per bucket is sorted. This avoids skew: a run with many reports does not end up in a single task.
    """
    gap_micros = gap_seconds * MICROS_PER_SECOND
    time_range_aggs = [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    ]
    ticker_buckets = reports.groupBy(
        "job_id", time_bucket("sent_at", gap_micros).alias("slot"), "ticker"
    ).agg(
        F.min("sent_at").alias("first_at"),
        F.max("sent_at").alias("last_at"),
        F.count("*").alias("reports"),
    )
    over_clause = "OVER (PARTITION BY job_id ORDER BY slot)"
    bucket_burst_ids = (
        ticker_buckets.groupBy("job_id", "slot")
        .agg(*time_range_aggs)
        .selectExpr(
            "*",
            f"unix_micros(first_at) - unix_micros(lag(last_at) {over_clause}) > {gap_micros} AS after_gap",
        )
        .selectExpr("job_id", "slot", f"count_if(after_gap) {over_clause} AS burst")
    )
    burst_groups = lookup(
        ticker_buckets,
        materialize(bucket_burst_ids),
        ["job_id", "slot"],
        spread_by="ticker",
    ).groupBy("job_id", "burst")
    count_aggs = [
        F.sum("reports").alias("error_count"),
        F.count_distinct("ticker").alias("ticker_count"),
    ]
    return burst_groups.agg(*time_range_aggs, *count_aggs).drop("burst")


def stream_feed_quality(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run the feed quality monitor on a trial store and return the final hourly counts."""
    store = create_trial_store(spark, data_dir, store_dir)
    follow_feed_quality(
        store, stream_table(spark, data_dir, RAW_BARS)
    ).awaitTermination()
    return store.read(HOURLY_FEED_QUALITY)


def stream_latest_bar(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run the price board stream on a trial store and return each ticker's latest bar and daily return."""
    store = create_trial_store(spark, data_dir, store_dir)
    follow_price_board(
        store, stream_table(spark, data_dir, RAW_BARS)
    ).awaitTermination()
    return store.read(PRICE_BOARD).drop("previous_seq", "previous_close")


def stream_error_bursts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run the error monitor on a trial store and return all bursts, including those still open."""
    store = create_trial_store(spark, data_dir, store_dir)
    follow_error_bursts(
        store, stream_table(spark, data_dir, PENDING_ERRORS)
    ).awaitTermination()
    return store.read(ERROR_BURSTS)
