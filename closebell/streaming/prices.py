"""Update the price and indicator tables as bars arrive, as a streaming alternative to scheduled runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from closebell.operators.cleaning import get_latest_storable_bars
from closebell.operators.incremental import merge_with_history
from closebell.operators.indicators import (
    SERIES_COLUMNS,
    ticker_date_window,
    with_indicators,
)
from closebell.plans.feed import validate_bars
from closebell.plans.price_history import PriceHistory
from closebell.plans.price_run import bars_with_indicators
from closebell.plans.rejects import define_reject_table, quarantine_rows
from closebell.plans.runs import STOCK_JOB, record_completed_run
from closebell.plans.trials import create_trial_store
from closebell.session import materialize
from closebell.settings import RefreshPolicy
from closebell.sinks.store import Changes, Store
from closebell.sources.folder import stream_table
from closebell.streaming.batches import start_stream
from closebell.tables import (
    BAR_KEY,
    BY_TRADE_MONTH,
    COMPANY,
    INDICATOR_TYPES,
    INDICATORS,
    PRICES,
    RAW_BARS,
    Table,
)

STREAM_START_DATES = Table(
    "stream_starts", {"ticker": "string", "start_date": "date"}, key=("ticker",)
)
REJECTED_BARS = define_reject_table("refused_bars", RAW_BARS.columns)

# Tracks the `ingest_seq` of each streamed bar, so that a late-arriving older version cannot overwrite it.
STREAMED_BARS = Table(
    "streamed_bars",
    {**PRICES.pick(*BAR_KEY), "ingest_seq": "bigint"},
    key=BAR_KEY,
    max_lengths=PRICES.max_lengths,
    partitioning=BY_TRADE_MONTH,
)


def follow_bars(
    store: Store,
    raw_bars: DataFrame,
    every: str | None = None,
    policy: RefreshPolicy = RefreshPolicy(),
) -> StreamingQuery:
    """Upsert a stream of raw bars. The final tables do not depend on batching or on arrival order.

    Each active company's start date is set the first time a stream starts with that company, and persists
    across restarts. Rows that violate the store's constraints are quarantined instead of failing the stream.
    """
    refresh_plan = PriceHistory(store).plan(policy)
    with store.changes() as changes:
        changes.append(
            STREAM_START_DATES,
            refresh_plan.join(store.read(STREAM_START_DATES), "ticker", "left_anti"),
        )
    return start_stream(store, "prices", raw_bars, apply_bars, every)


def apply_bars(store: Store, changes: Changes, batch: DataFrame) -> None:
    """Stage a micro-batch's newer bars, the indicators from each ticker's first such bar on, and a job history row."""
    started_at = store.clock()
    companies = store.read(COMPANY)
    quarantine_rows(changes, REJECTED_BARS, validate_bars(batch, companies))
    start_dates = store.read(STREAM_START_DATES).join(
        companies.filter("is_active"), "ticker", "left_semi"
    )
    bars = materialize(
        get_latest_storable_bars(batch)
        .join(start_dates, "ticker")
        .filter("trade_date >= start_date")
    )
    ticker_count, months = bars.selectExpr(
        "count(DISTINCT ticker)", f"collect_set({BY_TRADE_MONTH.expression})"
    ).first()
    if ticker_count:
        applied_versions = store.read(STREAMED_BARS, months).withColumnRenamed(
            "ingest_seq", "applied_seq"
        )
        newer_bars = bars.join(applied_versions, list(BAR_KEY), "left").filter(
            "applied_seq IS NULL OR applied_seq < ingest_seq"
        )
        history = PriceHistory(store)
        stored_bars = history.bars_around(
            bars.groupBy("ticker").agg(F.min("trade_date").alias("first_date")),
            ticker_count,
        )
        series = with_indicators(merge_with_history(stored_bars, newer_bars))
        affected_bars = materialize(
            series.withColumn(
                "stale", F.max("is_new").over(ticker_date_window())
            ).filter("stale")
        )
        changes.upsert(STREAMED_BARS, affected_bars.filter("is_new"), "is_stored")
        history.upsert(changes, affected_bars.filter("is_new"), "is_stored")
        changes.upsert(INDICATORS, affected_bars)
    record_completed_run(store, changes, STOCK_JOB, started_at, ticker_count)


def stream_refresh(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run the price stream on a trial store and return the bars it wrote, with their final indicators."""
    store = create_trial_store(spark, data_dir, store_dir)
    follow_bars(store, stream_table(spark, data_dir, RAW_BARS)).awaitTermination()
    written_bars = bars_with_indicators(store).join(
        store.read(STREAMED_BARS), list(BAR_KEY), "left_semi"
    )
    return written_bars.select(*SERIES_COLUMNS, *INDICATOR_TYPES)
