"""Standalone jobs that clean, compact and validate the raw bar feed, quarantining invalid rows."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.functions.bars import bar_rejection_reason
from closebell.functions.dates import to_trade_date
from closebell.operators.cleaning import (
    BAR_FIELDS,
    LANDED_FIELDS,
    clean_bars,
    get_latest_deliveries,
    quality_measures,
    standardize,
)
from closebell.operators.lookup import lookup
from closebell.plans.rejects import define_reject_table, quarantine_rows
from closebell.plans.trials import create_trial_store
from closebell.sinks.store import Store
from closebell.sources.folder import read_table
from closebell.tables import (
    BAR_KEY,
    BAR_VALUE_FIELDS,
    COMPANY,
    PRICES,
    RAW_BARS,
    Partitioning,
    Table,
)

logger = logging.getLogger(__name__)

UNCONVERTIBLE_BARS = define_reject_table(
    "unconvertible_bars",
    {**RAW_BARS.pick("ingest_seq", "ticker", "bar_date"), "volume": "double"},
    ["ingest_seq"],
)

COMPACTED_BARS = Table(
    "compacted_bars",
    {
        **PRICES.pick(*BAR_KEY),
        "ingest_seq": "bigint",
        **dict.fromkeys(BAR_VALUE_FIELDS, "double"),
        "deliveries": "bigint",
    },
    key=BAR_KEY,
)

VALIDATED_BARS = Table(
    "screened_bars",
    {**RAW_BARS.columns, "reason": "string"},
    partitioning=Partitioning("verdict", "if(reason IS NULL, 'accepted', 'rejected')"),
)


def clean_feed(store: Store, raw_bars: DataFrame) -> DataFrame:
    """Log data quality metrics, quarantine rows that fail type conversion, and return the cleaned bars."""
    metrics = standardize(raw_bars).agg(*quality_measures()).first()
    level = (
        logging.WARNING
        if metrics.dropped_rows or metrics.flagged_rows
        else logging.INFO
    )
    logger.log(
        level,
        "of %d bars, %d were dropped as incomplete and %d flagged as inconsistent",
        *metrics
    )
    cleaned = clean_bars(raw_bars)
    with store.changes() as changes:
        quarantine_rows(changes, UNCONVERTIBLE_BARS, cleaned.unconvertible)
    return cleaned.bars


def compact_feed(store: Store, raw_bars: DataFrame) -> None:
    """Deduplicate the feed, storing the latest complete bar for each ticker and trade date."""
    with store.changes() as changes:
        changes.replace(COMPACTED_BARS, get_latest_deliveries(raw_bars))


def validate_bars(raw_bars: DataFrame, company: DataFrame) -> DataFrame:
    """Return every raw bar unchanged, with a `reason` column naming its first failed check, or null if valid."""
    renamed_columns = {new: F.col(old) for old, new in zip(LANDED_FIELDS, BAR_FIELDS)}
    bars = raw_bars.withColumns(
        {**renamed_columns, "trade_date": to_trade_date("bar_date")}
    )
    validated = bars.select(*raw_bars.columns, bar_rejection_reason().alias("fault"))
    known_tickers = company.selectExpr("ticker", "true AS known")
    reason_expr = "coalesce(fault, if(known, NULL, 'unknown_ticker')) AS reason"
    return lookup(
        validated, known_tickers, ["ticker"], spread_by="ingest_seq"
    ).selectExpr(*raw_bars.columns, reason_expr)


def quarantine_bars(store: Store, raw_bars: DataFrame) -> None:
    """Split the feed into `accepted` and `rejected` partitions to catch invalid bars before they fail a run.

    Both partitions are written in a single pass, so their row counts always add up to the input.
    """
    with store.changes() as changes:
        changes.replace(VALIDATED_BARS, validate_bars(raw_bars, store.read(COMPANY)))


def clean_prices(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the complete raw bars with standardized column names and types and an OHLC validity flag."""
    return clean_feed(
        create_trial_store(spark, data_dir, store_dir),
        read_table(spark, data_dir, RAW_BARS),
    )


def dedupe_keep_last(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compact the feed into a trial store and return the deduplicated bars."""
    store = create_trial_store(spark, data_dir, store_dir)
    compact_feed(store, read_table(spark, data_dir, RAW_BARS))
    return store.read(COMPACTED_BARS)


def bar_quarantine(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run the quarantine job in a trial store and return the rejected bars with their rejection reasons."""
    store = create_trial_store(spark, data_dir, store_dir)
    quarantine_bars(store, read_table(spark, data_dir, RAW_BARS))
    return store.read(VALIDATED_BARS, ["rejected"]).select(
        "ingest_seq", "ticker", "bar_date", "reason"
    )
