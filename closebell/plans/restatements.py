"""Detect corrections older than the daily refresh window and reload the affected tickers.

After a split or a dividend, a provider restates a ticker's entire adjusted history, but a
refresh only covers the last few stored bars.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.operators.cleaning import get_latest_storable_bars
from closebell.operators.incremental import merge_with_history, plan_refresh
from closebell.operators.indicators import SERIES_COLUMNS, with_indicators
from closebell.operators.lookup import lookup
from closebell.plans.price_history import PriceHistory
from closebell.plans.price_run import bars_with_indicators
from closebell.plans.trials import create_trial_store
from closebell.session import materialize
from closebell.settings import RefreshPolicy
from closebell.sinks.store import Store
from closebell.sources.folder import read_table
from closebell.tables import (
    BAR_KEY,
    BAR_VALUE_FIELDS,
    COMPANY,
    INDICATOR_TYPES,
    INDICATORS,
    PRICES,
    RAW_BARS,
)


def find_corrections_before_cursor(
    incoming: DataFrame, prices: DataFrame, plan: DataFrame
) -> DataFrame:
    """Return stored bars that differ from the incoming bars and predate their ticker's refresh cursor."""
    stored = prices.select(*BAR_KEY, F.struct(*BAR_VALUE_FIELDS).alias("stored"))
    other_fields_match = " AND ".join(
        f"{name} = stored.{name}"
        for name in BAR_VALUE_FIELDS
        if name != "adj_close_price"
    )
    mismatches = incoming.join(stored, list(BAR_KEY)).filter(
        f"struct({', '.join(BAR_VALUE_FIELDS)}) != stored"
    )
    return (
        mismatches.join(plan, "ticker")
        .filter("trade_date < refresh_start_date")
        .selectExpr(
            *BAR_KEY,
            "stored.adj_close_price AS stored_adj_close",
            "adj_close_price AS delivered_adj_close",
            "stored.volume AS stored_volume",
            "volume AS delivered_volume",
            f"{other_fields_match} AS adjustment_only",
        )
    )


def find_restated_tickers(
    incoming: DataFrame, prices: DataFrame, plan: DataFrame
) -> DataFrame:
    """Return tickers whose incoming and stored adjusted closes differ on any date before their refresh cursor."""
    incoming_closes = incoming.selectExpr(
        *BAR_KEY, "adj_close_price AS delivered_close"
    )
    mismatches = incoming_closes.join(prices, list(BAR_KEY)).filter(
        "delivered_close != adj_close_price"
    )
    first_mismatches = mismatches.groupBy("ticker").agg(
        F.min("trade_date").alias("first_difference")
    )
    return (
        first_mismatches.join(plan, "ticker")
        .filter("first_difference < refresh_start_date")
        .select("ticker")
    )


def reload_restated(
    store: Store, raw_bars: DataFrame, policy: RefreshPolicy = RefreshPolicy()
) -> None:
    """Rerun the backfill for each active ticker with a restated adjusted close before its refresh cursor.

    The ticker's incoming bars are upserted and all of its indicators are recomputed in a single
    commit. Other tickers and the `created_at` of existing rows are unchanged.
    """
    prices = store.read(PRICES)
    history = PriceHistory(store)
    restated = materialize(
        find_restated_tickers(
            get_latest_storable_bars(raw_bars), prices, history.plan(policy)
        )
    )
    if restated.isEmpty():
        return
    incoming = lookup(raw_bars, restated, ["ticker"], "ingest_seq", "left_semi")
    stored = lookup(
        prices.select(*SERIES_COLUMNS), restated, ["ticker"], "trade_date", "left_semi"
    )
    bars = get_latest_storable_bars(incoming).filter(
        F.col("trade_date") >= policy.backfill_start
    )
    series = materialize(with_indicators(merge_with_history(stored, bars)))
    with store.changes() as changes:
        history.upsert(changes, series.filter("is_new"), "is_stored")
        changes.upsert(INDICATORS, series)


def missed_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored bars of active companies that have provider corrections outside the refresh window."""
    prices = read_table(spark, data_dir, PRICES)
    plan = plan_refresh(read_table(spark, data_dir, COMPANY), prices)
    return find_corrections_before_cursor(
        get_latest_storable_bars(read_table(spark, data_dir, RAW_BARS)), prices, plan
    )


def restatement_reload(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run the reload in a trial store and return each restated ticker's full series with recomputed indicators."""
    store = create_trial_store(spark, data_dir, store_dir)
    reload_restated(store, read_table(spark, data_dir, RAW_BARS))
    return bars_with_indicators(store).select(*SERIES_COLUMNS, *INDICATOR_TYPES)
