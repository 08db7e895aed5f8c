"""Incremental refresh steps: plan each ticker's start date, extract its bars and compute its indicators."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebell.functions.bars import is_complete, ohlc_is_valid
from closebell.operators.cleaning import to_stored_format, standardize
from closebell.operators.indicators import SERIES_COLUMNS, with_indicators
from closebell.operators.lookup import lookup
from closebell.operators.merge import deduplicate_by_latest
from closebell.settings import RefreshPolicy
from closebell.tables import BAR_KEY, BAR_VALUE_FIELDS, INDICATOR_TYPES

# Feed row counts: all extracted rows, incomplete rows, and complete rows with open or close out of range.
FEED_COUNTS = ("extracted_rows", "dropped_rows", "flagged_rows")


def active_tickers(company: DataFrame) -> DataFrame:
    return company.filter("is_active").select("ticker")


def filter_by_tickers(df: DataFrame, tickers: DataFrame) -> DataFrame:
    """Return the rows whose ticker appears in `tickers`."""
    return df.join(tickers.select("ticker"), "ticker", "left_semi")


def latest_bars(prices: DataFrame, limit: int) -> DataFrame:
    """Return each ticker's latest `limit` bars, ranked by `recency` with 1 as the newest.

    Spark also applies the limit before the shuffle, so each task sends at most `limit` rows per ticker.
    """
    recency = F.row_number().over(
        Window.partitionBy("ticker").orderBy(F.desc("trade_date"))
    )
    return prices.withColumn("recency", recency).filter(f"recency <= {limit}")


def refresh_cursors(prices: DataFrame, refresh_rows: int) -> DataFrame:
    """Return each stored ticker's `last_stored_date` and the `refresh_start_date` to refetch from.

    `refresh_start_date` is the date `refresh_rows` bars from the end, or null for a shorter series.
    `overlap_start_date` is the same date, but falls back to the first date of a shorter series.
    """
    return (
        latest_bars(prices.select(*BAR_KEY), refresh_rows)
        .groupBy("ticker")
        .agg(
            F.expr(
                f"max(trade_date) FILTER (WHERE recency = {refresh_rows}) AS refresh_start_date"
            ),
            F.expr("min(trade_date) AS overlap_start_date"),
            F.expr("max(trade_date) AS last_stored_date"),
        )
    )


def plan_refresh(
    company: DataFrame, prices: DataFrame, policy: RefreshPolicy = RefreshPolicy()
) -> DataFrame:
    """Return the cursor, `load_mode` and download `start_date` for each active company."""
    cursors = refresh_cursors(
        filter_by_tickers(prices, active_tickers(company)), policy.refresh_rows
    )
    return plan_from_cursors(company, cursors, policy)


def plan_from_cursors(
    company: DataFrame, cursors: DataFrame, policy: RefreshPolicy
) -> DataFrame:
    """Build the same plan as `plan_refresh` from precomputed `refresh_cursors` output."""
    tickers = active_tickers(company)
    return tickers.join(cursors, "ticker", "left").selectExpr(
        "*",
        "if(refresh_start_date IS NULL, 'backfill', 'incremental') AS load_mode",
        f"coalesce(refresh_start_date, DATE '{policy.backfill_start}') AS start_date",
    )


def extract_bars(raw: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the latest complete record per planned ticker and date, from the ticker's start date onwards.

    A date with only incomplete records has a null `ingest_seq` and null values, and a ticker's
    unparseable dates are grouped under a null `trade_date`. Both cases affect the outcome of a run.
    Each row also includes `FEED_COUNTS` and `may_be_stored`. Rows outside the plan are never shuffled.
    If the feed has no `ingest_seq`, a hash of the values keeps deduplication deterministic.
    """
    arrival = (
        F.col("ingest_seq")
        if "ingest_seq" in raw.columns
        else F.xxhash64(*BAR_VALUE_FIELDS)
    )
    ingest_seq = F.when(is_complete(), arrival).alias("ingest_seq")
    standardized = standardize(raw).select(
        *BAR_KEY, ingest_seq, *BAR_VALUE_FIELDS, arrival.alias("arrival")
    )
    plan_dates = plan.select(
        "ticker", "start_date", "overlap_start_date", "last_stored_date"
    )
    planned = lookup(standardized, plan_dates, ["ticker"], "arrival", "inner").filter(
        "(trade_date < start_date) IS NOT TRUE"
    )
    overlap_expr = (
        "trade_date BETWEEN overlap_start_date AND last_stored_date AS may_be_stored"
    )
    candidates = planned.selectExpr(
        *BAR_KEY, "ingest_seq", *BAR_VALUE_FIELDS, overlap_expr
    )
    complete = F.col("ingest_seq").isNotNull()
    counts = (
        F.count("*"),
        F.count_if(~complete),
        F.count_if(complete & ~ohlc_is_valid()),
    )
    return deduplicate_by_latest(
        candidates,
        BAR_KEY,
        "ingest_seq",
        *(count.alias(name) for count, name in zip(counts, FEED_COUNTS)),
    )


def filter_loadable_bars(extracted: DataFrame) -> DataFrame:
    """Return the extracted bars that are complete and have a valid date."""
    return extracted.filter("trade_date IS NOT NULL AND ingest_seq IS NOT NULL").drop(
        *FEED_COUNTS
    )


def ticker_outcomes(plan: DataFrame, extracted: DataFrame) -> DataFrame:
    """Return each planned ticker's `delivered` and `loadable` day counts, `bad_date` flag and `FEED_COUNTS`."""
    counts = extracted.groupBy("ticker").agg(
        F.expr("count(trade_date) AS delivered"),
        F.expr("count(trade_date, ingest_seq) AS loadable"),
        F.expr("bool_or(trade_date IS NULL AND ingest_seq IS NOT NULL) AS bad_date"),
        *(F.sum(name).alias(name) for name in FEED_COUNTS),
    )
    defaults = dict.fromkeys(("delivered", "loadable", *FEED_COUNTS), 0) | {
        "bad_date": False
    }
    return plan.join(counts, "ticker", "left").fillna(defaults)


def warm_up_history(
    prices: DataFrame, plan: DataFrame, policy: RefreshPolicy = RefreshPolicy()
) -> DataFrame:
    """Return the stored bars needed to warm up the indicator windows. Backfilled tickers have none."""
    incremental_prices = filter_by_tickers(
        prices.select(*SERIES_COLUMNS), plan.filter("load_mode = 'incremental'")
    )
    return latest_bars(incremental_prices, policy.history_rows).drop("recency")


def merge_with_history(
    history: DataFrame, batch: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Merge `batch` and `history` into one series per ticker, preferring the batch's bar for a duplicate date.

    `is_new` marks bars from `batch`, and `is_stored` marks dates present in `history`. Columns
    missing from one side are null for its rows, except that a new bar inherits the `keep` columns
    of the bar it replaces. The output is already partitioned and sorted for the indicator windows,
    so they need no extra shuffle.
    """
    combined = history.selectExpr("*", "false AS is_new").unionByName(
        batch.selectExpr("*", "true AS is_new"), allowMissingColumns=True
    )
    over_clause = "OVER (PARTITION BY ticker ORDER BY trade_date, is_new)"
    replaces_stored = f"lag(trade_date) {over_clause} <=> trade_date"
    derived_cols = {
        **{
            name: F.expr(f"if({replaces_stored}, lag({name}) {over_clause}, {name})")
            for name in keep
        },
        "is_stored": F.expr(f"NOT is_new OR {replaces_stored}"),
        "_displaced": F.expr(f"lead(trade_date) {over_clause} <=> trade_date"),
    }
    return (
        combined.withColumns(derived_cols).filter("NOT _displaced").drop("_displaced")
    )


def compute_batch_indicators(bars: DataFrame, history: DataFrame) -> DataFrame:
    """Convert unrounded new bars to the stored format and add their six indicators.

    The windows use unrounded prices for new bars and stored prices for `history`. Stored bars only
    warm up the windows and are not returned.
    """
    exact_close = F.col("adj_close_price").cast("double")
    merged = merge_with_history(
        history, to_stored_format(bars.withColumn("exact_close", exact_close))
    )
    # Cast stored closes after the shuffle to avoid shuffling the same value in two columns.
    series = merged.withColumn("exact_close", F.coalesce("exact_close", exact_close))
    return (
        with_indicators(series, price="exact_close")
        .filter("is_new")
        .drop("is_new", "exact_close")
    )


def changed_indicators(prices: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the indicator rows that are new or changed after applying rounded `corrections` to `prices`.

    A corrected bar changes up to 119 later rows, and an inserted bar shifts their windows. Only the
    corrected tickers are recomputed. `is_corrected` marks the keys present in `corrections`.
    """
    indicator_struct = f"struct({', '.join(INDICATOR_TYPES)})"
    stored = with_indicators(
        filter_by_tickers(prices.select(*SERIES_COLUMNS), corrections)
    )
    before = stored.selectExpr(*SERIES_COLUMNS, f"{indicator_struct} AS before")
    after = with_indicators(
        merge_with_history(before, corrections.select(*SERIES_COLUMNS), keep=["before"])
    )
    return after.filter(f"NOT before <=> {indicator_struct}").selectExpr(
        *BAR_KEY, *INDICATOR_TYPES, "is_new AS is_corrected"
    )
