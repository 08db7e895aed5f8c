"""Jobs that rebuild and reconcile the indicator table and apply staged corrections to it."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.functions.decimals import to_price
from closebell.operators.constraints import Rule, violation_summary, raise_on_violation
from closebell.operators.incremental import (
    changed_indicators,
    filter_by_tickers,
    merge_with_history,
)
from closebell.operators.indicators import SERIES_COLUMNS, with_indicators
from closebell.operators.merge import deduplicate_by_latest, upsert, with_defaults
from closebell.plans.rejects import define_reject_table, quarantine_rows
from closebell.plans.trials import TRIAL_SEED_TABLES, create_trial_store
from closebell.session import materialize
from closebell.settings import MOVING_AVERAGE_WINDOWS
from closebell.sinks.store import Store
from closebell.sources.folder import read_table
from closebell.tables import (
    BAR_KEY,
    COMPANY,
    INDICATOR_TYPES,
    INDICATORS,
    PRICE_TYPE,
    PRICES,
    STAGED_PRICES,
    Table,
)

OVERFLOWING_RATIOS = define_reject_table(
    "overflowing_ratios", PRICES.pick(*SERIES_COLUMNS), BAR_KEY
)
ORPHAN_INDICATORS = define_reject_table("orphan_indicators", INDICATORS.columns)

# Corrections may add dates that are missing from the price table until their load succeeds. Their
# indicators are stored separately, so that every row in the main table has a matching price row.
PROVISIONAL_INDICATORS = replace(INDICATORS, name="provisional_stock_indicator")


def get_indicator_table(windows: Sequence[int]) -> Table:
    """Return the main indicator table for the default windows, otherwise a table named after the window sizes."""
    if tuple(windows) == MOVING_AVERAGE_WINDOWS:
        return INDICATORS
    base_columns = INDICATORS.pick(*BAR_KEY, "daily_return", "volume_change_rate")
    columns = {
        **base_columns,
        **{f"ma{size}": PRICE_TYPE for size in windows},
        **INDICATORS.pick("created_at"),
    }
    return replace(
        INDICATORS,
        name="_".join([INDICATORS.name, "ma", *map(str, windows)]),
        columns=columns,
    )


def rebuild_indicators(
    store: Store, windows: Sequence[int] = MOVING_AVERAGE_WINDOWS
) -> None:
    """Overwrite the indicator table with one row per stored bar, using the bar's `created_at`.

    A ratio that overflows its column is stored as null, and its bar is quarantined for inspection.
    """
    rebuilt = materialize(
        with_indicators(
            store.read(PRICES).select(*SERIES_COLUMNS, "created_at"), windows
        )
    )
    overflows = rebuilt.selectExpr(
        "*", "if(ratio_overflow, 'ratio_overflow', NULL) AS reason"
    )
    with store.changes() as changes:
        changes.replace(get_indicator_table(windows), rebuilt)
        quarantine_rows(changes, OVERFLOWING_RATIOS, overflows)


def find_indicator_mismatches(prices: DataFrame, indicators: DataFrame) -> DataFrame:
    """Return each `missing`, `stale` or `orphan` indicator key with its expected values and `stored` row."""
    expected = with_indicators(prices.select(*SERIES_COLUMNS)).selectExpr(
        *BAR_KEY, *INDICATOR_TYPES, "true AS priced"
    )
    stored = indicators.select(
        *BAR_KEY, F.struct(*INDICATOR_TYPES, "created_at").alias("stored")
    )
    diff_count_expr = " + ".join(
        f"int(NOT {name} <=> stored.{name})" for name in INDICATOR_TYPES
    )
    finding_expr = f"""CASE WHEN stored IS NULL THEN 'missing' WHEN priced IS NULL THEN 'orphan'
                       WHEN {diff_count_expr} > 0 THEN 'stale' END AS finding"""
    mismatches = (
        expected.join(stored, list(BAR_KEY), "full")
        .selectExpr("*", finding_expr)
        .filter("finding IS NOT NULL")
    )
    stale_values_expr = (
        f"if(finding = 'stale', {diff_count_expr}, NULL) AS stale_values"
    )
    return mismatches.selectExpr(
        *BAR_KEY, "finding", stale_values_expr, *INDICATOR_TYPES, "stored"
    )


def reconcile_indicators(store: Store) -> DataFrame:
    """Reconcile the indicator table with the price table in one commit and return the mismatches.

    Missing rows are inserted, stale rows are updated with `created_at` preserved, and rows without a bar
    are moved unchanged to `orphan_indicators`. Only monthly partitions with a mismatch are rewritten.
    """
    created_at = F.coalesce("stored.created_at", F.lit(store.clock()))
    mismatches = find_indicator_mismatches(store.read(PRICES), store.read(INDICATORS))
    mismatches = materialize(mismatches).withColumn("created_at", created_at)
    if affected_months := INDICATORS.partitions_in(mismatches):
        unchanged = store.read(INDICATORS, affected_months).join(
            mismatches, list(BAR_KEY), "left_anti"
        )
        repaired = mismatches.filter("finding != 'orphan'").select(*INDICATORS.columns)
        orphans = mismatches.filter("finding = 'orphan'").selectExpr(
            *BAR_KEY, "stored.*", "'no_price_row' AS reason"
        )
        with store.changes() as changes:
            changes.replace(
                INDICATORS, unchanged.unionByName(repaired), affected_months
            )
            quarantine_rows(changes, ORPHAN_INDICATORS, orphans)
    return mismatches.drop("stored")


def get_staged_corrections(staged: DataFrame, company: DataFrame) -> DataFrame:
    """Return the latest valid staged adjusted close and volume for each key, for known companies only."""
    typed = staged.withColumn("adj_close_price", to_price("adj_close_price")).select(
        "stage_seq", *SERIES_COLUMNS
    )
    valid = typed.filter(
        "trade_date IS NOT NULL AND adj_close_price >= 0 AND volume >= 0"
    )
    return filter_by_tickers(
        deduplicate_by_latest(valid, BAR_KEY, "stage_seq").drop("stage_seq"), company
    )


def upsert_corrected_indicators(store: Store, staged: DataFrame) -> None:
    """Upsert indicators for the corrected keys and backfill stored bars that have no indicator row.

    Recomputed rows are upserted, including null values, with `created_at` preserved. Rows for later dates are
    left unchanged, even if they are now stale. Keys without a stored bar go to the provisional table.
    """
    prices = store.read(PRICES).select(*SERIES_COLUMNS, "created_at")
    key_columns = list(BAR_KEY)
    indicators = store.read(INDICATORS)
    corrections = materialize(get_staged_corrections(staged, store.read(COMPANY)))
    series = merge_with_history(
        filter_by_tickers(prices, corrections), corrections, keep=["created_at"]
    )
    corrected = materialize(with_indicators(series).filter("is_new"))

    backfill_prices = filter_by_tickers(
        prices,
        prices.join(indicators, key_columns, "left_anti").select("ticker").distinct(),
    )
    backfilled = (
        with_indicators(backfill_prices)
        .join(indicators, key_columns, "left_anti")
        .join(corrections, key_columns, "left_anti")
    )
    batch = materialize(
        INDICATORS.conform(backfilled).unionByName(
            INDICATORS.conform(corrected.filter("is_stored"))
        )
    )
    unmatched = with_defaults(
        corrected.filter("NOT is_stored").drop("created_at"), INDICATORS, store.clock()
    )
    provisional = upsert(
        store.read(PROVISIONAL_INDICATORS).join(prices, key_columns, "left_anti"),
        unmatched,
        key_columns,
        ["created_at"],
    )

    # An upsert keeps each key from either side exactly once, so these are the keys of both tables after the write.
    merged_keys = (
        indicators.join(batch, key_columns, "left_anti")
        .unionByName(batch)
        .unionByName(provisional)
    )
    validate_indicator_keys(merged_keys, prices.unionByName(corrections, True))
    with store.changes() as changes:
        changes.upsert(INDICATORS, batch)
        changes.replace(PROVISIONAL_INDICATORS, provisional)


def validate_indicator_keys(indicators: DataFrame, bars: DataFrame) -> None:
    """Raise `ConstraintViolation` if an indicator key is duplicated or has no matching bar."""
    all_keys = indicators.selectExpr(*BAR_KEY, "true AS is_indicator").union(
        bars.selectExpr(*BAR_KEY, "false")
    )
    key_counts = all_keys.groupBy(*BAR_KEY).agg(
        F.count_if("is_indicator").alias("copies"), F.count("*").alias("holders")
    )
    rules = [
        Rule("repeated_key", "copies > 1"),
        Rule("no_price_row", "copies = holders"),
    ]
    raise_on_violation(
        INDICATORS, key_counts.agg(*violation_summary(rules, BAR_KEY)).first()
    )


def indicator_rebuild(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild indicators in a trial store and return the six indicators for every stored bar."""
    store = create_trial_store(spark, data_dir, store_dir)
    rebuild_indicators(store)
    return store.read(INDICATORS).drop("created_at")


def indicator_upsert(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert corrected indicators in a trial store and return the full table, including provisional rows."""
    store = create_trial_store(spark, data_dir, store_dir)
    upsert_corrected_indicators(store, read_table(spark, data_dir, STAGED_PRICES))
    return store.read(INDICATORS).unionByName(store.read(PROVISIONAL_INDICATORS))


def indicator_reconciliation(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Reconcile indicators in a trial store and return each mismatched key with its expected values."""
    return reconcile_indicators(
        create_trial_store(spark, data_dir, store_dir, (*TRIAL_SEED_TABLES, INDICATORS))
    )


def indicator_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every indicator row that the staged corrections would add or change, with its new values."""
    corrections = get_staged_corrections(
        read_table(spark, data_dir, STAGED_PRICES), read_table(spark, data_dir, COMPANY)
    )
    return changed_indicators(read_table(spark, data_dir, PRICES), corrections)
