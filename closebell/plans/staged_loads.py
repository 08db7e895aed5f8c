"""Validate and load manually staged price batches. One invalid row rejects its entire `load_id`."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.operators.cleaning import round_staged
from closebell.operators.constraints import (
    Rule,
    first_violation,
    not_null_rules,
    value_rules,
)
from closebell.operators.incremental import changed_indicators
from closebell.operators.lookup import lookup
from closebell.operators.merge import deduplicate_by_latest
from closebell.plans.price_history import PriceHistory
from closebell.plans.trials import create_trial_store
from closebell.session import materialize
from closebell.sinks.store import Store
from closebell.sources.folder import read_table
from closebell.tables import (
    BAR_KEY,
    COMPANY,
    INDICATORS,
    PRICE_FIELDS,
    PRICES,
    STAGED_PRICES,
    Table,
)

logger = logging.getLogger(__name__)

ACCEPTED_PRICES = Table(
    "accepted_prices",
    {**STAGED_PRICES.columns, **PRICES.pick(*PRICE_FIELDS)},
    key=("stage_seq",),
)


class LoadValidationResult(NamedTuple):
    """Per-load validation results, the staged rows of the accepted loads, and the number of accepted loads."""

    verdicts: DataFrame
    accepted_rows: DataFrame
    accepted_loads: int


def validate_loads(staged: DataFrame, company: DataFrame) -> LoadValidationResult:
    """Validate each load, counting its rows and those with a price table constraint violation or unknown ticker."""
    rules = [
        *not_null_rules(PRICES, staged.columns),
        *value_rules(PRICES),
        Rule("unknown_ticker", "known IS NULL"),
    ]
    rows = round_staged(
        lookup(
            staged,
            company.selectExpr("ticker", "true AS known"),
            ["ticker"],
            "stage_seq",
        )
    )
    load_counts = rows.groupBy("load_id").agg(
        F.count("*").alias("row_count"),
        F.count(first_violation(rules)).alias("bad_rows"),
    )
    results = materialize(
        load_counts.selectExpr("*", "if(bad_rows > 0, 'rejected', 'loaded') AS outcome")
    )
    passed, rejected = results.selectExpr(
        "count_if(bad_rows = 0)", "count_if(bad_rows > 0)"
    ).first()
    logger.log(
        logging.WARNING if rejected else logging.INFO,
        "%d staged loads pass, %d are rejected",
        passed,
        rejected,
    )
    valid_load_ids = results.filter("bad_rows = 0").select("load_id")
    return LoadValidationResult(
        results,
        lookup(staged, valid_load_ids, ["load_id"], "stage_seq", "left_semi"),
        passed,
    )


def admit_loads(store: Store, staged: DataFrame) -> DataFrame:
    """Upsert the rounded rows of valid loads into `accepted_prices`. Write nothing if no load is valid.

    The rows stay there, keyed by `stage_seq`, until `load_staged_prices` merges them. Returns each load's
    validation result with the number of price table keys it would insert and update if applied alone.
    """
    validation = validate_loads(staged, store.read(COMPANY))
    if validation.accepted_loads:
        with store.changes() as changes:
            changes.upsert(ACCEPTED_PRICES, round_staged(validation.accepted_rows))

    keys = validation.accepted_rows.select("load_id", *BAR_KEY).distinct()
    upsert_counts = (
        keys.join(
            store.read(PRICES).selectExpr(*BAR_KEY, "true AS stored"),
            list(BAR_KEY),
            "left",
        )
        .groupBy("load_id")
        .agg(
            F.expr("count_if(stored IS NULL) AS inserted_keys"),
            F.expr("count(stored) AS updated_keys"),
        )
    )
    return validation.verdicts.join(upsert_counts, "load_id", "left").fillna(
        {"inserted_keys": 0, "updated_keys": 0}
    )


def load_staged_prices(
    store: Store, staged: DataFrame, repair_indicators: bool = True
) -> None:
    """Upsert valid staged loads and previously accepted loads into the price table.

    Rows are deduplicated by key, keeping the highest `stage_seq`. The same commit truncates
    `accepted_prices` and, if `repair_indicators` is set, updates every affected indicator row.
    """
    validation = validate_loads(staged, store.read(COMPANY))
    pending = store.read(ACCEPTED_PRICES)
    has_pending = not pending.isEmpty()
    if not (validation.accepted_loads or has_pending):
        return
    rows = validation.accepted_rows.select(*STAGED_PRICES.columns).unionByName(
        STAGED_PRICES.conform(pending)
    )
    batch = materialize(round_staged(deduplicate_by_latest(rows, BAR_KEY, "stage_seq")))
    with store.changes() as changes:
        PriceHistory(store).upsert(changes, batch)
        if has_pending:
            changes.replace(ACCEPTED_PRICES, pending.limit(0))
        if repair_indicators:
            changes.upsert(
                INDICATORS, materialize(changed_indicators(store.read(PRICES), batch))
            )


def guarded_load(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run `admit_loads` in a trial store and return each load's validation result."""
    return admit_loads(
        create_trial_store(spark, data_dir, store_dir),
        read_table(spark, data_dir, STAGED_PRICES),
    )


def price_upsert(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert the staged prices in a trial store and return the full price table."""
    store = create_trial_store(spark, data_dir, store_dir)
    load_staged_prices(
        store, read_table(spark, data_dir, STAGED_PRICES), repair_indicators=False
    )
    return store.read(PRICES)


def staged_load_repair(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert the staged prices and their indicators in a trial store and return the indicator rows written."""
    store = create_trial_store(spark, data_dir, store_dir)
    load_staged_prices(store, read_table(spark, data_dir, STAGED_PRICES))
    return store.read(INDICATORS).drop("created_at")
