"""Keep the company table up to date as profile responses land."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from closebell.functions.companies import company_attributes, parse_profile
from closebell.operators.companies import upsert_companies
from closebell.operators.constraints import Rule, first_violation, length_rules
from closebell.operators.merge import deduplicate_by_latest
from closebell.plans.rejects import define_reject_table, quarantine_rows
from closebell.plans.trials import create_trial_store
from closebell.session import materialize
from closebell.sinks.store import Changes, Store
from closebell.sources.folder import stream_table
from closebell.streaming.batches import start_stream
from closebell.tables import COMPANY, COMPANY_ATTRIBUTES, PROFILE_FETCHES, Table

REJECTED_PROFILES = define_reject_table("refused_profiles", PROFILE_FETCHES.columns)

# Last applied `fetch_id` per ticker, so that a late-arriving older response cannot overwrite a newer one.
STREAMED_PROFILES = Table(
    "streamed_profiles", PROFILE_FETCHES.pick("ticker", "fetch_id"), key=("ticker",)
)

_PROFILE_RULES = [
    Rule("no_json_object", "profile IS NULL"),
    *length_rules(COMPANY, COMPANY.columns),
]


def follow_profiles(
    store: Store, fetches: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts each ticker's latest valid profile by `fetch_id`. No company is deactivated."""
    return start_stream(store, "companies", fetches, apply_profiles, every)


def apply_profiles(store: Store, changes: Changes, batch: DataFrame) -> None:
    """Stage one micro-batch: upsert newer profiles and quarantine those that are unparseable or exceed length limits.

    The company table is written only if a profile changes it.
    """
    parsed_df = batch.withColumn(
        "profile", parse_profile(F.col("payload"))
    ).withColumns(company_attributes())
    with_reason_df = parsed_df.withColumn(
        "reason", first_violation(_PROFILE_RULES)
    ).drop("profile")
    checked_df = materialize(
        with_reason_df.withColumn(
            "payload", F.expr("if(reason IS NULL, NULL, payload)")
        )
    )
    quarantine_rows(changes, REJECTED_PROFILES, checked_df)
    valid_df = checked_df.filter("reason IS NULL").select(
        "ticker", "fetch_id", *COMPANY_ATTRIBUTES
    )
    applied_ids_df = store.read(STREAMED_PROFILES).withColumnRenamed(
        "fetch_id", "applied_id"
    )
    latest_df = deduplicate_by_latest(valid_df, ["ticker"], "fetch_id").join(
        applied_ids_df, "ticker", "left"
    )
    updates_df = materialize(
        latest_df.filter("applied_id IS NULL OR applied_id < fetch_id")
    )
    if not updates_df.isEmpty():
        changes.upsert(STREAMED_PROFILES, updates_df)
    companies_df = updates_df.selectExpr(
        "ticker", *COMPANY_ATTRIBUTES, "true AS is_active"
    )
    if not companies_df.subtract(store.read(COMPANY)).isEmpty():
        changes.replace(COMPANY, upsert_companies(store.read(COMPANY), updates_df))


def stream_company_upsert(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run the profile stream to completion on a trial store and return the full company table."""
    store = create_trial_store(spark, data_dir, store_dir)
    follow_profiles(
        store, stream_table(spark, data_dir, PROFILE_FETCHES)
    ).awaitTermination()
    return store.read(COMPANY)
