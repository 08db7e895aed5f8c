"""Job health reports built from the job history and the error log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.functions.dates import MICROS_PER_DAY, MICROS_PER_SECOND, utc_day
from closebell.operators.constraints import Rule, find_violations
from closebell.operators.lookup import lookup
from closebell.sources.folder import read_table
from closebell.tables import ERROR_LOG, JOB_HISTORY

_JOB_HISTORY_RULES = [
    Rule(
        "abandoned",
        f"job_status = 'running' AND unix_micros(latest) - unix_micros(started_at) > {MICROS_PER_DAY}",
    ),
    Rule("failed_without_cause", "job_status = 'failed' AND fatal_errors = 0"),
    Rule("error_count_mismatch", "failed_record != ticker_errors"),
    Rule("uncounted_tickers", "total_record != bigint(success_record) + failed_record"),
]


def run_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize run counts by status, ticker counts and durations per job and UTC start date."""
    duration_seconds = F.expr(
        f"(unix_micros(ended_at) - unix_micros(started_at)) / {MICROS_PER_SECOND}"
    )
    history_df = read_table(spark, data_dir, JOB_HISTORY).withColumns(
        {"run_day": utc_day("started_at"), "seconds": duration_seconds}
    )
    return history_df.groupBy("job_name", "run_day").agg(
        F.expr("count(*) AS run_count"),
        F.expr("count_if(job_status = 'success') AS success_runs"),
        F.expr("count_if(job_status = 'partial_success') AS partial_runs"),
        F.expr("count_if(job_status = 'failed') AS failed_runs"),
        F.expr("count_if(job_status = 'running') AS open_runs"),
        F.expr("coalesce(sum(total_record), 0) AS total_tickers"),
        F.expr("coalesce(sum(failed_record), 0) AS failed_tickers"),
        F.avg("seconds").alias("mean_seconds"),
        F.max("seconds").alias("max_seconds"),
    )


def error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count errors and affected runs and tickers per job, step, task and error type, with the latest message.

    The counts and the latest message are aggregated separately to keep the message text out of
    the distinct-count shuffles.
    """
    group_cols = ["job_name", "pipeline_step", "task_name", "error_type"]
    job_names_df = read_table(spark, data_dir, JOB_HISTORY).select("job_id", "job_name")
    errors_df = lookup(
        read_table(spark, data_dir, ERROR_LOG),
        job_names_df,
        ["job_id"],
        spread_by="error_id",
    )
    grouped_errors = errors_df.groupBy(F.struct(*group_cols).alias("kind"))
    counts_df = grouped_errors.agg(
        F.expr("count(*) AS error_count"),
        F.expr("count(DISTINCT job_id) AS run_count"),
        F.expr("count(DISTINCT ticker) AS ticker_count"),
        F.expr("count_if(ticker IS NULL) AS fatal_count"),
        F.expr("min(occurred_at) AS first_at"),
        F.expr("max(occurred_at) AS last_at"),
    )
    messages_df = grouped_errors.agg(
        F.expr("max_by(error_msg, struct(occurred_at, error_id)) AS last_msg")
    )
    return counts_df.join(messages_df, "kind").select(
        "kind.*", *counts_df.columns[1:], "last_msg"
    )


def failing_ticker_streaks(
    spark: SparkSession, data_dir: str, min_days: int = 2
) -> DataFrame:
    """Find streaks of consecutive UTC days on which a ticker's extraction failed, which may indicate delisting."""
    errors_df = read_table(spark, data_dir, ERROR_LOG).filter(
        "ticker IS NOT NULL AND pipeline_step = 'extract'"
    )
    daily_df = errors_df.groupBy(
        "ticker", "task_name", utc_day("occurred_at").alias("day")
    ).count()
    streak_expr = "date_sub(day, row_number() OVER (PARTITION BY ticker, task_name ORDER BY day)) AS streak"
    streaks_df = (
        daily_df.selectExpr("*", streak_expr)
        .groupBy("ticker", "task_name", "streak")
        .agg(
            F.expr("min(day) AS first_day"),
            F.expr("max(day) AS last_day"),
            F.expr("int(count(*)) AS day_count"),
            F.expr("sum(count) AS error_count"),
        )
    )
    return streaks_df.filter(f"day_count >= {min_days}").drop("streak")


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that were left running for over a day, failed without a logged cause, or have mismatched counts."""
    history_df = read_table(spark, data_dir, JOB_HISTORY)
    error_counts_df = (
        read_table(spark, data_dir, ERROR_LOG)
        .groupBy("job_id")
        .agg(
            F.expr("count(ticker) AS ticker_errors"),
            F.expr("count_if(ticker IS NULL) AS fatal_errors"),
        )
    )
    runs_df = (
        history_df.join(error_counts_df, "job_id", "left")
        .fillna({"ticker_errors": 0, "fatal_errors": 0})
        .withColumn("latest", history_df.agg(F.max("started_at")).scalar())
    )
    detail_cols = ["job_status", "ticker_errors", "fatal_errors"]
    return find_violations(
        runs_df, _JOB_HISTORY_RULES, "job_id", *detail_cols
    ).selectExpr("job_id", "rule_name AS finding", *detail_cols)
