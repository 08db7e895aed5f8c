"""Apply messages from external collectors to the job history and error log tables.

Messages may be delivered more than once, so they are deduplicated by `msg_id`, including across
job reruns. Messages that violate a table constraint are quarantined with the rejection reason.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.operators.constraints import (
    Rule,
    first_violation,
    length_rules,
    not_null_rules,
    row_rules,
)
from closebell.operators.lookup import lookup
from closebell.plans.rejects import define_reject_table, quarantine_rows
from closebell.plans.runs import append_with_new_ids
from closebell.plans.trials import create_trial_store
from closebell.session import materialize
from closebell.sinks.store import Store
from closebell.sources.folder import read_table
from closebell.tables import (
    ERROR_LOG,
    JOB_HISTORY,
    PENDING_ERRORS,
    RUN_COUNT_FIELDS,
    RUN_MESSAGES,
    Partitioning,
    Table,
)

APPLIED_MESSAGES = Table(
    "applied_messages",
    {"target_table": "string", "msg_id": "bigint"},
    partitioning=Partitioning("applied_to", "target_table"),
)
REJECTED_RUN_MESSAGES = define_reject_table(
    "refused_run_messages", RUN_MESSAGES.columns, ["msg_id"]
)
REJECTED_ERROR_REPORTS = define_reject_table(
    "refused_error_reports", PENDING_ERRORS.columns, ["msg_id"]
)

_UNKNOWN_RUN_RULE = Rule("unknown_run", "started_at IS NULL")


def start_runs(store: Store, messages: DataFrame) -> None:
    """Append a `running` row per start message. IDs continue from the highest stored ID, in `msg_id` order."""
    rules = [
        Rule("unknown_kind", "msg_kind != 'start'"),
        *not_null_rules(JOB_HISTORY, ["job_name"]),
        *length_rules(JOB_HISTORY, ["job_name"]),
    ]
    starts = messages.filter("msg_kind != 'finish'").dropDuplicates(["msg_id"])
    validated = starts.withColumn("reason", first_violation(rules))
    columns = ["job_name", "sent_at AS started_at", "'running' AS job_status"]
    null_columns = [f"NULL AS {name}" for name in ("ended_at", *RUN_COUNT_FIELDS)]
    _append_accepted(
        store, JOB_HISTORY, validated, columns + null_columns, REJECTED_RUN_MESSAGES
    )


def finish_runs(store: Store, messages: DataFrame) -> None:
    """Update the end time, status and counts of existing runs from their finish messages.

    The latest message per run is applied, with ties broken by the highest `msg_id`. Its values,
    including nulls, overwrite the stored ones even if the run has already ended.
    """
    finishes = (
        messages.filter("msg_kind = 'finish'")
        .dropDuplicates(["msg_id"])
        .selectExpr("*", "sent_at AS ended_at")
    )
    known_runs = store.read(JOB_HISTORY).selectExpr(
        "job_id", "job_name AS run_name", "started_at"
    )
    reason = first_violation(
        [_UNKNOWN_RUN_RULE, *row_rules(JOB_HISTORY, ["job_status"])]
    )
    validated = materialize(
        lookup(finishes, known_runs, ["job_id"], spread_by="msg_id").withColumn(
            "reason", reason
        )
    )
    outcome = F.struct("ended_at", "msg_id", "job_status", *RUN_COUNT_FIELDS)
    finished_runs = (
        validated.filter("reason IS NULL")
        .groupBy("job_id", F.col("run_name").alias("job_name"), "started_at")
        .agg(F.max(outcome).alias("outcome"))
        .select("job_id", "job_name", "started_at", "outcome.*")
    )
    with store.changes() as changes:
        changes.upsert(JOB_HISTORY, materialize(finished_runs))
        quarantine_rows(changes, REJECTED_RUN_MESSAGES, validated)


def append_errors(store: Store, reports: DataFrame) -> None:
    """Append one error log row per valid report for a known run. Existing rows are not rewritten."""
    known_runs = store.read(JOB_HISTORY).select("job_id", "started_at")
    reason = first_violation(
        [*row_rules(ERROR_LOG, reports.columns), _UNKNOWN_RUN_RULE]
    )
    validated = lookup(
        reports.dropDuplicates(["msg_id"]), known_runs, ["job_id"], "msg_id"
    ).withColumn("reason", reason)
    columns = [name for name in reports.columns if name in ERROR_LOG.columns]
    _append_accepted(
        store,
        ERROR_LOG,
        validated,
        [*columns, "sent_at AS occurred_at"],
        REJECTED_ERROR_REPORTS,
    )


def _append_accepted(
    store: Store,
    table: Table,
    validated: DataFrame,
    columns: list[str],
    reject_table: Table,
) -> None:
    validated = materialize(
        validated.join(
            store.read(APPLIED_MESSAGES, [table.name]), "msg_id", "left_anti"
        )
    )
    accepted = validated.filter("reason IS NULL").selectExpr("msg_id", *columns)
    with store.changes() as changes:
        if count := accepted.count():
            append_with_new_ids(store, changes, table, accepted, ["msg_id"], count)
            changes.append(
                APPLIED_MESSAGES, accepted.withColumn("target_table", F.lit(table.name))
            )
        quarantine_rows(changes, reject_table, validated)


def run_start(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply the start messages in a trial store and return the resulting job history."""
    store = create_trial_store(spark, data_dir, store_dir)
    start_runs(store, read_table(spark, data_dir, RUN_MESSAGES))
    return store.read(JOB_HISTORY)


def run_finish(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply the finish messages in a trial store and return the resulting job history."""
    store = create_trial_store(spark, data_dir, store_dir)
    finish_runs(store, read_table(spark, data_dir, RUN_MESSAGES))
    return store.read(JOB_HISTORY)


def error_log_append(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Append the pending error reports in a trial store and return the resulting error log."""
    store = create_trial_store(spark, data_dir, store_dir)
    append_errors(store, read_table(spark, data_dir, PENDING_ERRORS))
    return store.read(ERROR_LOG)
