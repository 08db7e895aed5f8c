"""Catch up on missed nightly runs by running the price refresh once per landing day."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.errors import DataRejected
from closebell.functions.dates import on_utc_day, utc_day
from closebell.operators.key_ranges import range_pruned_join
from closebell.plans import price_run, runs
from closebell.plans.runs import RunSummary, audited_run
from closebell.plans.trials import create_trial_store
from closebell.settings import RefreshPolicy
from closebell.sinks.store import Store
from closebell.sources.folder import read_table
from closebell.tables import BAR_KEY, PRICES, RAW_BARS, Table

REPLAYED_BARS = Table(
    "replayed_bars", {**PRICES.pick(*BAR_KEY), "written_on": "date", "job_id": "bigint"}
)

# Checkpoint of the highest `ingest_seq` processed for each landing day.
_REPLAY_PROGRESS_KEY = "replayed_arrivals"


def replay_missed_days(
    store: Store, raw_bars: DataFrame, policy: RefreshPolicy = RefreshPolicy()
) -> dict[date, RunSummary | DataRejected]:
    """Run one refresh per UTC day of `landed_at`, in chronological order.

    Days must be loaded sequentially because each run advances the cursors that determine what the
    next one extracts. A rejected day loads nothing and does not block later days. Progress is
    committed with each day's data, so an interrupted replay resumes at the first unfinished day.
    Late-arriving rows for a day that was already replayed trigger another run for that day.
    """
    daily_seq_ranges = (
        raw_bars.groupBy(utc_day("landed_at"))
        .agg(F.min("ingest_seq"), F.max("ingest_seq"))
        .collect()
    )
    outcomes = {}
    for day, min_seq, max_seq in sorted(daily_seq_ranges):
        progress = store.mark(_REPLAY_PROGRESS_KEY) or {}
        watermark = progress.get(str(day), min_seq - 1)
        if max_seq <= watermark:
            continue
        day_bars = raw_bars.filter(
            on_utc_day("landed_at", day)
            & F.col("ingest_seq").between(watermark + 1, max_seq)
        )
        progress = progress | {str(day): max_seq}
        try:
            outcomes[day] = _replay_day(store, day_bars, day, progress, policy)
        except DataRejected as error:
            outcomes[day] = error
            with store.changes() as changes:
                changes.mark(_REPLAY_PROGRESS_KEY, progress)
    return outcomes


def _replay_day(
    store: Store, day_bars: DataFrame, day: date, progress: dict, policy: RefreshPolicy
) -> RunSummary:
    with audited_run(store, runs.STOCK_JOB, runs.PLAN_REFRESH) as run:
        plan = price_run.make_plan(store, policy)
        loaded = price_run.load(run, plan, price_run.extract(run, plan, day_bars))
        replayed = loaded.withColumns(
            {"written_on": F.lit(day), "job_id": F.lit(run.summary.job_id)}
        )
        run.changes.append(REPLAYED_BARS, replayed)
        run.changes.mark(_REPLAY_PROGRESS_KEY, progress)
    return run.summary


def scheduled_refresh_replay(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run the replay in a trial store and return all stored bars, each with the landing day of its last write."""
    store = create_trial_store(spark, data_dir, store_dir)
    replay_missed_days(store, read_table(spark, data_dir, RAW_BARS))
    last_writes = (
        store.read(REPLAYED_BARS)
        .groupBy(*BAR_KEY)
        .agg(F.expr("max_by(written_on, job_id) AS written_on"))
    )
    prices = store.read(PRICES).select(
        *BAR_KEY, "close_price", "adj_close_price", "volume"
    )
    return range_pruned_join(prices, last_writes, BAR_KEY)
