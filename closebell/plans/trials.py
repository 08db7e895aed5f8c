"""Trial runs: dry-run a job against a directory of tables without modifying that directory.

The job writes to an isolated store and uses a fixed clock, so two trials can be compared row by
row. Each job has a companion function taking `(spark, data_dir, store_dir)` that runs its trial and
returns the result. In a trial, a `DataRejected` is logged and recorded in the trial's job
history instead of being raised.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from closebell.session import new_scratch_dir
from closebell.sinks.store import Store
from closebell.tables import COMPANY, ERROR_LOG, JOB_HISTORY, PRICES, Table

TRIAL_TIME = datetime(2017, 1, 13, tzinfo=UTC)
TRIAL_SEED_TABLES = (COMPANY, PRICES, JOB_HISTORY, ERROR_LOG)


def create_trial_store(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    seed_tables: Sequence[Table] = TRIAL_SEED_TABLES,
) -> Store:
    """Create a store seeded from `data_dir`, in `store_dir` or by default under the shared scratch directory.

    The indicator table starts empty, so afterwards it contains only the rows written by the trial.
    """
    return Store(
        spark,
        store_dir or new_scratch_dir(spark, "trial"),
        data_dir,
        seed_tables,
        lambda: TRIAL_TIME,
    )
