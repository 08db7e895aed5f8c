"""Schemas, keys and constraints of the landing tables and the stored tables."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from closebell.settings import MOVING_AVERAGE_WINDOWS

# Maps each possible month partition value (yyyyMM) to the first day of that month.
_MONTH_START_DATES = {
    f"{year}{month:02}": date(year, month, 1)
    for year in range(1970, 2100)
    for month in range(1, 13)
}
_FIRST_MONTH = min(_MONTH_START_DATES.values())
_LAST_MONTH = max(_MONTH_START_DATES.values())


@dataclass(frozen=True)
class Partitioning:
    """Partitions a table into one directory per value of a non-null SQL expression.

    With `clustered`, rows are shuffled into evenly sized files sorted by the table's key.
    """

    name: str
    expression: str
    clustered: bool = False

    def holds(self, partitions: Iterable[object]) -> str:
        """Return a SQL predicate that is true for rows in `partitions`, and false or null for all others."""
        return f"({self.expression}) IN ({', '.join(map(repr, sorted(partitions)))})"


class TradeMonthPartitioning(Partitioning):
    """Monthly partitioning that filters on `trade_date` ranges to allow Parquet predicate pushdown."""

    def holds(self, partitions: Iterable[object]) -> str:
        month_starts = {
            _MONTH_START_DATES[month]
            for month in map(str, partitions)
            if month in _MONTH_START_DATES
        }
        month_ends = {
            (start + timedelta(days=31)).replace(day=1) for start in month_starts
        }
        range_predicates = []
        # Merge consecutive months into one range. The last partition also contains rows with a null date.
        for start, end in zip(
            sorted(month_starts - month_ends), sorted(month_ends - month_starts)
        ):
            lower_bound = (
                f"trade_date >= DATE '{start}'" if start > _FIRST_MONTH else "true"
            )
            upper_bound = (
                f"AND trade_date < DATE '{end}'"
                if end <= _LAST_MONTH
                else "OR trade_date IS NULL"
            )
            range_predicates.append(f"({lower_bound} {upper_bound})")
        return " OR ".join(range_predicates) or "false"


@dataclass(frozen=True)
class Table:
    """A table's schema and constraints.

    Each row has a foreign key to `parent`. `breaches` maps the name of each check constraint to the
    SQL condition that violates it; a null result is not a violation. `defaults` fill columns missing
    from a batch, and `stamp` names the timestamp column that records when a key was first written.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    parent: "Table | None" = None
    required: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    breaches: Mapping[str, str] = field(default_factory=dict)
    defaults: Mapping[str, object] = field(default_factory=dict)
    stamp: str | None = None
    partitioning: Partitioning | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def file_name(self) -> str:
        """The name of the table's Parquet file or directory in a plain data directory."""
        return f"{self.name}.parquet"

    def pick(self, *names: str) -> dict[str, str]:
        """Return the given columns with their types, for declaring a related table."""
        return {name: self.columns[name] for name in names}

    def conform(self, rows: DataFrame, *extra_columns: str) -> DataFrame:
        """Select and cast the columns of `rows` to match the table schema, followed by `extra_columns`."""
        cast_exprs = (
            f"CAST(`{name}` AS {data_type}) AS `{name}`"
            for name, data_type in self.columns.items()
        )
        return rows.selectExpr(*cast_exprs, *extra_columns)

    def partitions_in(self, rows: DataFrame) -> list[object]:
        """Return the distinct partition values of `rows`."""
        return rows.selectExpr(f"collect_set({self.partitioning.expression})").first()[
            0
        ]

    def rows(
        self, spark: SparkSession, records: Sequence[Mapping[str, object]]
    ) -> DataFrame:
        """Create a small DataFrame from dicts, with null for missing columns. No Python worker is started."""
        schema = StructType.fromDDL(self.ddl)
        return spark.createDataFrame(
            pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        null_columns = ", ".join(
            f"CAST(NULL AS {data_type}) AS `{name}`"
            for name, data_type in self.columns.items()
        )
        return spark.sql(f"SELECT {null_columns} LIMIT 0")


PRICE_TYPE = "decimal(12,4)"
BAR_KEY = ("ticker", "trade_date")
PRICE_FIELDS = (
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "adj_close_price",
)
BAR_VALUE_FIELDS = (*PRICE_FIELDS, "volume")
COMPANY_ATTRIBUTES = ("company_name", "sector", "industry", "country", "exchange")
RUN_COUNT_FIELDS = ("total_record", "success_record", "failed_record")
ERROR_FIELDS = ("ticker", "pipeline_step", "task_name", "error_type", "error_msg")
INDICATOR_TYPES = {
    "daily_return": "decimal(10,6)",
    "volume_change_rate": "decimal(12,4)",
    **{f"ma{window_size}": PRICE_TYPE for window_size in MOVING_AVERAGE_WINDOWS},
}

# Allowed values of `job_status` and `pipeline_step`.
JOB_STATUSES = ("running", "success", "failed", "partial_success")
PIPELINE_STEPS = ("extract", "transform", "load")

# Out-of-range dates are clamped to the first or last month, which bounds the number of partitions.
BY_TRADE_MONTH = TradeMonthPartitioning(
    "trade_month",
    f"greatest({_FIRST_MONTH:%Y%m}, least({_LAST_MONTH:%Y%m}, year(trade_date) * 100 + month(trade_date)))",
    clustered=True,
)

# Runs with nearby ids share a partition (a page), so closing the latest runs rewrites little data. Page
# numbers wrap around, which bounds the number of partitions regardless of how the ids are distributed.
RUN_PAGE_BITS, RUN_PAGES = 12, 128
BY_RUN_PAGE = Partitioning(
    "run_page",
    f"pmod(shiftright(job_id, {RUN_PAGE_BITS}), {RUN_PAGES})",
    clustered=True,
)

COMPANY = Table(
    "company",
    {
        "ticker": "string",
        **dict.fromkeys(COMPANY_ATTRIBUTES, "string"),
        "is_active": "boolean",
    },
    key=("ticker",),
    required=("ticker", "company_name", "is_active"),
    max_lengths={
        "ticker": 10,
        "company_name": 200,
        "sector": 100,
        "industry": 100,
        "country": 50,
        "exchange": 50,
    },
    defaults={"is_active": True},
)

PRICES = Table(
    "daily_stock_price",
    {
        "ticker": "string",
        "trade_date": "date",
        **dict.fromkeys(PRICE_FIELDS, PRICE_TYPE),
        "volume": "bigint",
        "ohlc_valid": "boolean",
        "created_at": "timestamp",
    },
    key=BAR_KEY,
    parent=COMPANY,
    required=(*BAR_KEY, *BAR_VALUE_FIELDS, "ohlc_valid", "created_at"),
    max_lengths={"ticker": 10},
    breaches={
        **{
            f"negative_{name.removesuffix('_price')}": f"{name} < 0"
            for name in BAR_VALUE_FIELDS
        },
        "high_below_low": "high_price < low_price",
        "flag_mismatch": (
            "ohlc_valid AND (low_price > open_price OR low_price > high_price OR low_price > close_price"
            " OR high_price < open_price OR high_price < close_price)"
        ),
    },
    defaults={"ohlc_valid": True},
    stamp="created_at",
    partitioning=BY_TRADE_MONTH,
)

INDICATORS = Table(
    "daily_stock_indicator",
    {**PRICES.pick(*BAR_KEY), **INDICATOR_TYPES, "created_at": "timestamp"},
    key=BAR_KEY,
    parent=PRICES,
    required=(*BAR_KEY, "created_at"),
    max_lengths={"ticker": 10},
    stamp="created_at",
    partitioning=BY_TRADE_MONTH,
)

JOB_HISTORY = Table(
    "etl_job_history",
    {
        "job_id": "bigint",
        "job_name": "string",
        "started_at": "timestamp",
        "ended_at": "timestamp",
        "job_status": "string",
        **dict.fromkeys(RUN_COUNT_FIELDS, "int"),
    },
    key=("job_id",),
    required=("job_id", "job_name", "started_at", "job_status"),
    max_lengths={"job_name": 100, "job_status": 20},
    breaches={
        "bad_status": f"job_status NOT IN {JOB_STATUSES}",
        "ends_before_start": "ended_at < started_at",
    },
    stamp="started_at",
    partitioning=BY_RUN_PAGE,
)

ERROR_LOG = Table(
    "etl_error_log",
    {
        "error_id": "bigint",
        "job_id": "bigint",
        **dict.fromkeys(ERROR_FIELDS, "string"),
        "occurred_at": "timestamp",
    },
    key=("error_id",),
    parent=JOB_HISTORY,
    required=(
        "error_id",
        "job_id",
        "pipeline_step",
        "task_name",
        "error_type",
        "error_msg",
        "occurred_at",
    ),
    max_lengths={
        "ticker": 10,
        "pipeline_step": 20,
        "task_name": 100,
        "error_type": 100,
    },
    breaches={"bad_step": f"pipeline_step NOT IN {PIPELINE_STEPS}"},
    stamp="occurred_at",
)

STORED_TABLES = (COMPANY, PRICES, INDICATORS, JOB_HISTORY, ERROR_LOG)

RAW_BARS = Table(
    "raw_bars",
    {
        "ingest_seq": "bigint",
        "ticker": "string",
        "bar_date": "string",
        **dict.fromkeys(
            (
                "raw_open",
                "raw_high",
                "raw_low",
                "raw_close",
                "raw_adj_close",
                "raw_volume",
            ),
            "double",
        ),
        "repaired": "boolean",
        "landed_at": "timestamp",
    },
    key=("ingest_seq",),
)

_RESPONSE_COLUMNS = {
    "fetched_at": "timestamp",
    "payload": "string",
    "error_type": "string",
    "error_msg": "string",
}

BAR_FETCHES = Table(
    "bar_fetches",
    {"fetch_id": "bigint", "ticker": "string", **_RESPONSE_COLUMNS},
    key=("fetch_id",),
)

PROFILE_FETCHES = Table(
    "profile_fetches",
    {"fetch_id": "bigint", "ticker": "string", "round_no": "int", **_RESPONSE_COLUMNS},
    key=("fetch_id",),
)

ROSTER_PAGES = Table(
    "roster_pages",
    {"page_id": "bigint", "url": "string", "fetched_at": "timestamp", "html": "string"},
    key=("page_id",),
)

STAGED_PRICES = Table(
    "staged_prices",
    {
        "stage_seq": "bigint",
        "load_id": "bigint",
        **PRICES.pick(*BAR_KEY),
        **dict.fromkeys(PRICE_FIELDS, "double"),
        **PRICES.pick("volume", "ohlc_valid"),
    },
    key=("stage_seq",),
)

RUN_MESSAGES = Table(
    "run_messages",
    {
        "msg_id": "bigint",
        "sent_at": "timestamp",
        "msg_kind": "string",
        **JOB_HISTORY.pick("job_id", "job_name", "job_status", *RUN_COUNT_FIELDS),
    },
    key=("msg_id",),
)

PENDING_ERRORS = Table(
    "pending_errors",
    {
        "msg_id": "bigint",
        "sent_at": "timestamp",
        **ERROR_LOG.pick("job_id", *ERROR_FIELDS),
    },
    key=("msg_id",),
)
