"""Clean raw provider bars and convert them to the storage schema."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.errors import MissingColumn
from closebell.functions.bars import bar_rejection_reason, is_complete, ohlc_is_valid
from closebell.functions.dates import to_trade_date
from closebell.functions.decimals import to_price, to_volume
from closebell.operators.merge import deduplicate_by_latest
from closebell.tables import BAR_KEY, BAR_VALUE_FIELDS, PRICE_FIELDS, PRICES, RAW_BARS

# Provider and landing column names, in the same order as BAR_FIELDS.
PROVIDER_FIELDS = ("Date", "Open", "High", "Low", "Close", "Adj Close", "Volume")
LANDED_FIELDS = (
    "bar_date",
    "raw_open",
    "raw_high",
    "raw_low",
    "raw_close",
    "raw_adj_close",
    "raw_volume",
)
BAR_FIELDS = {"bar_date": "string", **dict.fromkeys(BAR_VALUE_FIELDS, "double")}

_ARRIVAL_COLUMNS = ("ingest_seq", "landed_at")


class CleanedBars(NamedTuple):
    bars: DataFrame
    unconvertible: DataFrame


def standardize(raw_bars: DataFrame) -> DataFrame:
    """Map raw bars to the storage column names and add a nullable `trade_date`, preserving all rows.

    Accepts provider, landing or storage column names. Other columns are dropped, except for
    ingestion metadata. A DataFrame with no columns is treated as empty.
    """
    if not raw_bars.columns:
        raw_bars = RAW_BARS.empty(raw_bars.sparkSession).drop(*_ARRIVAL_COLUMNS)
    columns = set(raw_bars.columns)
    source_cols = max(
        (LANDED_FIELDS, PROVIDER_FIELDS, BAR_FIELDS),
        key=lambda names: len(columns.intersection(names)),
    )
    if missing := [name for name in ("ticker", *source_cols) if name not in columns]:
        raise MissingColumn(f"bars lack {', '.join(missing)}")
    casts = (
        f"CAST(`{old}` AS {dtype}) AS {new}"
        for old, (new, dtype) in zip(source_cols, BAR_FIELDS.items())
    )
    metadata_cols = (name for name in _ARRIVAL_COLUMNS if name in columns)
    return raw_bars.selectExpr(*metadata_cols, "ticker", *casts).withColumn(
        "trade_date", to_trade_date("bar_date")
    )


def unpivot_tickers(wide_df: DataFrame) -> DataFrame:
    """Unpivot a `Date` column and one struct column per ticker into one row per ticker and date."""
    tickers = [
        "`" + name.replace("`", "``") + "`"
        for name in wide_df.columns
        if name != "Date"
    ]
    return (
        wide_df.unpivot("Date", tickers, "ticker", "bar")
        .filter("bar IS NOT NULL")
        .select("ticker", "Date", "bar.*")
    )


def clean_bars(raw_bars: DataFrame) -> CleanedBars:
    """Drop incomplete bars, cast the rest and flag those whose open or close is out of range.

    Prices are not rounded and duplicates are kept. Complete bars whose date or volume cannot
    be converted are returned separately with a `reason`. Does not trigger a shuffle.
    """
    complete_bars = standardize(raw_bars).filter(is_complete())
    sequence_cols = ["ingest_seq"] if "ingest_seq" in complete_bars.columns else []
    volume = to_volume("volume")
    reason = F.when(F.isnull("trade_date"), "bad_date").when(
        volume.isNull(), "volume_out_of_range"
    )
    validated = complete_bars.withColumn("reason", reason)
    return CleanedBars(
        validated.filter("reason IS NULL").select(
            *sequence_cols,
            *BAR_KEY,
            *PRICE_FIELDS,
            volume.alias("volume"),
            ohlc_is_valid().alias("ohlc_valid"),
        ),
        validated.filter("reason IS NOT NULL").select(
            *sequence_cols, "ticker", "bar_date", "volume", "reason"
        ),
    )


def quality_measures() -> list[Column]:
    """Return aggregates counting total, incomplete, and complete but flagged rows in standardized bars."""
    complete = is_complete()
    return [
        F.count("*").alias("raw_rows"),
        F.count_if(~complete).alias("dropped_rows"),
        F.count_if(complete & ~ohlc_is_valid()).alias("flagged_rows"),
    ]


def filter_dated_bars(raw_bars: DataFrame) -> DataFrame:
    """Return complete bars with a parseable date, without validating their values."""
    return standardize(raw_bars).filter(is_complete()).filter("trade_date IS NOT NULL")


def get_latest_deliveries(raw_bars: DataFrame) -> DataFrame:
    """Return the latest complete delivery per ticker and date, unrounded, with the delivery count."""
    deliveries = filter_dated_bars(raw_bars).select(
        *BAR_KEY, "ingest_seq", *BAR_VALUE_FIELDS
    )
    return deduplicate_by_latest(
        deliveries, BAR_KEY, "ingest_seq", F.count("*").alias("deliveries")
    )


def get_latest_storable_bars(raw_bars: DataFrame) -> DataFrame:
    """Return the latest non-rejected delivery per ticker and date, converted to the storage format."""
    accepted = (
        standardize(raw_bars)
        .filter(bar_rejection_reason().isNull())
        .select(*BAR_KEY, "ingest_seq", *BAR_VALUE_FIELDS)
    )
    return to_stored_format(deduplicate_by_latest(accepted, BAR_KEY, "ingest_seq"))


def to_stored_format(bars: DataFrame) -> DataFrame:
    """Set `ohlc_valid` from unrounded prices, then round prices and truncate volume. Out-of-range values become null."""
    price_cols = {name: to_price(name) for name in PRICE_FIELDS}
    return bars.withColumns(
        {"ohlc_valid": ohlc_is_valid(), **price_cols, "volume": to_volume("volume")}
    )


def round_staged(staged: DataFrame) -> DataFrame:
    """Cast manually staged rows to storage types. Out-of-range prices become null; null flags default to valid."""
    return staged.withColumns({name: to_price(name) for name in PRICE_FIELDS}).fillna(
        dict(PRICES.defaults)
    )
