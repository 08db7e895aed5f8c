"""Row-level validation of unrounded bars, using the columns produced by `operators.cleaning.standardize`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from closebell.functions.decimals import (
    NEGATIVE_ROUNDING_THRESHOLD,
    PRICE_OVERFLOW_THRESHOLD,
    LONG_OVERFLOW_THRESHOLD,
)
from closebell.tables import BAR_VALUE_FIELDS, PRICE_FIELDS, PRICE_TYPE

_MISSING_VALUE = " OR ".join(
    [
        "ticker IS NULL",
        "bar_date IS NULL",
        *(f"{name} IS NULL OR isnan({name})" for name in BAR_VALUE_FIELDS),
    ]
)

# Conditions under which the store would reject a bar after rounding its prices and truncating its volume.
_REJECTION_CONDITIONS = {
    "missing_value": _MISSING_VALUE,
    "bad_date": "trade_date IS NULL",
    "out_of_range": " OR ".join(
        [
            *(f"abs({name}) >= {PRICE_OVERFLOW_THRESHOLD}" for name in PRICE_FIELDS),
            f"abs(volume) >= {LONG_OVERFLOW_THRESHOLD}",
        ]
    ),
    "negative_value": f"least({', '.join(PRICE_FIELDS)}) <= {NEGATIVE_ROUNDING_THRESHOLD} OR volume <= -1",
    "high_below_low": (
        f"high_price < low_price AND try_cast(high_price AS {PRICE_TYPE}) < try_cast(low_price AS {PRICE_TYPE})"
    ),
}


def is_complete() -> Column:
    """Check that no ticker, date, price or volume is null or NaN. Empty strings and infinity count as present."""
    return F.expr(f"NOT ({_MISSING_VALUE})")


def ohlc_is_valid() -> Column:
    """Check that open and close are between low and high, inclusive. The adjusted close is not checked."""
    return F.expr(
        "low_price <= least(open_price, close_price) AND greatest(open_price, close_price) <= high_price"
    )


def bar_rejection_reason() -> Column:
    """Return the first reason the store would reject the bar, or null if there is none."""
    return F.expr(
        "CASE "
        + " ".join(
            f"WHEN {condition} THEN '{reason}'"
            for reason, condition in _REJECTION_CONDITIONS.items()
        )
        + " END"
    )
