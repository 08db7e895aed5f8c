"""Exact arithmetic on prices and volumes.

Doubles are interpreted as their shortest decimal representation, and ties round away from zero.
Prices are expressed in ticks of 0.0001, so sums and quotients of stored prices need only
64-bit integers. Arguments are column names or SQL expressions.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from closebell.tables import PRICE_TYPE

TICKS_PER_UNIT = 10_000

# Preserves every digit of any double from 0.0001 up to the largest storable price.
UNROUNDED_PRICE_TYPE = "decimal(28,20)"

# Thresholds at which a double rounds to -0.0001 and 10^8 at four decimal places. Comparing against
# them validates the rounded price without casting it.
NEGATIVE_ROUNDING_THRESHOLD = "-0.00005D"
PRICE_OVERFLOW_THRESHOLD = "99999999.99995D"

LONG_OVERFLOW_THRESHOLD = f"{2**63}D"


def finite_or_null(value: str) -> Column:
    """Replace NaN and positive or negative infinity with null."""
    return F.expr(f"CASE WHEN abs({value}) < double('inf') THEN {value} END")


def to_price(value: str) -> Column:
    """Round a number to the store's price type, or return null if it is not finite or overflows."""
    return F.expr(f"try_cast({value} AS {PRICE_TYPE})")


def to_unrounded_price(value: str) -> Column:
    """Cast a number to a high-precision decimal that preserves the digits the store would round off."""
    return F.expr(f"try_cast({value} AS {UNROUNDED_PRICE_TYPE})")


def to_volume(value: str) -> Column:
    """Truncate a double toward zero, or return null if it is not finite or overflows a 64-bit integer."""
    return F.expr(
        f"CASE WHEN {value} >= -{LONG_OVERFLOW_THRESHOLD} AND {value} < {LONG_OVERFLOW_THRESHOLD} THEN bigint({value}) END"
    )


def to_ticks(price: str, data_type: str = "bigint") -> Column:
    """Convert a decimal price to a number of ticks."""
    return F.expr(f"CAST({price} * {TICKS_PER_UNIT} AS {data_type})")


def mean_price(tick_sum: str, count: int) -> Column:
    """Compute the exact mean of `count` prices from their sum in ticks, rounded to the price type."""
    return F.expr(
        _from_half_units(f"bigint(({tick_sum}) * 2) div {count}", DecimalType(12, 4))
    )


def relative_change(value: str, previous: str, result_type: DecimalType) -> Column:
    """Compute `value / previous - 1` exactly for integers or decimals, rounding only once.

    Returns null if `previous` is null or zero, or if the result overflows `result_type`.
    """
    half_units_per_unit = 2 * 10**result_type.scale
    overflow_ratio = 2 * 10 ** (result_type.precision - result_type.scale)
    abs_diff = f"abs(double({value}) - double({previous}))"
    half_units = f"""
        CASE WHEN {abs_diff} >= {overflow_ratio} * abs(double({previous})) THEN NULL
             WHEN {abs_diff} < {2**62 // half_units_per_unit} THEN ({value} - {previous}) * {half_units_per_unit} div {previous}
             ELSE ({value} + 0BD - {previous}) * {half_units_per_unit} div {previous}
        END"""
    return F.expr(_from_half_units(half_units, result_type))


def may_lose_precision(value: str) -> Column:
    """Check whether casting a double to `UNROUNDED_PRICE_TYPE` may lose digits."""
    return F.expr(f"{value} != 0 AND abs({value}) < {1 / TICKS_PER_UNIT}D")


def to_scaled_decimal(value: str, reference: str) -> Column:
    """Convert a double to a decimal scaled by the power of ten that brings `reference` near 1; null on overflow."""
    mantissa = f"substring_index(string({value}), 'E', 1)"
    exponent = f"coalesce(try_cast(split_part(string({value}), 'E', 2) AS int), 0) - floor(log10(abs({reference})))"
    return F.expr(
        f"try_cast(if({value} = 0, '0', {mantissa} || 'E' || ({exponent})) AS decimal(30,24))"
    )


def _from_half_units(half_units: str, result_type: DecimalType) -> str:
    # A quotient truncated to half units in the last place rounds to the same value as the exact
    # quotient. Plain decimal division would round to its own scale first, causing double rounding.
    half_unit = Decimal(5).scaleb(-result_type.scale - 1)
    return f"try_cast(({half_units}) * {half_unit:f}BD AS {result_type.simpleString()})"
