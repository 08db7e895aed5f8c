"""Column expressions for normalizing tickers and parsing JSON company profiles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each provider profile field we use to the company column it populates.
PROFILE_FIELD_MAP = {
    "longName": "company_name",
    "shortName": "company_name",
    "sector": "sector",
    "industry": "industry",
    "country": "country",
    "exchange": "exchange",
}

_PROFILE_ARRAY_SCHEMA = (
    "array<struct<"
    + ", ".join(f"{field}: string" for field in PROFILE_FIELD_MAP)
    + ">>"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def normalize_ticker(symbol: Column) -> Column:
    """Convert a listed symbol to the provider format, which hyphenates share classes: AB.C becomes AB-C."""
    return F.replace(symbol, F.lit("."), F.lit("-"))


def parse_profile(payload: Column) -> Column:
    """Parse a payload into a struct of profile fields, or null unless it is exactly one JSON object."""
    # from_json ignores trailing content after the first value. To detect it, wrap the payload in an
    # array followed by a sentinel object, and accept it only if the sentinel is the second element.
    sentinel = F.xxhash64(payload).cast("string")
    json_array = F.concat(
        F.lit("["), payload, F.lit(',{"longName":"'), sentinel, F.lit('"}]')
    )
    well_formed = F.filter(
        F.array(F.from_json(json_array, _PROFILE_ARRAY_SCHEMA, _STRICT_JSON_OPTIONS)),
        lambda values: F.get(values, 1)["longName"] == sentinel,
    )
    return F.get(F.flatten(well_formed), 0)


def company_attributes(
    profile_col: str = "profile", ticker_col: str = "ticker"
) -> dict[str, Column]:
    """Derive the company columns from a parsed profile. All are null if the profile is null.

    The company name falls back from the long name to the short name to the ticker. An empty
    name triggers the fallback, but a whitespace-only name does not.
    """
    name_expr = f"coalesce(nullif({profile_col}.longName, ''), nullif({profile_col}.shortName, ''), {ticker_col})"
    return {
        "company_name": F.expr(
            f"CASE WHEN {profile_col} IS NOT NULL THEN {name_expr} END"
        ),
        **{
            field: F.col(f"{profile_col}.{field}")
            for field, column in PROFILE_FIELD_MAP.items()
            if field == column
        },
    }
