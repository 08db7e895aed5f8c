"""Parse bars from provider responses: comma-separated text whose field order varies by response.

The first line is the header. A second header row, which repeats the ticker under every field,
starts with a comma. Lines end in LF or CRLF and values are never quoted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.functions.decimals import finite_or_null
from closebell.operators.cleaning import BAR_FIELDS, PROVIDER_FIELDS
from closebell.tables import BAR_VALUE_FIELDS

_LINE_END_PATTERN = r"\r?\n"

# A cast alone would also accept Java-specific literals such as "1f" and "0x1p3".
_NUMBER_PATTERN = r"^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$"


def flatten_responses(responses: DataFrame) -> DataFrame:
    """Explode each `payload` into one row per bar, numbered by `bar_no` and using the store's column names.

    Other input columns are preserved. Missing cells and values that are not finite numbers become null.
    A response that lacks a required field produces no rows. No shuffle is needed.
    """
    passthrough_columns = [name for name in responses.columns if name != "payload"]
    lines = F.filter(
        F.split("payload", _LINE_END_PATTERN),
        lambda line, i: (i > 0) & (line != "") & ~line.startswith(","),
    )
    position_exprs = (
        f"int(array_position(header, '{source}')) - 1 AS {target}"
        for source, target in zip(PROVIDER_FIELDS, BAR_FIELDS)
    )
    lines_df = (
        responses.filter(F.size(_missing_fields()) == 0)
        .withColumn("header", _parse_header())
        .selectExpr(*passthrough_columns, "payload", *position_exprs)
        .select(
            *passthrough_columns,
            *BAR_FIELDS,
            F.posexplode(lines).alias("index", "line"),
        )
    )
    raw_values_df = lines_df.withColumn("cells", F.split("line", ",")).selectExpr(
        *passthrough_columns,
        "index + 1 AS bar_no",
        *(f"get(cells, {name}) AS {name}" for name in BAR_FIELDS),
    )
    numeric_casts = {
        name: F.expr(
            f"if({name} RLIKE r'{_NUMBER_PATTERN}', try_cast({name} AS double), NULL)"
        )
        for name in BAR_VALUE_FIELDS
    }
    return raw_values_df.withColumns(numeric_casts).withColumns(
        {name: finite_or_null(name) for name in BAR_VALUE_FIELDS}
    )


def find_incomplete_responses(responses: DataFrame) -> DataFrame:
    """Return non-empty responses whose header lacks required fields, listing those in `missing_fields`."""
    checked_df = responses.filter("payload != ''").withColumn(
        "missing_fields", _missing_fields()
    )
    return checked_df.filter("size(missing_fields) > 0").drop("payload")


def _parse_header() -> Column:
    return F.split(F.split("payload", _LINE_END_PATTERN, 2)[0], ",")


def _missing_fields() -> Column:
    return F.array_except(F.lit(list(PROVIDER_FIELDS)), _parse_header())
