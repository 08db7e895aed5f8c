"""Edge-case tests for column expressions. The malformed dates, pages and profiles are synthetic."""

import math
import random
from datetime import UTC, date, datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from closebell.functions.companies import (
    company_attributes,
    normalize_ticker,
    parse_profile,
)
from closebell.functions.dates import to_trade_date, utc_day
from closebell.functions.decimals import finite_or_null, to_price, to_volume
from closebell.functions.markup import (
    cell_text,
    extract_first_table_rows,
    extract_row_cells,
)
from closebell.tables import Table
from tests import brute_force
from tests.awkward_tables import EDGE_DATES


def evaluate_expression(
    spark, expression: Column, data_type: str, inputs: list
) -> list:
    table = Table("inputs", {"place": "int", "x": data_type})
    df = table.rows(spark, [{"place": i, "x": x} for i, x in enumerate(inputs)])
    return [
        row.y for row in sorted(df.select("place", expression.alias("y")).collect())
    ]


def test_trade_date_ignores_time_and_timezone(spark):
    date_strings = ["2016-02-29", "2016-02-29 00:00:00", "2016-02-29T20:00:00-05:00"]
    assert (
        evaluate_expression(spark, to_trade_date("x"), "string", date_strings)
        == [date(2016, 2, 29)] * 3
    )


def test_trade_date_requires_full_iso_date(spark):
    assert evaluate_expression(
        spark, to_trade_date("x"), "string", EDGE_DATES[:-1]
    ) == [None] * (len(EDGE_DATES) - 1)


def test_utc_day_changes_at_utc_midnight(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),
        datetime(1970, 1, 1, tzinfo=UTC),
    ]
    assert evaluate_expression(spark, utc_day("x"), "timestamp", timestamps) == [
        date(1969, 12, 31),
        date(1970, 1, 1),
    ]


def test_prices_round_half_up_from_shortest_decimal_representation(spark):
    rng = random.Random(0)
    ties = [(2 * rng.randrange(-(10**12), 10**12) + 1) / 20_000 for _ in range(300)]
    numbers = [
        value
        for tie in ties
        for value in (tie, math.nextafter(tie, 0), math.nextafter(tie, 2 * tie))
    ]
    expected = [
        brute_force.round_half_up(brute_force.to_fraction(number), 4)
        for number in numbers
    ]
    assert evaluate_expression(spark, to_price("x"), "double", numbers) == expected


def test_overflowing_and_non_finite_prices_become_null(spark):
    numbers = [99999999.99994, 99999999.99995, math.inf, math.nan]
    assert evaluate_expression(spark, to_price("x"), "double", numbers) == [
        Decimal("99999999.9999"),
        None,
        None,
        None,
    ]


def test_volume_is_truncated_toward_zero(spark):
    numbers = [10.9, -10.9, -(2.0**63), 2.0**63, math.nan]
    assert evaluate_expression(spark, to_volume("x"), "double", numbers) == [
        10,
        -10,
        -(2**63),
        None,
        None,
    ]


def test_non_finite_numbers_become_null(spark):
    numbers = [1.5, math.nan, math.inf, -math.inf]
    assert evaluate_expression(spark, finite_or_null("x"), "double", numbers) == [
        1.5,
        None,
        None,
        None,
    ]


def test_normalize_ticker_replaces_all_dots_with_hyphens(spark):
    assert evaluate_expression(
        spark, normalize_ticker(F.col("x")), "string", ["AB.C", "a.b.c", "AB"]
    ) == ["AB-C", "a-b-c", "AB"]


def test_parse_profile_requires_single_json_object(spark):
    valid_payloads = ["{}", ' {"sector": 1}\n', '{"a": {"b": []}, "a": 2}']
    invalid_payloads = [
        None,
        "",
        "null",
        "[]",
        "[{}]",
        "{",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
    ]
    invalid_payloads += ["{'a': 1}", '{"a": NaN}', '{"a": 1,}']
    is_parsed = evaluate_expression(
        spark,
        parse_profile(F.col("x")).isNotNull(),
        "string",
        valid_payloads + invalid_payloads,
    )
    assert is_parsed == [True] * len(valid_payloads) + [False] * len(invalid_payloads)


def test_company_name_falls_back_only_when_missing_or_empty(spark):
    payloads = [
        '{"longName": "L", "shortName": "S"}',
        '{"longName": "", "shortName": "S"}',
        '{"longName": " "}',
        "{}",
    ]
    payloads_df = spark.createDataFrame(
        [("TICK", payload) for payload in payloads], "ticker string, payload string"
    )
    companies_df = payloads_df.withColumn(
        "profile", parse_profile(F.col("payload"))
    ).withColumns(company_attributes())
    assert [row.company_name for row in companies_df.collect()] == [
        "L",
        "S",
        " ",
        "TICK",
    ]


def test_first_table_extraction_handles_comments_and_unusual_attributes(spark):
    page = """<!-- <table><tr><td>old</td></tr></table> --><TABLE data-rule="a>b"><thead>
        <TR><TH title='x>y'> Symbol </TH></TR></thead><tr class=it's><td> <b>A</b>B\n</td ></tr></TABLE>
        <table><tr><td>later</td></tr></table>"""
    cell_texts = F.transform(
        extract_first_table_rows(F.col("x")),
        lambda row: F.transform(extract_row_cells(row), cell_text),
    )
    truncated_page = "<table><tr><th>Symbol</th></tr><tr><td>A</td></tr>"
    assert evaluate_expression(spark, cell_texts, "string", [page, truncated_page]) == [
        [["Symbol"], [" AB"]],
        [],
    ]


def test_extracts_all_rows_from_large_page(spark):
    page = f"<table {'x' * 200_000}>" + "<tr><td>A</td></tr>" * 50_000 + "</table>"
    assert evaluate_expression(
        spark, F.size(extract_first_table_rows(F.col("x"))), "string", [page]
    ) == [50_000]
