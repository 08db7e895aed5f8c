"""Index membership and company profile history, which the company table overwrites."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.functions.dates import utc_day
from closebell.operators.indicators import get_bar_returns
from closebell.operators.ordering import with_group_row_number, with_lag
from closebell.session import materialize
from closebell.sources.folder import read_table
from closebell.sources.profiles import resolve_profile_requests
from closebell.sources.rosters import extract_page_members, parse_pages
from closebell.tables import COMPANY_ATTRIBUTES, PRICES, PROFILE_FETCHES, ROSTER_PAGES


def roster_membership_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each period of consecutive index snapshots that list a ticker, with when it joined and left.

    Empty snapshots carry no membership information and are skipped. This is a gaps-and-islands query:
    within a period, the page number and the ticker's listing number increase together, so their
    difference identifies the period.
    """
    snapshots_df = extract_page_members(
        parse_pages(read_table(spark, data_dir, ROSTER_PAGES))
    )
    pages_df = materialize(
        with_group_row_number(snapshots_df, ["url"], "page_id", "page_no")
    )
    listings_df = pages_df.withColumn("ticker", F.explode("members")).drop("members")
    periods_df = (
        with_group_row_number(listings_df, ["url", "ticker"], "page_no", "listing_no")
        .groupBy("url", "ticker", F.expr("page_no - listing_no"))
        .agg(
            F.expr("min(page_id) AS first_page_id"),
            F.expr("min_by(fetched_at, page_id) AS joined_at"),
            F.expr("max(page_no) + 1 AS next_page_no"),
            F.expr("count(*) AS page_count"),
        )
    )
    next_pages_df = pages_df.selectExpr(
        "url", "page_no AS next_page_no", "fetched_at AS left_at"
    )
    return periods_df.join(next_pages_df, ["url", "next_page_no"], "left").select(
        "url", "ticker", "first_page_id", "joined_at", "left_at", "page_count"
    )


def profile_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each ticker's attributes, with validity ranges in polling rounds."""
    requests_df = resolve_profile_requests(read_table(spark, data_dir, PROFILE_FETCHES))
    profiles_df = requests_df.filter("succeeded").select(
        "ticker", "round_no", F.struct(*COMPANY_ATTRIBUTES).alias("current")
    )
    lagged_df = with_lag(profiles_df, ["ticker"], "round_no", "current", "earlier")
    versions_df = materialize(
        lagged_df.filter("NOT earlier <=> current").drop("earlier")
    )
    return with_lag(
        versions_df, ["ticker"], "-bigint(round_no)", "round_no", "to_round"
    ).selectExpr("ticker", "round_no AS from_round", "to_round", "current.*")


def roster_index_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the equal-weighted daily return of each index, using its members as of the previous day.

    Memberships are joined to returns on ticker and month, so each return is compared only with the
    snapshots in effect around its date rather than with the index's full history.
    """
    prices_df = read_table(spark, data_dir, PRICES)
    snapshots_df = get_effective_snapshots(
        extract_page_members(parse_pages(read_table(spark, data_dir, ROSTER_PAGES)))
    )
    date_ranges_df = prices_df.groupBy("ticker").agg(
        F.min("trade_date").alias("first_bar"), F.max("trade_date").alias("last_bar")
    )
    memberships_df = (
        snapshots_df.selectExpr("*", "bigint(size(members)) AS member_count")
        .selectExpr(
            "url", "first_day", "last_day", "member_count", "explode(members) AS ticker"
        )
        .join(date_ranges_df, "ticker")
        .withColumns(
            {
                "first_day": F.greatest("first_day", "first_bar"),
                "last_day": F.least("last_day", "last_bar"),
            }
        )
        .filter("first_day <= last_day")
        .selectExpr(
            "*",
            f"explode(sequence({_month_index('first_day')}, {_month_index('last_day')})) AS month",
        )
    )
    returns_df = get_bar_returns(prices_df).selectExpr(
        "*", f"{_month_index('trade_date')} AS month"
    )
    return (
        memberships_df.join(returns_df, ["ticker", "month"])
        .filter("trade_date BETWEEN first_day AND last_day")
        .groupBy("url", "trade_date", "member_count")
        .agg(
            F.count("*").alias("return_count"), F.avg("bar_return").alias("mean_return")
        )
    )


def get_effective_snapshots(pages_df: DataFrame) -> DataFrame:
    """Return each URL's `members`, effective from `first_day` to `last_day` (null for the current snapshot).

    A snapshot takes effect the day after it was fetched, unless one with a higher id is already in effect.
    """
    grouped_by_day = pages_df.groupBy(
        "url", F.date_add(utc_day("fetched_at"), 1).alias("first_day")
    )
    over_clause = "OVER (PARTITION BY url ORDER BY first_day)"
    periods_df = (
        grouped_by_day.agg(F.max("page_id").alias("page_id"))
        .selectExpr("*", f"max(page_id) {over_clause} AS highest")
        .filter("page_id = highest")
        .selectExpr(
            "page_id",
            "first_day",
            f"date_sub(lead(first_day) {over_clause}, 1) AS last_day",
        )
    )
    return pages_df.join(periods_df, "page_id").select(
        "url", "first_day", "last_day", "members"
    )


def _month_index(date_col: str) -> str:
    return f"year({date_col}) * 12 + month({date_col})"
