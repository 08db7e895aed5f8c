"""Updates to the company table. Companies are deactivated (soft-deleted), never removed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.operators.merge import upsert
from closebell.tables import COMPANY


def upsert_companies(company: DataFrame, profiles: DataFrame) -> DataFrame:
    """Upsert company profiles and mark them active. Nulls overwrite existing values."""
    return upsert(company, profiles.withColumn("is_active", F.lit(True)), COMPANY.key)


def deactivate_unlisted(company: DataFrame, roster: DataFrame) -> DataFrame:
    """Deactivate companies whose ticker is not in `roster`. Listed companies are not reactivated."""
    listed = roster.select("ticker").distinct().withColumn("listed", F.lit(True))
    still_active = F.expr("is_active AND listed IS NOT NULL")
    return (
        company.join(listed, "ticker", "left")
        .withColumn("is_active", still_active)
        .drop("listed")
    )


def diff_roster(company: DataFrame, roster_entries: DataFrame) -> DataFrame:
    """Return the tickers a roster would add, reactivate or deactivate, with the number of URLs listing each."""
    list_counts = roster_entries.groupBy("ticker").agg(
        F.count_distinct("url").alias("list_count")
    )
    change = """CASE WHEN is_active IS NULL THEN 'add'
                     WHEN NOT is_active AND list_count > 0 THEN 'reactivate'
                     WHEN is_active AND list_count IS NULL THEN 'deactivate' END"""
    return (
        list_counts.join(company, "ticker", "full")
        .selectExpr(
            "ticker",
            f"{change} AS change_kind",
            "coalesce(list_count, 0) AS list_count",
        )
        .filter("change_kind IS NOT NULL")
    )
