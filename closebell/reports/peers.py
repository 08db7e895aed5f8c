"""Return correlations between companies in the same industry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.operators.components import connected_components
from closebell.operators.correlation import (
    TICKERS_PER_BLOCK,
    top_correlated_peers,
    build_correlation_forest,
)
from closebell.operators.indicators import get_bar_returns
from closebell.operators.lookup import lookup
from closebell.session import materialize
from closebell.settings import MIN_RETURNS
from closebell.sources.folder import read_table
from closebell.tables import COMPANY, PRICES


def industry_peer_correlations(
    spark: SparkSession,
    data_dir: str,
    count: int = 5,
    block_size: int = TICKERS_PER_BLOCK,
) -> DataFrame:
    """Return each company's top `count` industry peers, ranked by correlation of daily returns."""
    return top_correlated_peers(
        _load_industry_returns(spark, data_dir),
        "industry",
        count,
        MIN_RETURNS,
        block_size,
    )


def comovement_groups(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.6,
    block_size: int = TICKERS_PER_BLOCK,
) -> DataFrame:
    """Find connected components of companies in an industry, linked by correlations of at least `threshold`.

    Share classes and close competitors end up in the same group. Each linked ticker is returned with
    its group's smallest ticker, the group size and its own link count.
    """
    returns_df = _load_industry_returns(spark, data_dir)
    forest_df = materialize(
        build_correlation_forest(
            returns_df, "industry", threshold, MIN_RETURNS, block_size
        )
    )
    components_df = connected_components(
        forest_df.select("ticker", "reaches")
    ).withColumnRenamed("node", "ticker")
    members_df = (
        forest_df.groupBy("ticker")
        .agg(F.sum("links").alias("link_count"))
        .join(components_df, "ticker", "left")
        .withColumn("group_ticker", F.coalesce("root", "ticker"))
    )
    group_sizes_df = components_df.groupBy(F.col("root").alias("group_ticker")).agg(
        F.expr("count(*) + 1 AS group_size")
    )
    result_df = lookup(members_df, group_sizes_df, ["group_ticker"], spread_by="ticker")
    return result_df.select("ticker", "group_ticker", "group_size", "link_count")


def _load_industry_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    industries_df = (
        read_table(spark, data_dir, COMPANY).select("ticker", "industry").dropna()
    )
    return get_bar_returns(read_table(spark, data_dir, PRICES)).join(
        industries_df, "ticker"
    )
