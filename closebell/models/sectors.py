"""Infer a company's sector from how its returns correlate with those of other companies."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.operators.indicators import get_bar_returns
from closebell.operators.lookup import lookup
from closebell.session import materialize
from closebell.settings import MIN_RETURNS
from closebell.sources.folder import read_table
from closebell.tables import BAR_KEY, COMPANY, PRICES

logger = logging.getLogger(__name__)


class SectorPredictions(NamedTuple):
    """The predicted sector per company, and the accuracy on companies with a known sector."""

    predictions: DataFrame
    accuracy: float | None


def infer_sectors(
    prices: DataFrame, company: DataFrame, min_returns: int = MIN_RETURNS
) -> SectorPredictions:
    """Assign each company with at least `min_returns` returns to the sector with the most similar daily moves.

    Uses a nearest-centroid classifier with cosine similarity. Each company is excluded from its own
    sector's centroid (leave-one-out), so predictions are out of sample and may differ from a known sector.
    """
    labels = company.selectExpr("ticker", "sector AS known_sector")
    moves = materialize(_market_adjusted_ranks(prices).join(labels, "ticker"))
    centroids = materialize(
        moves.filter("known_sector IS NOT NULL")
        .groupBy("trade_date", F.col("known_sector").alias("sector"))
        .agg(F.sum("move").alias("total"))
    )
    similarities = (
        lookup(
            moves.filter(f"return_count >= {min_returns}"),
            centroids,
            ["trade_date"],
            spread_by="ticker",
        )
        .selectExpr(
            "*", "double(total - if(sector <=> known_sector, move, 0)) AS others"
        )
        .groupBy("ticker", "known_sector", "sector")
        .agg(
            F.expr(
                "round(try_divide(sum(move * others), sqrt(sum(others * others))), 6) AS similarity"
            )
        )
    )
    nearest = F.expr(
        "max_by(sector, struct(similarity, sector)) FILTER (WHERE similarity IS NOT NULL) AS nearest"
    )
    # If no similarity is defined, fall back to the alphabetically first sector that another company has.
    fallback_sectors = company.select("sector").dropna().orderBy("sector").limit(2)
    first, second = (
        fallback_sectors.agg(agg_fn("sector")).scalar() for agg_fn in (F.min, F.max)
    )
    fallback = F.when(F.col("known_sector") == first, second).otherwise(first)
    predicted = F.coalesce("nearest", fallback).alias("predicted_sector")
    nearest_sectors = similarities.groupBy("ticker", "known_sector").agg(nearest)
    predictions = materialize(
        nearest_sectors.select("ticker", "known_sector", predicted)
    )
    accuracy = predictions.selectExpr(
        "avg(double(known_sector = predicted_sector))"
    ).first()[0]
    logger.info("sector model: leave-one-out accuracy %s", accuracy)
    return SectorPredictions(predictions, accuracy)


def _market_adjusted_ranks(prices: DataFrame) -> DataFrame:
    """Rank returns within each ticker and subtract the daily mean rank across all tickers.

    Ranking normalizes for volatility and limits the impact of bad prices. Ranks are integers,
    so subtracting a company from a sum introduces no floating-point error.
    """
    window_sql = "OVER (PARTITION BY ticker ORDER BY bar_return)"
    ranked = get_bar_returns(prices).selectExpr(
        *BAR_KEY,
        "count(*) OVER (PARTITION BY ticker) AS return_count",
        f"bigint(5000 * (percent_rank() {window_sql} + cume_dist() {window_sql})) AS rank",
    )
    # Small enough to broadcast: one row per calendar day.
    market_ranks = F.broadcast(
        ranked.groupBy("trade_date").agg(F.expr("sum(rank) div count(*) AS market"))
    )
    return ranked.join(market_ranks, "trade_date").selectExpr(
        *BAR_KEY, "return_count", "rank - market AS move"
    )


def sector_imputation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known and predicted sector for each company with enough return history."""
    return infer_sectors(
        read_table(spark, data_dir, PRICES), read_table(spark, data_dir, COMPANY)
    ).predictions
