"""Cluster tickers by volatility and turnover."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.operators.indicators import with_returns
from closebell.session import materialize
from closebell.settings import MIN_RETURNS
from closebell.sources.folder import read_table
from closebell.tables import PRICES

logger = logging.getLogger(__name__)

_FEATURES = ("mean_move", "log_turnover")


def segment_tickers(
    prices: DataFrame,
    num_clusters: int = 5,
    num_runs: int = 2,
    min_returns: int = MIN_RETURNS,
) -> DataFrame:
    """Return both features and a k-means `cluster_id` for each ticker with at least `min_returns` returns.

    Features are standardized first so that neither dominates. K-means finds only a local
    optimum, so the lowest-cost model from `num_runs` seeded runs is used.
    """
    ticker_stats = (
        with_returns(prices)
        .groupBy("ticker")
        .agg(
            F.expr("count(bar_return) AS return_count"),
            F.expr("avg(abs(bar_return)) AS mean_move"),
            F.expr("ln(1 + avg(double(close_price) * volume)) AS log_turnover"),
        )
    )
    features_df = materialize(
        ticker_stats.filter(f"return_count >= {min_returns}").drop("return_count")
    )
    scales = features_df.selectExpr(
        *(
            f"struct(avg({name}), stddev_pop({name}), min({name}) < max({name}))"
            for name in _FEATURES
        )
    ).first()
    scaled_cols = [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev, varies) in zip(_FEATURES, scales)
        if varies
    ]
    if not scaled_cols:
        return features_df.withColumn("cluster_id", F.lit(0))

    points = features_df.withColumn("features", array_to_vector(F.array(*scaled_cols)))
    # Use one initialization step per cluster so a few extreme outliers cannot dominate the sampled centers.
    kmeans = KMeans(
        k=num_clusters,
        initSteps=num_clusters,
        maxIter=50,
        tol=0.02,
        predictionCol="cluster_id",
    )
    candidates = (kmeans.setSeed(seed).fit(points) for seed in range(num_runs))
    model = min(candidates, key=lambda candidate: candidate.summary.trainingCost)
    logger.info(
        "ticker segments: squared distances sum to %s", model.summary.trainingCost
    )
    return model.transform(points).drop("features")


def ticker_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stored tickers into five segments by mean absolute return and turnover."""
    return segment_tickers(read_table(spark, data_dir, PRICES))
