"""Tests for the models: holdout quality, data leakage and degenerate input."""

import math
import random
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from closebell.models import anomalies, forecasts, sectors, segments
from closebell.sources.folder import read_table
from closebell.sql_fragments import BARS_WITH_RETURNS, TICKER_WINDOW_SQL, RETURNS
from closebell.tables import BAR_KEY, COMPANY, PRICES, RAW_BARS
from tests.awkward_tables import generate_edge_case_tables
from tests.builders import (
    company,
    day,
    create_df,
    raw_bar,
    stored_bar,
    values,
    write_tables,
)
from tests.comparing import assert_matches_sql

CUTOFF_DATE = date(2016, 11, 15)

# Maps each model to its prediction column and the reference SQL for its remaining output columns.
SQL_CHECKABLE_OUTPUTS = {
    forecasts.volume_forecast_model: (
        "predicted",
        f"""SELECT ticker, trade_date, ln(1 + volume::DOUBLE) AS actual, lag(actual) OVER ({TICKER_WINDOW_SQL}) AS naive
        FROM daily_stock_price QUALIFY row_number() OVER ({TICKER_WINDOW_SQL}) > 20 AND trade_date >= '2016-10-01'""",
    ),
    forecasts.direction_model: (
        "up_probability",
        f"""SELECT ticker, trade_date, lead(adj_close_price) OVER ({TICKER_WINDOW_SQL}) > adj_close_price AS went_up
        FROM daily_stock_price
        QUALIFY row_number() OVER ({TICKER_WINDOW_SQL}) >= 20 AND went_up IS NOT NULL AND trade_date >= '2016-10-01'""",
    ),
    sectors.sector_imputation_model: (
        "predicted_sector",
        f"""SELECT ticker, sector AS known_sector FROM company JOIN ({RETURNS}) USING (ticker)
        GROUP BY ALL HAVING count(*) >= 60""",
    ),
    segments.ticker_clusters: (
        "cluster_id",
        f"""SELECT ticker, avg(abs(bar_return)) AS mean_move, ln(1 + avg(close_price::DOUBLE * volume)) AS log_turnover
        FROM ({BARS_WITH_RETURNS}) GROUP BY ticker HAVING count(bar_return) >= 60""",
    ),
}


@pytest.fixture(scope="module")
def prices(spark, data_root):
    return read_table(spark, str(data_root / "sf0.01"), PRICES)


def perturb_prices(prices, condition):
    noise = F.pmod(F.hash(*BAR_KEY), F.lit(50)) + 1
    perturbed_cols = {
        name: F.when(condition, noise).otherwise(F.col(name))
        for name in ("adj_close_price", "volume")
    }
    return PRICES.conform(prices.withColumns(perturbed_cols))


@pytest.mark.parametrize("keep_rows", [True, False], ids=["awkward", "empty"])
@pytest.mark.parametrize(
    "model", SQL_CHECKABLE_OUTPUTS, ids=lambda model: model.__name__
)
def test_every_eligible_row_gets_a_prediction(spark, tmp_path, model, keep_rows):
    data_dir = write_tables(
        tmp_path,
        **{
            name: rows * keep_rows
            for name, rows in generate_edge_case_tables(seed=4).items()
        },
    )
    prediction_col, reference_sql = SQL_CHECKABLE_OUTPUTS[model]
    result_df = model(spark, data_dir)
    assert_matches_sql(result_df.drop(prediction_col), data_dir, reference_sql)
    assert all(
        isinstance(value, str) or math.isfinite(value)
        for value in values(result_df, prediction_col)
    )


def test_volume_forecast_beats_naive_baseline_without_same_day_leakage(prices):
    forecast = forecasts.forecast_volume(prices)
    actual, naive, predicted = np.array(
        values(forecast.predictions, "actual", "naive", "predicted")
    ).T
    losses = [
        np.sqrt(np.mean((estimate - actual) ** 2)) for estimate in (predicted, naive)
    ]
    assert [forecast.loss, forecast.baseline_loss] == pytest.approx(losses)
    assert forecast.loss <= 0.95 * forecast.baseline_loss

    perturbed_forecast = forecasts.forecast_volume(
        perturb_prices(prices, F.col("trade_date") >= CUTOFF_DATE)
    )
    up_to_cutoff = F.col("trade_date") <= CUTOFF_DATE
    before, after = (
        values(f.predictions.filter(up_to_cutoff), "predicted")
        for f in (forecast, perturbed_forecast)
    )
    assert after == pytest.approx(before, abs=1e-9)


def test_direction_forecast_is_calibrated_without_lookahead(prices):
    forecast = forecasts.forecast_direction(prices)
    went_up, up_probability = np.array(
        values(forecast.predictions, "went_up", "up_probability")
    ).T
    assert 0 < up_probability.min() < up_probability.max() < 1
    assert forecast.loss == pytest.approx(
        -np.mean(np.log(np.where(went_up, up_probability, 1 - up_probability)))
    )
    assert forecast.loss <= 1.02 * forecast.baseline_loss

    perturbed_forecast = forecasts.forecast_direction(
        perturb_prices(prices, F.col("trade_date") > CUTOFF_DATE)
    )
    up_to_cutoff = F.col("trade_date") <= CUTOFF_DATE
    before, after = (
        values(f.predictions.filter(up_to_cutoff), "up_probability")
        for f in (forecast, perturbed_forecast)
    )
    assert after == pytest.approx(before, abs=1e-9)


def test_forecasts_fall_back_to_baseline_without_training_data(spark):
    recent_df = create_df(
        spark, PRICES, [stored_bar("A", day_index) for day_index in range(300, 322)]
    )
    assert values(
        forecasts.forecast_volume(recent_df).predictions, "predicted"
    ) == pytest.approx([math.log(101)] * 2)
    assert (
        values(forecasts.forecast_direction(recent_df).predictions, "up_probability")
        == [0.5] * 2
    )


def test_sector_inference_beats_majority_class_without_label_leakage(
    spark, data_root, prices
):
    companies_df = read_table(spark, str(data_root / "sf0.01"), COMPANY)
    result = sectors.infer_sectors(prices, companies_df)
    labeled_rows = values(result.predictions.filter("known_sector IS NOT NULL"), "*")
    assert result.accuracy == pytest.approx(
        np.mean([sector == predicted for _, sector, predicted in labeled_rows])
    )
    sector_counts = Counter(sector for _, sector, _ in labeled_rows).most_common()
    assert result.accuracy >= sector_counts[0][1] / len(labeled_rows) + 0.1

    ticker, _, predicted = next(
        row for row in labeled_rows if row[1] == sector_counts[-1][0]
    )
    relabeled_df = companies_df.withColumn(
        "sector", F.expr(f"if(ticker = '{ticker}', 'Unheard of', sector)")
    )
    new_predictions_df = sectors.infer_sectors(prices, relabeled_df).predictions
    assert values(
        new_predictions_df.filter(F.col("ticker") == ticker), "predicted_sector"
    ) == [predicted]


def test_predicted_sector_is_null_without_labels(spark):
    bars_df = create_df(
        spark,
        PRICES,
        [stored_bar("A", day_index, 1 + day_index % 3) for day_index in range(61)],
    )
    result = sectors.infer_sectors(bars_df, create_df(spark, COMPANY, [company("A")]))
    assert values(result.predictions, "*") == [("A", None, None)]


def test_segmentation_produces_five_compact_clusters(prices):
    rows = np.array(
        values(
            segments.segment_tickers(prices), "mean_move", "log_turnover", "cluster_id"
        )
    )
    points = (rows[:, :2] - rows[:, :2].mean(axis=0)) / rows[:, :2].std(axis=0)
    labels = rows[:, 2].astype(int)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    nearest_centroid = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert np.mean(nearest_centroid == labels) >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.4 * (points**2).sum()


def test_five_distinct_points_fill_five_clusters_despite_duplicates_and_constant_feature(
    spark,
):
    volumes = [1] * 30 + [10, 100, 1_000, 10_000]
    bars = [
        stored_bar(f"T{i}", day_index, volume=volume)
        for i, volume in enumerate(volumes)
        for day_index in range(61)
    ]
    assert set(
        values(segments.segment_tickers(create_df(spark, PRICES, bars)), "cluster_id")
    ) == set(range(5))


def test_flags_injected_anomalies_but_not_normal_bars(spark):
    rng = random.Random(8)
    stored_bars = [
        stored_bar(
            ticker,
            day_index,
            round(100 * math.exp(rng.gauss(0, volatility)), 2),
            rng.randint(900, 1_100),
        )
        for ticker, volatility in {
            "CALM": 0.005,
            "WILD": 0.1,
            "LOTS": 0.01,
            "SPLIT": 0.01,
        }.items()
        for day_index in range(300)
    ]
    # The price, volume and adjustment anomalies are synthetic.
    raw_bars = [
        raw_bar("CALM", 300, 115, raw_volume=1e3),
        raw_bar("WILD", 300, 115, raw_volume=1e3),
        raw_bar("LOTS", 300, 100, raw_volume=1e6),
        raw_bar("SPLIT", 300, 100, raw_volume=1e3, raw_adj_close=50.0),
        raw_bar("UNSEEN", 300, 3),
        raw_bar("FLAGGED", 300, raw_open=99.0),
    ]
    scored_df = anomalies.score_bars(
        create_df(spark, RAW_BARS, raw_bars), create_df(spark, PRICES, stored_bars)
    )
    results = values(scored_df, "ticker", "trade_date", "is_suspect", "main_cause")
    assert {
        ticker: is_suspect and cause
        for ticker, trade_date, is_suspect, cause in results
        if trade_date == day(300)
    } == {
        "CALM": "overnight_gap",
        "WILD": False,
        "LOTS": "volume_change",
        "SPLIT": "adjustment_change",
        "UNSEEN": False,
    }


@pytest.mark.parametrize("keep_prices", [True, False])
def test_anomaly_scores_are_finite_on_edge_case_bars(spark, tmp_path, keep_prices):
    tables = generate_edge_case_tables(seed=4)
    data_dir = write_tables(
        tmp_path,
        raw_bars=tables["raw_bars"],
        daily_stock_price=tables[PRICES.name] * keep_prices,
    )
    scores = values(anomalies.bar_anomaly_model(spark, data_dir), "anomaly_score")
    assert scores and all(map(math.isfinite, scores))
