"""Tests for block-wise correlations and connected components."""

import random
from itertools import pairwise

import numpy as np
import pytest

from closebell.operators.components import connected_components
from closebell.operators.correlation import top_correlated_peers
from closebell.reports import peers
from closebell.tables import Table
from tests.builders import day, values
from tests.comparing import assert_matches_sql
from tests.stated_queries import REFERENCE_QUERIES

RETURNS = Table(
    "returns",
    {
        "industry": "string",
        "ticker": "string",
        "trade_date": "date",
        "bar_return": "double",
    },
)


def create_returns_df(spark, series: dict[str, list[float]]):
    rows = [
        ("Wells", ticker, day(n), value)
        for ticker, returns in series.items()
        for n, value in enumerate(returns)
    ]
    return RETURNS.rows(spark, [dict(zip(RETURNS.columns, row)) for row in rows])


@pytest.mark.parametrize(
    "query", [peers.industry_peer_correlations, peers.comovement_groups]
)
def test_small_block_size_matches_reference_sql(spark, data_root, query):
    data_dir = str(data_root / "sf0.01")
    assert_matches_sql(
        query(spark, data_dir, block_size=2), data_dir, REFERENCE_QUERIES[query]
    )


@pytest.mark.parametrize("block_size", [3, 100])
def test_correlation_ties_are_broken_by_ascending_ticker(spark, block_size):
    returns = list(np.random.default_rng(0).normal(size=70))
    tickers = ["B", "a", "A", "é", "￮", "😀", "C", "Z"]
    top_peers_df = top_correlated_peers(
        create_returns_df(spark, dict.fromkeys(tickers, returns)),
        "industry",
        6,
        60,
        block_size,
    )
    assert [
        peer
        for _, peer in values(
            top_peers_df.filter("ticker = 'B'"), "peer_rank", "peer_ticker"
        )
    ] == list("ACZaé￮")


def test_correlation_uses_only_overlapping_days_regardless_of_series_length_or_scale(
    spark,
):
    rng = np.random.default_rng(1)
    short_returns = rng.normal(size=60)
    long_returns = rng.normal(size=2500)
    series = {
        "SHORT": short_returns,
        "FLAT_THEN": [0.1] * 60 + list(long_returns[60:]),
        "TINY_THEN": list(short_returns * 1e-9) + [1e6] * 100,
        "LONG": long_returns,
        "TOO_SHORT": short_returns[:59],
    }
    top_peers_df = top_correlated_peers(
        create_returns_df(spark, series), "industry", 5, 60
    )
    correlations = {
        (ticker, peer): value
        for ticker, peer, value in values(
            top_peers_df, "ticker", "peer_ticker", "correlation"
        )
    }
    assert {peer for ticker, peer in correlations if ticker == "SHORT"} == {
        "TINY_THEN",
        "LONG",
    }
    assert correlations["SHORT", "TINY_THEN"] == pytest.approx(1, abs=1e-12)
    assert correlations["LONG", "FLAT_THEN"] == pytest.approx(
        np.corrcoef(long_returns, series["FLAT_THEN"])[0, 1], abs=1e-12
    )


def test_component_root_is_smallest_node_for_long_chains_stars_and_cycles(spark):
    chain = random.Random(7).sample(range(200), 200)
    edges = [
        *pairwise(chain),
        *((399, leaf) for leaf in range(300, 340)),
        (500, 501),
        (501, 500),
        (600, 600),
    ]
    roots = values(
        connected_components(spark.createDataFrame(edges, "one int, other int")),
        "node",
        "root",
    )
    assert roots == [
        *((n, 0) for n in range(1, 200)),
        *((n, 300) for n in [*range(301, 340), 399]),
        (501, 500),
    ]
