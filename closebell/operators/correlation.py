"""Exact return correlations within groups of tickers, without materializing a row per pair.

Each group is hashed into blocks of bounded size, and one task handles one tile: a pair of blocks,
or a block paired with itself. The task computes the tile's correlations with a few matrix products
and emits only a few rows per ticker. A skewed group, such as one with a third of all tickers, is
therefore split into many evenly sized tasks.
"""

import sys
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.operators.lookup import lookup
from closebell.session import materialize

TICKERS_PER_BLOCK = 1024

# Days per matrix product. Bounds task memory regardless of series length.
_DAYS_PER_STEP = 1024

# Below this fraction of the sum of squares, a variance is unreliable due to catastrophic cancellation.
_MIN_RELIABLE_VARIANCE = 1e-4


def top_correlated_peers(
    returns: DataFrame,
    group_col: str,
    k: int,
    min_days: int,
    block_size: int = TICKERS_PER_BLOCK,
) -> DataFrame:
    """Return each ticker's top `k` peers within `group_col`, ranked by `bar_return` correlation.

    Each pair is compared over its common dates, provided there are at least `min_days` and neither
    series is constant on them. Ties at nine decimal places are broken by the smaller `peer_ticker`.
    """

    def select_top_peers(tile: pd.DataFrame) -> pd.DataFrame:
        left, right, common_days, correlation = _correlate_tile(tile, min_days)
        top_peers = [_top_k_per_row(left, right, common_days, correlation, k)]
        if left is not right:
            top_peers.append(
                _top_k_per_row(right, left, common_days.T, correlation.T, k)
            )
        return pd.concat(top_peers)

    schema = "ticker string, peer_ticker string, common_days bigint, correlation double, score bigint"
    candidates = _apply_per_tile(
        returns, group_col, min_days, block_size, select_top_peers, schema
    )
    rank_expr = "row_number() OVER (PARTITION BY ticker ORDER BY score DESC, peer_ticker) AS peer_rank"
    ranked = candidates.selectExpr(
        "ticker", rank_expr, "peer_ticker", "common_days", "correlation"
    )
    return ranked.where(f"peer_rank <= {k}")


def build_correlation_forest(
    returns: DataFrame,
    group_col: str,
    threshold: float,
    min_days: int,
    block_size: int = TICKERS_PER_BLOCK,
) -> DataFrame:
    """Build a compact form of the graph that connects tickers with a correlation of at least `threshold`.

    Returns one row per tile and connected ticker, with its degree in that tile (`links`) and the
    smallest ticker reachable within the tile (`reaches`). These rows have the same connected
    components as the full graph.
    """

    def find_tile_components(tile: pd.DataFrame) -> pd.DataFrame:
        left, right, _, correlation = _correlate_tile(tile, min_days)
        adjacency = correlation >= threshold
        tickers = left
        if left is not right:
            adjacency = np.pad(adjacency, ((0, len(right)), (len(left), 0)))
            tickers = np.concatenate([left, right])
        adjacency = np.triu(adjacency) | np.triu(adjacency).T
        degrees = adjacency.sum(axis=1)
        roots = np.full(len(tickers), -1)
        for start in np.argsort(tickers):
            frontier = [start] if degrees[start] and roots[start] < 0 else []
            while len(frontier):
                roots[frontier] = start
                frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
        return pd.DataFrame(
            {"ticker": tickers, "reaches": tickers[roots], "links": degrees}
        )[degrees > 0]

    return _apply_per_tile(
        returns,
        group_col,
        min_days,
        block_size,
        find_tile_components,
        "ticker string, reaches string, links bigint",
    )


def _apply_per_tile(
    returns: DataFrame,
    group_col: str,
    min_days: int,
    block_size: int,
    reduce_tile: Callable,
    schema: str,
) -> DataFrame:
    # A series has one entry per date, so the number of trading days bounds the array size.
    entries = F.collect_list(
        F.expr("struct(unix_date(trade_date) AS day, bar_return)")
    ).alias("entries")
    collected = (
        returns.groupBy("ticker", group_col)
        .agg(entries)
        .where(f"size(entries) >= {min_days}")
    )
    series = materialize(
        collected.selectExpr(
            "ticker", group_col, "entries.day AS days", "entries.bar_return AS returns"
        )
    )
    block_counts = series.groupBy(group_col).agg(
        F.expr(f"int(ceil(count(*) / {block_size})) AS blocks")
    )
    tiled = (
        lookup(series, block_counts, [group_col], spread_by="ticker")
        .selectExpr(
            "*",
            "pmod(hash(ticker), blocks) AS block",
            "explode(sequence(0, blocks - 1)) AS other",
        )
        .selectExpr(
            *series.columns,
            "block",
            "least(block, other) AS low",
            "greatest(block, other) AS high",
        )
    )
    # Tiles are compute-heavy for their size, so set the partition count to stop AQE from coalescing them.
    spark = returns.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    tile_key = [group_col, "low", "high"]
    return (
        tiled.repartition(num_partitions, *tile_key)
        .groupBy(*tile_key)
        .applyInPandas(reduce_tile, schema)
    )


def _correlate_tile(tile: pd.DataFrame, min_days: int) -> tuple[np.ndarray, ...]:
    """Return the sorted left and right tickers, the common-day count matrix and the correlation matrix.

    The correlation is NaN for pairs that cannot be compared. For a block paired with itself, both
    ticker arrays are the same object.
    """
    tile = tile.sort_values("ticker")
    left = tile[tile.block == tile.low]
    right = tile[tile.block == tile.high]
    common_days, sum_x, sum_y, sum_xx, sum_yy, sum_xy = _pairwise_sums(
        tile, left, right
    )
    with np.errstate(divide="ignore", invalid="ignore"):
        sq_dev_x = sum_xx - sum_x**2 / common_days
        sq_dev_y = sum_yy - sum_y**2 / common_days
        correlation = (sum_xy - sum_x * sum_y / common_days) / np.sqrt(
            sq_dev_x * sq_dev_y
        )
    comparable = (common_days >= min_days) & (sum_xx > 0) & (sum_yy > 0)
    left_tickers = left.ticker.to_numpy()
    right_tickers = right.ticker.to_numpy()
    if tile.low.iloc[0] == tile.high.iloc[0]:
        right_tickers = left_tickers
        np.fill_diagonal(comparable, False)
    unstable = comparable & (
        (sq_dev_x < _MIN_RELIABLE_VARIANCE * sum_xx)
        | (sq_dev_y < _MIN_RELIABLE_VARIANCE * sum_yy)
    )
    for row in np.flatnonzero(unstable.any(axis=1)):
        correlation[row, unstable[row]] = _correlate_centred(
            left.iloc[row], right[unstable[row]]
        )
    return (
        left_tickers,
        right_tickers,
        common_days,
        np.where(comparable, correlation.clip(-1, 1), np.nan),
    )


def _pairwise_sums(
    tile: pd.DataFrame, left: pd.DataFrame, right: pd.DataFrame
) -> np.ndarray:
    """Compute the count and the sums of x, y, xx, yy and xy over each pair's common days."""
    calendar, ticker_counts = np.unique(
        np.concatenate(list(tile.days)), return_counts=True
    )
    shared_days = calendar[ticker_counts > 1]
    sums = np.zeros((6, len(left), len(right)))
    for start in range(0, len(shared_days), _DAYS_PER_STEP):
        chunk = shared_days[start : start + _DAYS_PER_STEP]
        (has_x, x), (has_y, y) = _align_to_calendar(left, chunk), _align_to_calendar(
            right, chunk
        )
        factors = [
            (has_x, has_y),
            (x, has_y),
            (has_x, y),
            (x * x, has_y),
            (has_x, y * y),
            (x, y),
        ]
        for total, (a, b) in zip(sums, factors):
            total += a @ b.T
    return sums


def _align_to_calendar(block: pd.DataFrame, calendar: np.ndarray) -> np.ndarray:
    """Build two ticker-by-day matrices: a presence mask, and the returns minus each ticker's upper median."""
    matrices = np.zeros((2, len(block), len(calendar)))
    for row, (days, returns) in enumerate(zip(block.days, block.returns)):
        columns = np.searchsorted(calendar[:-1], days)
        in_calendar = calendar[columns] == days
        matrices[0, row, columns[in_calendar]] = 1
        matrices[1, row, columns[in_calendar]] = (
            returns[in_calendar] - np.sort(returns)[len(returns) // 2]
        )
    return matrices


def _correlate_centred(target: pd.Series, peers: pd.DataFrame) -> np.ndarray:
    """Correlate `target` with each peer, mean-centring each pair on its common days. NaN if either is constant."""
    days, returns = (np.concatenate(list(peers[name])) for name in ("days", "returns"))
    rows = np.repeat(np.arange(len(peers)), peers.days.map(len))
    columns = pd.Index(target.days).get_indexer(days)
    y = np.full((len(peers), len(target.days)), np.nan)
    y[rows[columns >= 0], columns[columns >= 0]] = returns[columns >= 0]
    stacked = np.stack([np.where(np.isnan(y), np.nan, target.returns), y])
    has_variance = (np.nanmax(stacked, axis=2) > np.nanmin(stacked, axis=2)).all(axis=0)
    x, y = np.nan_to_num(stacked - np.nanmean(stacked, axis=2, keepdims=True))
    return (x * y).sum(axis=1) / np.where(
        has_variance, np.linalg.norm(x, axis=1) * np.linalg.norm(y, axis=1), np.nan
    )


def _top_k_per_row(
    tickers, peers, common_days: np.ndarray, correlation: np.ndarray, k: int
) -> pd.DataFrame:
    score = np.round(correlation * 1e9)
    # Peers are sorted, so the column index breaks ties. NaN sorts last.
    sort_key = np.arange(len(peers)) - score * len(peers)
    top_indices = (
        np.argpartition(sort_key, k, axis=1)[:, :k]
        if len(peers) > k
        else np.argsort(sort_key, axis=1)
    )
    rows, positions = np.nonzero(
        ~np.isnan(np.take_along_axis(score, top_indices, axis=1))
    )
    columns = top_indices[rows, positions]
    return pd.DataFrame(
        {
            "ticker": tickers[rows],
            "peer_ticker": peers[columns],
            "common_days": common_days[rows, columns].astype("int64"),
            "correlation": correlation[rows, columns],
            "score": score[rows, columns].astype("int64"),
        }
    )


# Pickle the tile helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
