"""Row-by-row reference implementation of the price logic in plain Python, using exact fractions."""

import math
from collections.abc import Sequence
from datetime import date
from decimal import Decimal
from fractions import Fraction

from closebell.operators.cleaning import LANDED_FIELDS


def to_fraction(number: float | Decimal | int) -> Fraction:
    return Fraction(str(number))


def round_half_up(number: Fraction, scale: int, precision: int = 12) -> Decimal | None:
    """Round to `scale` decimal places, with ties away from zero. Return None if the result overflows `precision`."""
    unscaled_value = math.floor(abs(number) * 10**scale + Fraction(1, 2))
    return (
        Decimal(unscaled_value if number >= 0 else -unscaled_value).scaleb(-scale)
        if unscaled_value < 10**precision
        else None
    )


def compute_expected_indicators(
    closes: Sequence, volumes: Sequence[int], windows: Sequence[int] = (5, 20, 60, 120)
) -> list[tuple]:
    prices = [to_fraction(close) for close in closes]
    return [
        (
            (
                round_half_up(prices[i] / prices[i - 1] - 1, 6, 10)
                if i and prices[i - 1]
                else None
            ),
            (
                round_half_up(Fraction(volumes[i], volumes[i - 1]) - 1, 4)
                if i and volumes[i - 1]
                else None
            ),
            *(
                (
                    round_half_up(sum(prices[i + 1 - n : i + 1]) / n, 4)
                    if i + 1 >= n
                    else None
                )
                for n in windows
            ),
        )
        for i in range(len(prices))
    ]


def replay_refreshes(
    raw_bars: list[dict], companies: list[dict], stored_bars: list[dict]
) -> list[tuple]:
    """Replay one refresh per landing day and return (ticker, date, close, adjusted close, volume, write date) rows."""
    bars_by_ticker = {row["ticker"]: {} for row in companies}
    for bar in stored_bars:
        bars_by_ticker[bar["ticker"]][bar["trade_date"]] = (
            bar["close_price"],
            bar["adj_close_price"],
            bar["volume"],
            None,
        )
    active_tickers = {row["ticker"] for row in companies if row["is_active"]}
    complete_bars = [
        bar
        for bar in sorted(raw_bars, key=lambda bar: bar["ingest_seq"])
        if bar["ticker"] in active_tickers
        and all(
            bar[name] is not None and bar[name] == bar[name] for name in LANDED_FIELDS
        )
    ]
    for landing_day in sorted({bar["landed_at"].date() for bar in raw_bars}):
        try:
            writes = _compute_refresh_writes(
                bars_by_ticker,
                [
                    bar
                    for bar in complete_bars
                    if bar["landed_at"].date() == landing_day
                ],
            )
        except (ValueError, OverflowError):
            continue
        for (ticker, trade_date), bar in writes.items():
            bars_by_ticker[ticker][trade_date] = (*bar, landing_day)
    return sorted(
        (ticker, trade_date, *bar)
        for ticker, bars in bars_by_ticker.items()
        for trade_date, bar in bars.items()
    )


def _compute_refresh_writes(
    bars_by_ticker: dict[str, dict], batch: list[dict]
) -> dict[tuple, tuple]:
    start_dates = {
        ticker: sorted(bars)[-2] if len(bars) > 1 else date(2015, 1, 1)
        for ticker, bars in bars_by_ticker.items()
    }
    latest_by_key = {
        (bar["ticker"], date.fromisoformat(bar["bar_date"][:10])): bar for bar in batch
    }
    writes = {}
    for (ticker, trade_date), bar in latest_by_key.items():
        if trade_date >= start_dates[ticker]:
            _, high, low, close, adj_close = prices = [
                round_half_up(to_fraction(bar[name]), 4) for name in LANDED_FIELDS[1:6]
            ]
            volume = int(bar["raw_volume"])
            if (
                None in prices
                or min(prices) < 0
                or high < low
                or not 0 <= volume < 2**63
            ):
                raise ValueError("the store refuses this bar")
            writes[ticker, trade_date] = (close, adj_close, volume)
    return writes
