"""Exponential moving averages, computed in pandas because window functions cannot express the recurrence."""

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame

from closebell.settings import MOVING_AVERAGE_WINDOWS
from closebell.tables import BAR_KEY


def compute_emas(
    prices: DataFrame, spans: Sequence[int] = MOVING_AVERAGE_WINDOWS
) -> DataFrame:
    """Compute `ema<N>` of the adjusted close for each bar over the ticker's full history, with alpha = 2 / (N + 1).

    Sorted rows are streamed in Arrow batches that each hold many tickers. A series that crosses a
    batch boundary resumes from its last averages, so a full series never has to fit in memory.
    """
    ema_cols = [f"ema{span}" for span in spans]

    def compute_partition_emas(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        last_row = None
        for batch in batches:
            pdf = batch.assign(**dict.fromkeys(ema_cols, batch.pop("close")))
            pdf = pd.concat([last_row, pdf], ignore_index=True)
            by_ticker = pdf.groupby("ticker", sort=False)
            emas = {
                name: by_ticker[name].ewm(span=span, adjust=False).mean()
                for name, span in zip(ema_cols, spans)
            }
            pdf = pdf.assign(**{name: ema.to_numpy() for name, ema in emas.items()})
            last_row = pdf.tail(1)
            yield pdf.tail(len(batch))

    series = prices.selectExpr(
        "ticker",
        "unix_date(trade_date) AS trade_date",
        "double(adj_close_price) AS close",
    )
    schema = ", ".join(
        ["ticker string", "trade_date int", *(f"{name} double" for name in ema_cols)]
    )
    smoothed = (
        series.repartition("ticker")
        .sortWithinPartitions(*BAR_KEY)
        .mapInPandas(compute_partition_emas, schema)
    )
    return smoothed.selectExpr(
        "ticker", "date_from_unix_date(trade_date) AS trade_date", *ema_cols
    )
