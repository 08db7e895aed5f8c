"""Job configuration constants and policies."""

from dataclasses import dataclass
from datetime import date

# Window sizes, in rows, of the moving averages in the indicator table.
MOVING_AVERAGE_WINDOWS = (5, 20, 60, 120)

# Maximum attempts per request, including the first, before giving up on the ticker.
MAX_ATTEMPTS = 3

# Minimum number of returns needed for meaningful statistics on a ticker or ticker pair.
MIN_RETURNS = 60

# Forecasting models are trained on bars before this date and evaluated on the rest.
HOLDOUT_START_DATE = date(2016, 10, 1)


@dataclass(frozen=True)
class RefreshPolicy:
    """Lookback and backfill settings for a price run.

    A ticker with at least `refresh_rows` stored bars has its last `refresh_rows` bars refetched,
    because providers revise recent data. All other tickers are backfilled from `backfill_start`.
    """

    backfill_start: date = date(2015, 1, 1)
    refresh_rows: int = 2

    def __post_init__(self) -> None:
        if self.refresh_rows < 1:
            raise ValueError("refresh_rows must be at least 1")

    @property
    def history_rows(self) -> int:
        """Number of stored bars a refresh needs: the refetched bars plus the longest moving average's warm-up."""
        return max(MOVING_AVERAGE_WINDOWS) - 1 + self.refresh_rows


@dataclass(frozen=True)
class FetchPolicy:
    """Retry, rate limit and concurrency settings for provider requests.

    `connections` is the number of concurrent tasks; None keeps the existing partitioning. Each
    task waits `retry_delay` seconds before a retry and `request_delay` seconds after each ticker.
    """

    max_attempts: int = MAX_ATTEMPTS
    retry_delay: float = 1.0
    request_delay: float = 0.5
    connections: int | None = 4

    def __post_init__(self) -> None:
        if self.max_attempts < 1:
            raise ValueError("max_attempts must be at least 1")

    @classmethod
    def at_rate(
        cls,
        calls_per_second: float,
        connections: int,
        max_attempts: int = MAX_ATTEMPTS,
        retry_delay: float = 0.0,
    ) -> "FetchPolicy":
        """Create a policy that splits a provider's rate limit evenly across connections.

        Retries count toward the limit, and wait longer if `retry_delay` exceeds the request delay.
        """
        request_delay = connections / calls_per_second
        return cls(
            max_attempts, max(request_delay, retry_delay), request_delay, connections
        )

    @classmethod
    def unthrottled(cls, max_attempts: int = MAX_ATTEMPTS) -> "FetchPolicy":
        """Create a policy with no delays or concurrency limit, for providers that need no rate limiting."""
        return cls(max_attempts, 0.0, 0.0, None)
