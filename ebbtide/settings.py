"""Strategy settings. Symbols and weights are configured in the universe and weights tables."""

from calendar import monthrange
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

MARKET_ZONE = ZoneInfo("America/New_York")

# Defaults for when no time is passed. Jobs never read the system clock, so reruns are reproducible.
RUN_TIME = datetime(2026, 3, 31, 19, 0, tzinfo=timezone.utc)
AS_OF = RUN_TIME.astimezone(MARKET_ZONE).date()
HOLDOUT_START = date(2025, 10, 1)

# Format of the UTC launch timestamp in partition paths.
RUN_TIMESTAMP_FORMAT = "%Y%m%dT%H%M%SZ"

# Floating-point tolerance for treating means and standard deviations as zero.
EPSILON = 1e-12


def get_trading_date(run_time: datetime) -> date:
    """Return the New York date of ``run_time``.

    Naive datetimes are rejected because the result would depend on the system time zone.
    """
    if run_time.tzinfo is None:
        raise ValueError(f"The run time {run_time} needs a time zone")
    return run_time.astimezone(MARKET_ZONE).date()


@dataclass(frozen=True)
class Settings:
    """Configuration for the backtest, the daily run and the report."""

    # Backtest: lookback length, in-sample fraction (the oldest bars), and bars per year.
    lookback_years: int = 5
    in_sample_share: float = 0.75
    periods_per_year: int = 252

    # Daily run: fraction of equity invested, and maximum age of the bars used for a signal.
    position_fraction: float = 0.95
    max_bar_age_days: int = 14

    # Submission window for closing auction orders, in minutes before the close.
    window_opens_minutes: int = 150
    window_ends_minutes: int = 11
    order_key_prefix: str = "rebal"

    # Report: baseline capital for all returns, and minimum history required to annualize them.
    starting_capital: float = 50_000.0
    min_history_days: int = 30

    def __post_init__(self) -> None:
        if not 0 < self.in_sample_share < 1:
            raise ValueError("in_sample_share must leave rows for both samples")
        if self.starting_capital <= 0:
            raise ValueError("starting_capital must be positive")

    def lookback_start(self, as_of: date) -> date:
        """Return the backtest start date for ``as_of``; February 29 falls back to 28 if needed."""
        year = as_of.year - self.lookback_years
        return date(year, as_of.month, min(as_of.day, monthrange(year, as_of.month)[1]))

    def signal_start(self, as_of: date) -> date:
        """Return the earliest bar date that can be used for the ``as_of`` signal."""
        return as_of - timedelta(days=self.max_bar_age_days)

    def day_prefix(self, as_of: date) -> str:
        """Return the key prefix shared by all orders from the ``as_of`` run."""
        return f"{self.order_key_prefix}-{as_of}"
