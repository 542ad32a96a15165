"""Column expressions for market dates, parsing broker strings and display formatting.

None of them depends on the Spark session or system time zone.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from ebbtide.settings import MARKET_ZONE

SECONDS_PER_DAY = 86_400
PLAIN_DECIMAL_PATTERN = r"^[+-]?\d+(\.\d+)?\z"
ISO_DATE_PATTERN = r"^\d{4}-\d\d-\d\d\z"
DASH = "—"


def to_market_date(timestamp: Column | str) -> Column:
    """Convert a timestamp to its New York calendar date.

    Counts days since the epoch, because ``to_date`` would also apply the session time zone.
    """
    local_seconds = F.unix_seconds(F.from_utc_timestamp(timestamp, MARKET_ZONE.key))
    return F.date_from_unix_date(F.floor(local_seconds / SECONDS_PER_DAY).cast("int"))


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, truncating fractional seconds."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch).cast("string")


def is_finite(number: Column | str) -> Column:
    """Return false for null, infinity and NaN. Spark otherwise orders NaN above every number."""
    return F.isnotnull(number) & (F.abs(number) < math.inf)


def parse_plain_decimal(text: Column) -> Column:
    """Parse a string like ``-12.50``; return null for ``n/a``, ``1e3``, ``NaN`` or padded text."""
    number = text.try_cast("double")
    return F.when(text.rlike(PLAIN_DECIMAL_PATTERN) & is_finite(number), number)


def format_display_number(
    number: Column,
    decimals: int,
    *,
    currency: str = "",
    unit: str = "",
    signed: bool = False,
    grouped: bool = False,
    settle_decimals: int = 8,
) -> Column:
    """Format a number for display, as in ``-$1,075.25`` or ``+1.25%``. Nulls are preserved.

    The number is first rounded to ``settle_decimals``, so that order-dependent floating-point
    error in a distributed sum cannot flip its sign or change how a tie rounds. It is then
    rounded half to even to ``decimals``.
    """
    rounded = F.round(number, settle_decimals)
    sign = F.when(rounded < 0, "-").otherwise("+" if signed else "")
    digits = F.format_number(F.bround(F.abs(rounded), decimals), decimals)
    if not grouped:
        digits = F.replace(digits, F.lit(","))
    digits = F.when(F.abs(number) == math.inf, "inf").otherwise(digits)
    return F.concat(sign, F.lit(currency), digits, F.lit(unit))
