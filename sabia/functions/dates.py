"""Feed time parsing and the output date formats.

All formatting assumes the session time zone is UTC (see ``sabia.session``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feed form 'Mon Mar 02 14:05:07 +0000 2026'. Spark formats day names but will
# not parse them, so the weekday is checked by pattern and cut off.
_WEEKDAY_PREFIX = r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) "
_FEED_PATTERN_WITHOUT_DAY = "MMM dd HH:mm:ss Z yyyy"

BRAZILIAN_PATTERN = "dd/MM/yyyy HH:mm:ss"
JAVA_DATE_PATTERN = "EEE MMM dd HH:mm:ss zzz yyyy"


def parse_feed_time(c: Column) -> Column:
    """Parse a feed time string to a timestamp; null when it does not parse."""
    parsed = F.try_to_timestamp(F.substring(c, 5, 64), F.lit(_FEED_PATTERN_WITHOUT_DAY))
    return F.when(c.rlike(_WEEKDAY_PREFIX), parsed)


def parse_epoch_millis(c: Column) -> Column:
    """Epoch milliseconds held as text, null unless the text is an integer that a timestamp
    (64-bit microseconds) can hold."""
    millis = F.when(F.coalesce(c.rlike(r"^-?[0-9]{1,18}$"), F.lit(False)), c.cast("long"))
    return F.timestamp_millis(F.when(F.abs(millis) <= (1 << 63) // 1000 - 1, millis))


def format_local_time(c: Column, pattern: str = BRAZILIAN_PATTERN, tz: str | None = None
                      ) -> Column:
    """Creation time as day-first text, as the collector's compact record shows it.

    Written in UTC (the session zone) unless ``tz`` names another zone, e.g.
    'America/Sao_Paulo' for local wall-clock time.
    """
    shifted = c if tz is None else F.from_utc_timestamp(c, tz)
    return F.date_format(shifted, pattern)


def format_java_date(c: Column) -> Column:
    """Time in the form Java's ``Date.toString`` prints, e.g. 'Mon Mar 02 14:05:07 UTC 2026'."""
    return F.date_format(c, JAVA_DATE_PATTERN)


def time_buckets(c: Column) -> tuple[Column, Column, Column]:
    """(date, hour 0-23, epoch milliseconds of the start of the minute)."""
    return (F.to_date(c), F.hour(c), F.unix_millis(F.date_trunc("minute", c)))
