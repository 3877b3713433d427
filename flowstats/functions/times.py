"""Time rules: strict log-time parsing and calendar days and windows in UTC,
independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The parser alone would take years of five digits with a sign.
LOG_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def parse_log_time(c: Column) -> Column:
    """Parse exactly ``yyyy-MM-dd HH:mm:ss`` as a UTC instant, else null.

    Impossible dates (2025-02-30), unpadded fields, a ``T`` separator or trailing
    text give null. The zone is written into the text, so the session time zone
    plays no part.
    """
    return F.when(c.rlike(LOG_TIME), F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))


def window_end_epoch(window: Column) -> Column:
    """End of a ``window`` struct in epoch seconds, as a double."""
    return F.unix_micros(window.end).cast("double") / F.lit(1_000_000.0)
