"""Time conversions that do not depend on the session time zone.

Day and window boundaries are computed from microseconds since the epoch, so a
job gives the same UTC days whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def from_epoch_millis(ms: Column | str) -> Column:
    """Event time from epoch milliseconds, as a timestamp."""
    return F.timestamp_millis(_c(ms))


def from_epoch_seconds(s: Column | str) -> Column:
    """Event time from epoch seconds, as a timestamp."""
    return F.timestamp_seconds(_c(s))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    days = F.floor(F.unix_micros(_c(ts)) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)


def window_start(ts: Column | str, seconds: int) -> Column:
    """Start of the ``seconds``-wide tumbling window, aligned to the epoch."""
    width = int(seconds) * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(_c(ts)) / F.lit(width)).cast("long") * F.lit(width))


def local_as_utc(ntz: Column | str, truncate_to_second: bool = False, zone: str = "UTC") -> Column:
    """Read a zoneless local time as an instant in ``zone`` (UTC by default).

    With ``truncate_to_second`` the fraction of a second is dropped.
    """
    c = _c(ntz)
    secs = F.second(c) if truncate_to_second else F.date_part(F.lit("SECOND"), c)
    return F.make_timestamp(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), secs, F.lit(zone))
