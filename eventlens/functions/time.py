"""Time columns, written so that no result depends on the session time zone.

Source timestamps are text of the form ``yyyy-MM-ddTHH:mm:ssZ`` (UTC).  Any
other text, including ``yyyy-MM-dd HH:mm:ss`` without ``T`` and ``Z``, is not a
valid time and becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_UTC_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"
_ISO_UTC_FORMAT = "yyyy-MM-dd'T'HH:mm:ssX"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_iso_utc(text: Column | str) -> Column:
    """True when the text is exactly ``yyyy-MM-ddTHH:mm:ssZ`` (null stays null)."""
    return _col(text).rlike(ISO_UTC_REGEX)


def parse_utc(text: Column | str) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ssZ`` as a UTC instant; other text or impossible dates give null."""
    t = _col(text)
    return F.when(is_iso_utc(t), F.try_to_timestamp(t, F.lit(_ISO_UTC_FORMAT)))


def day_of_text(text: Column | str) -> Column:
    """The day of an ISO text timestamp: its first ten characters."""
    return F.substring(_col(text), 1, 10)


def month_of_text(text: Column | str) -> Column:
    """The month of an ISO text timestamp: its first seven characters."""
    return F.substring(_col(text), 1, 7)


def utc_wall_clock(ts: Column | str) -> Column:
    """The UTC wall-clock of an instant as a zone-less timestamp, for formatting.

    The instant is read as a wall clock of the session zone and converted from
    that zone to UTC, so the result does not depend on the session zone.
    """
    return F.convert_timezone(None, F.lit("UTC"), _col(ts))


def format_utc(ts: Column | str, pattern: str) -> Column:
    """``date_format`` of an instant as seen in UTC, whatever the session zone."""
    return F.date_format(utc_wall_clock(ts), pattern)


def epoch_seconds(ts: Column | str) -> Column:
    return F.unix_seconds(_col(ts))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when end is earlier)."""
    return (epoch_seconds(end) - epoch_seconds(start)).cast("double")


def second_start(ts: Column | str) -> Column:
    """The instant truncated to its whole second."""
    return F.timestamp_seconds(epoch_seconds(ts))


def time_of_day(ts: Column | str) -> Column:
    """``HH:mm:ss`` of an instant in UTC."""
    return format_utc(ts, "HH:mm:ss")
