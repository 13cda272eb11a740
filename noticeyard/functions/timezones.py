"""Wall-time and zone arithmetic that does not depend on the session time zone.

The feed's publication dates are Pacific wall times, load stamps are UTC.
Stored timestamps are zoneless (``timestamp_ntz``); instants from files and
event logs are converted to their UTC wall time on the way in.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

FEED_ZONE = "America/Los_Angeles"
# Offset printed for wall times that are skipped or occur twice in the feed zone.
STANDARD_OFFSET_MINUTES = -8 * 60


def utc_wall(instant: Column) -> Column:
    """UTC wall time (``timestamp_ntz``) of an instant (``timestamp``)."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant),
                           F.lit(datetime(1970, 1, 1)).cast("timestamp_ntz"))


def ntz_literal(value) -> Column:
    """A zoneless timestamp literal from a ``datetime`` or ISO text."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    return F.lit(value.replace(tzinfo=None)).cast("timestamp_ntz")


def wall_to_utc(wall: Column, zone: str = FEED_ZONE) -> Column:
    """UTC wall time of a wall time in ``zone``.

    A skipped wall time moves forward by the gap; a repeated one takes the
    earlier instant.
    """
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), wall)


def utc_to_wall(utc: Column, zone: str = FEED_ZONE) -> Column:
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def _offset_minutes(wall: Column, zone: str) -> Column:
    return F.timestamp_diff("MINUTE", wall_to_utc(wall, zone), wall)


def zone_offset_minutes(wall: Column, zone: str = FEED_ZONE) -> Column:
    """Offset of a wall time in ``zone``, in minutes.

    Taking the smaller of the offsets at the wall time and one hour later gives
    the standard offset to wall times that are skipped or occur twice, and the
    zone's offset to all others.
    """
    return F.least(_offset_minutes(wall, zone),
                   _offset_minutes(F.timestamp_add("HOUR", F.lit(1), wall), zone))


def format_local_time(wall: Column, zone: str = FEED_ZONE) -> Column:
    """Wall time as ``yyyyMMdd'T'HH:mm`` followed by its offset, e.g. ``20250114T23:00-0800``."""
    off = zone_offset_minutes(wall, zone)
    sign = F.when(off < 0, F.lit("-")).otherwise(F.lit("+"))
    mag = F.abs(off)
    return F.concat(F.date_format(wall, "yyyyMMdd'T'HH:mm"), sign,
                    F.lpad((mag / 60).cast("int").cast("string"), 2, "0"),
                    F.lpad((mag % 60).cast("string"), 2, "0"))


def next_local_midnight(as_of_utc_wall: Column, zone: str = FEED_ZONE) -> Column:
    """00:00 wall time of the local day after the local date of an instant."""
    local_date = utc_to_wall(as_of_utc_wall, zone).cast("date")
    return F.date_add(local_date, 1).cast("timestamp_ntz")


def hour_floor(ts: Column) -> Column:
    """Start of the hour of a zoneless timestamp."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def hour_ceil(ts: Column) -> Column:
    """The first hour start at or after a zoneless timestamp."""
    floor = hour_floor(ts)
    return F.when(floor == ts, floor).otherwise(F.timestamp_add("HOUR", F.lit(1), floor))
