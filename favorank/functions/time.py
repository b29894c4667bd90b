"""UTC calendar helpers for rating times.

``rated_at`` may be stored as TIMESTAMP_NTZ (a UTC wall-clock time) or as
TIMESTAMP (an instant).  These helpers give the same UTC instant, day and
year for either, whatever the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

_SECONDS_PER_DAY = 86400


def _is_instant(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, TimestampType)


def utc_instant(df: DataFrame, name: str) -> Column:
    """Column ``name`` of ``df`` as a TIMESTAMP instant (watermarks need one).

    A TIMESTAMP column is returned as it is.  A TIMESTAMP_NTZ column is turned
    into the instant it names in UTC.
    """
    col = F.col(name)
    if _is_instant(df, name):
        return col
    days = F.unix_date(F.to_date(col)).cast("long")
    seconds = F.hour(col) * 3600 + F.minute(col) * 60 + F.date_part(F.lit("SECOND"), col)
    return F.timestamp_micros(((days * _SECONDS_PER_DAY + seconds) * 1_000_000).cast("long"))


def utc_date(instant: Column) -> Column:
    """The UTC calendar date of a TIMESTAMP instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / _SECONDS_PER_DAY).cast("int"))


def utc_year(df: DataFrame, name: str) -> Column:
    """The UTC calendar year of column ``name``, as INT."""
    return F.year(utc_date(F.col(name)) if _is_instant(df, name) else F.col(name))


def before_utc(df: DataFrame, name: str, wall_clock: str) -> Column:
    """True when ``name`` is before the UTC time ``wall_clock`` (null when it is null).

    ``wall_clock`` is ISO text such as ``2024-01-01 00:00:00``.  The column is
    compared as it is stored, so the filter reaches the table scan.
    """
    cutoff = datetime.fromisoformat(wall_clock)
    return F.col(name) < (F.lit(cutoff.replace(tzinfo=timezone.utc)) if _is_instant(df, name) else F.lit(wall_clock).cast("timestamp_ntz"))
