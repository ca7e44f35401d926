"""Calendar fields of timestamps in UTC, whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_wall_clock(ts: str | Column) -> Column:
    """The UTC wall-clock time of an instant, as a zone-free timestamp."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), col.cast("timestamp_ntz"))


def utc_year(ts: str | Column) -> Column:
    return F.year(utc_wall_clock(ts)).cast("int")


def utc_date(ts: str | Column) -> Column:
    return F.to_date(utc_wall_clock(ts))


def utc_timestamp(text: str) -> Column:
    """A literal instant given as ``'YYYY-MM-DD hh:mm:ss'`` in UTC."""
    return F.lit(f"{text}Z").cast("timestamp")
