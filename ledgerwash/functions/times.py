"""Time conversions pinned to UTC, whatever the session time zone.

Run-log days and months, schedule dates, file-name stamps and generated
output names are all defined in UTC; Spark's ``to_date``, ``to_timestamp``
and ``date_format`` would use the session time zone instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

STAMP = r"^\d{14}\z"


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def utc_month(ts: Column | str) -> Column:
    return F.trunc(utc_date(ts), "month")


def stamp_micros(text: Column) -> Column:
    """Epoch microseconds of ``yyyyMMddHHmmss`` text read as UTC; null when it is not a valid time."""
    day = F.try_to_date(F.substring(text, 1, 8), "yyyyMMdd")
    hh, mi, ss = (F.substring(text, p, 2).cast("int") for p in (9, 11, 13))
    ok = text.rlike(STAMP) & day.isNotNull() & (hh < 24) & (mi < 60) & (ss < 60)
    secs = F.unix_date(day).cast("bigint") * 86400 + hh * 3600 + mi * 60 + ss
    return F.when(ok, secs * 1_000_000)


def utc_stamp(ts: dt.datetime | Column, fmt: str = "yyyyMMddHHmmss") -> Column:
    """A run time as text in UTC.  A Python datetime without a zone is taken as UTC."""
    if isinstance(ts, dt.datetime):
        if ts.tzinfo is not None:
            ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
        py = fmt.replace("yyyy", "%Y").replace("MM", "%m").replace("dd", "%d").replace("HH", "%H")
        py = py.replace("mm", "%M").replace("ss", "%S").replace("'T'", "T")
        return F.lit(ts.strftime(py))
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), fmt)
