"""UTC calendar arithmetic that does not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_US = 86_400_000_000
_HOUR_US = 3_600_000_000


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar day of a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_add(F.lit(dt.date(1970, 1, 1)), F.floor(F.unix_micros(c) / _DAY_US).cast("int"))


def utc_month(ts: str | Column) -> Column:
    """The first day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def utc_hour_start(ts: str | Column) -> Column:
    """The start of the UTC hour holding a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    us = F.unix_micros(c)
    return F.timestamp_micros(us - F.pmod(us, F.lit(_HOUR_US)))


def utc_instant(text: str) -> Column:
    """A literal instant given as 'YYYY-MM-DD HH:MM:SS' in UTC."""
    return F.lit(dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc))
