"""Validity predicates over closed valid-time intervals."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from adresreg.spec import BEGIN, END, INACTIVE

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def instant(value: str | datetime) -> Column:
    """A timestamp_ntz literal for ``value`` ('YYYY-MM-DD HH:MM:SS' or datetime)."""
    if isinstance(value, datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(value)).cast("timestamp_ntz")


def utc_instant(value: str | datetime) -> Column:
    """A timestamp literal; ``value`` without a zone is read in UTC, whatever
    the session's zone."""
    if not isinstance(value, datetime):
        value = datetime.fromisoformat(str(value).removesuffix(" UTC"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return F.timestamp_micros(F.lit((value - EPOCH) // timedelta(microseconds=1)))


def utc_format(moment: str, pattern: str) -> Column:
    """Timestamp column ``moment`` as text in UTC, whatever the session's zone."""
    return F.date_format(F.to_utc_timestamp(moment, F.current_timezone()), pattern)


def in_validity(as_of: str | datetime, begin: str = BEGIN, end: str = END) -> Column:
    """``begin <= as_of <= coalesce(end, as_of)``; a NULL begin fails."""
    t = instant(as_of)
    return (F.col(begin) <= t) & (t <= F.coalesce(F.col(end), t))


def is_current(as_of: str | datetime, begin: str = BEGIN, end: str = END,
               inactive: str = INACTIVE) -> Column:
    """An active record whose closed validity interval holds ``as_of``.

    A NULL inactive flag or begin makes the predicate NULL, so the row drops.
    """
    return (F.col(inactive) == F.lit(False)) & in_validity(as_of, begin, end)
