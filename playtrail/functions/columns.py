"""Small column expressions shared by many operators."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# A catalog id: a lower-case UUID.
UUID_PATTERN = "^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"
# Any-case UUID, as accepted from submissions.
UUID_ANY_CASE_PATTERN = "^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"


def blank_to_null(c: Column | str) -> Column:
    """An empty id means the same as a missing one."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c == "", F.lit(None)).otherwise(c)


def credit_ids(c: Column | str = "artist_credit_mbids") -> Column:
    """The distinct non-empty artist ids of a credit array, in first-seen order."""
    c = F.col(c) if isinstance(c, str) else c
    return F.array_distinct(F.filter(c, lambda x: x.isNotNull() & (x != "")))


def is_uuid(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.rlike(UUID_PATTERN)


def ts_lit(value: datetime | str) -> Column:
    """A timestamp literal; aware datetimes are taken in UTC, text as UTC wall clock."""
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc)
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(value).cast("timestamp")


def in_window(ts: Column | str, start, end) -> Column:
    """``start <= ts < end``; a missing bound is open.

    The bounds are literals, so the comparison reaches the Parquet scan as a
    pushed filter.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    cond = F.lit(True)
    if start is not None:
        cond = cond & (ts >= ts_lit(start))
    if end is not None:
        cond = cond & (ts < ts_lit(end))
    return cond


def trim_unicode(c: Column | str) -> Column:
    """Strip leading and trailing white space of any script, as Python's ``str.strip``."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, r"(?U)^[\s\p{Z}]+|[\s\p{Z}]+$", "")
