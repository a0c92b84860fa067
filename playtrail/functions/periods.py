"""Reporting periods.

Statistics are anchored on the latest listen in the store, not on the clock.
``D`` is midnight UTC of the anchor's date; weeks start on Monday.  Every
window is half-open, ``[start, end)``.  ``act_start`` is where an activity
histogram starts, so that a period can be compared with the one before it.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

UTC = timezone.utc

# The nine named reporting periods.
PERIODS = [
    "this_week",
    "this_month",
    "this_year",
    "week",
    "month",
    "quarter",
    "half_yearly",
    "year",
    "all_time",
]

# The start of all recorded time for the all_time period.
ALL_TIME_START = datetime(2002, 1, 1, tzinfo=UTC)


@dataclass(frozen=True)
class Window:
    period: str
    start: datetime
    end: datetime
    act_start: datetime
    bucket: str  # day, month or year


def ts_text(dt: datetime) -> str:
    """A UTC instant as a literal the session (in UTC) parses back exactly."""
    return dt.astimezone(UTC).strftime("%Y-%m-%d %H:%M:%S")


def add_months(dt: datetime, months: int) -> datetime:
    total = dt.year * 12 + (dt.month - 1) + months
    return dt.replace(year=total // 12, month=total % 12 + 1)


def latest_listen(listens: DataFrame) -> datetime:
    """The greatest ``listened_at``: a single-value aggregate."""
    secs = listens.agg(F.max(F.unix_seconds("listened_at")).alias("s")).first()["s"]
    if secs is None:
        raise ValueError("the listen table is empty")
    return datetime.fromtimestamp(secs, UTC)


def window_for(period: str, anchor: datetime) -> Window:
    d = anchor.astimezone(UTC).replace(hour=0, minute=0, second=0, microsecond=0)
    if period == "this_week":
        start = d - timedelta(days=1)
        start = start - timedelta(days=start.weekday())
        return Window(period, start, d, start - timedelta(days=7), "day")
    if period == "this_month":
        start = (d - timedelta(days=1) if d.day == 1 else d).replace(day=1)
        return Window(period, start, d, add_months(start, -1), "day")
    if period == "this_year":
        start = (d - timedelta(days=1) if (d.month, d.day) == (1, 1) else d).replace(month=1, day=1)
        return Window(period, start, d, add_months(start, -12), "month")
    if period == "week":
        end = d - timedelta(days=d.weekday())
        start = end - timedelta(days=7)
        return Window(period, start, end, start - timedelta(days=7), "day")
    if period == "month":
        end = d.replace(day=1)
        start = add_months(end, -1)
        return Window(period, start, end, add_months(start, -1), "day")
    if period == "quarter":
        end = d.replace(day=1, month=(d.month - 1) // 3 * 3 + 1)
        start = add_months(end, -3)
        return Window(period, start, end, add_months(start, -3), "day")
    if period == "half_yearly":
        end = d.replace(day=1, month=1 if d.month < 7 else 7)
        start = add_months(end, -6)
        return Window(period, start, end, add_months(start, -6), "month")
    if period == "year":
        end = d.replace(day=1, month=1)
        start = add_months(end, -12)
        return Window(period, start, end, add_months(start, -12), "month")
    if period == "all_time":
        return Window(period, ALL_TIME_START, anchor + timedelta(seconds=1), ALL_TIME_START, "year")
    raise ValueError(f"unknown period {period!r}")


def windows(anchor: datetime) -> list[Window]:
    return [window_for(p, anchor) for p in PERIODS]


def period_window(listens: DataFrame, period: str) -> Window:
    return window_for(period, latest_listen(listens))


def period_windows(spark: SparkSession, listens: DataFrame) -> DataFrame:
    """One row per named period with its chart and activity windows."""
    rows = [
        (w.period, ts_text(w.start), ts_text(w.end), ts_text(w.act_start), w.bucket)
        for w in windows(latest_listen(listens))
    ]
    df = spark.createDataFrame(rows, "period string, start string, end string, act_start string, bucket string")
    return df.select(
        "period",
        F.col("start").cast("timestamp").alias("start"),
        F.col("end").cast("timestamp").alias("end"),
        F.col("act_start").cast("timestamp").alias("act_start"),
        "bucket",
    )


def bucket_label_format(w: Window) -> str:
    """Labels of activity buckets, as shown to users."""
    if w.bucket == "day":
        return "EEEE dd MMMM y" if w.period in ("this_week", "week") else "dd MMMM y"
    if w.bucket == "month":
        return "MMMM y"
    return "y"


def bucket_starts(w: Window) -> list[datetime]:
    """Consecutive bucket starts from ``act_start`` while they begin before ``end``.

    For all_time these are the calendar years 2002 through the anchor's year.
    A period has at most a few hundred buckets, so this list is tiny.
    """
    out = []
    cur = w.act_start
    while cur < w.end:
        out.append(cur)
        if w.bucket == "day":
            cur = cur + timedelta(days=1)
        elif w.bucket == "month":
            cur = add_months(cur, 1)
        else:
            cur = cur.replace(year=cur.year + 1)
    return out


def next_bucket(dt: datetime, unit: str) -> datetime:
    if unit == "day":
        return dt + timedelta(days=1)
    if unit == "month":
        return add_months(dt, 1)
    return dt.replace(year=dt.year + 1)


def bucket_table(spark: SparkSession, w: Window) -> DataFrame:
    """The labelled bucket calendar of a period: ``(from_ts, to_ts, time_range)``.

    ``to_ts`` is the bucket's last second.  The table holds at most a few
    hundred rows whatever the data size, so it is safe to broadcast.
    """
    rows = [
        (ts_text(s), ts_text(next_bucket(s, w.bucket) - timedelta(seconds=1))) for s in bucket_starts(w)
    ]
    df = spark.createDataFrame(rows, "from_ts string, to_ts string")
    return df.select(
        F.date_format(F.col("from_ts").cast("timestamp"), bucket_label_format(w)).alias("time_range"),
        F.col("from_ts").cast("timestamp").alias("from_ts"),
        F.col("to_ts").cast("timestamp").alias("to_ts"),
    )


def year_window(year: int) -> tuple[str, str]:
    """A whole calendar year as literal bounds."""
    return (f"{year:04d}-01-01 00:00:00", f"{year + 1:04d}-01-01 00:00:00")
