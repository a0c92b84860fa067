"""Jobs over the log of what users did besides listening."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playtrail.functions.periods import latest_listen
from playtrail.operators import user_events
from playtrail.sources.tables import Tables


def active_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do-not-recommend entries in force at the time of the latest listen."""
    t = Tables(spark, data_dir)
    return user_events.active_blocks(t.table("user_events"), latest_listen(t.listens))


def pins_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pin histories and followed users' current pins at the time of the latest listen."""
    t = Tables(spark, data_dir)
    return user_events.pins_as_of(t.table("user_events"), t.follows, latest_listen(t.listens))
