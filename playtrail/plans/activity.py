"""Activity jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playtrail.functions.periods import period_window
from playtrail.operators import activity
from playtrail.plans.charts import listens_in_period
from playtrail.sources.tables import Tables


def user_listening_activity(spark: SparkSession, data_dir: str, period: str = "month") -> DataFrame:
    t = Tables(spark, data_dir)
    return activity.user_listening_activity(t.listens, period_window(t.listens, period))


def site_listening_activity(spark: SparkSession, data_dir: str, period: str = "month") -> DataFrame:
    t = Tables(spark, data_dir)
    return activity.site_listening_activity(spark, t.listens, period_window(t.listens, period))


def user_daily_activity(spark: SparkSession, data_dir: str, period: str = "year") -> DataFrame:
    t = Tables(spark, data_dir)
    listens, _ = listens_in_period(t, period)
    return activity.user_daily_activity(listens)
