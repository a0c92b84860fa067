"""Source and sink jobs over a data folder: window scans, dumps and exports.

Jobs that write do so below ``out``, by default a folder in the shared
checkpoint folder, and return what they wrote, read back.  Listens are exported
as gzip-compressed JSON lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playtrail.functions.periods import latest_listen
from playtrail.operators import social
from playtrail.session import checkpoint_dir
from playtrail.sources import dumps, exports
from playtrail.sources.tables import Tables


def scan_listen_window(
    spark: SparkSession, data_dir: str, start: str | None = "2024-01-01 00:00:00", end: str | None = "2025-01-01 00:00:00"
) -> DataFrame:
    return dumps.scan_listens(Tables(spark, data_dir).listens, start, end)


def load_full_dump(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Load the listen table as a full dump and return the snapshot that readers now see."""
    base = out or f"{checkpoint_dir(spark)}/dumps"
    listens = Tables(spark, data_dir).listens
    dumps.load_full_dump(spark, listens, base, f"{latest_listen(listens):%Y-%m-%dT%H%M%S}")
    return dumps.current_snapshot(spark, base)


def export_listens_full(spark: SparkSession, data_dir: str, end: str = "2025-06-01 00:00:00", out: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    dump = exports.full_listen_dump(t.listens, t.users, end)
    return exports.publish_listen_dump(dump, out or f"{checkpoint_dir(spark)}/exports/full", f"..{end}", "gzip")


def export_listens_incremental(
    spark: SparkSession, data_dir: str, start: str = "2025-06-01 00:00:00", end: str = "2025-06-15 00:00:00", out: str | None = None
) -> DataFrame:
    t = Tables(spark, data_dir)
    dump = exports.incremental_listen_dump(t.listens, t.users, start, end)
    return exports.publish_listen_dump(dump, out or f"{checkpoint_dir(spark)}/exports/incremental", f"{start}..{end}", "gzip")


def export_user_listens(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    return exports.publish_user_archives(exports.user_listen_archive(t.listens, t.users), out or f"{checkpoint_dir(spark)}/exports/users", "gzip")


def export_feedback_daily(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    rows = exports.feedback_export(social.current_feedback(t.feedback_log), t.users)
    return exports.publish_feedback(rows, out or f"{checkpoint_dir(spark)}/exports/feedback")


def export_mapping_dataset(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    return exports.publish_dataset(exports.mapping_dataset(t.auto_mapping, t.recordings), out or f"{checkpoint_dir(spark)}/exports/mapping")
