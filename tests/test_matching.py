"""Fuzzy matching and the mapping refresh."""

import random

from pyspark.sql import functions as F
from playtrail.plans import catalog as catalog_jobs


def test_update_mapping_retry_schedule(spark, small_dir):
    out = catalog_jobs.update_mapping(spark, small_dir)
    assert out.count() == out.select("recording_msid").distinct().count()
    now = F.lit("2025-07-01 00:00:00").cast("timestamp")
    misses = out.where((F.col("last_updated") == now) & (F.col("match_type") == "no_match"))
    bad = misses.where(
        F.col("check_again").isNull()
        | (F.col("check_again") <= now)
        | (F.unix_seconds("check_again") - F.unix_seconds(now) > 32 * 86400)
    )
    assert bad.count() == 0
    hits = out.where((F.col("last_updated") == now) & (F.col("match_type") != "no_match"))
    assert hits.where(F.col("check_again").isNotNull() | F.col("recording_mbid").isNull()).count() == 0
