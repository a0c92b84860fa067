"""Dump loading and exports on a few listens made up for the test."""

import glob
import gzip
import json
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from playtrail.sources import dumps, exports, sinks
from playtrail.sources.tables import LISTEN_COLUMNS, LISTEN_SCHEMA


def listens(spark, *rows):
    """Listens (day of June, user, text id), ingested on the day that they were played."""
    full = []
    for day, user, msid in rows:
        given = {"listened_at": datetime(2025, 6, day), "created": datetime(2025, 6, day), "user_id": user, "recording_msid": msid, "artist_credit_mbids": ["a", "b"]}
        given |= {"artist_name": "An artist", "recording_name": "A song"}
        full.append(tuple(given.get(c) for c in LISTEN_COLUMNS))
    return spark.createDataFrame(full, LISTEN_SCHEMA)


def held(spark, base):
    return sorted((r.listened_at.day, r.user_id, r.recording_msid) for r in dumps.current_snapshot(spark, base).collect())


def tagged(spark, *rows):
    return listens(spark, *rows).selectExpr("*", "date_format(created, 'yyyy-MM-dd') as dump_id")


def test_reloading_a_full_dump_keeps_its_increments(spark, scratch_dir):
    first, later = [(1, 1, "a"), (1, 1, "a"), (2, 2, "b")], [(2, 2, "b"), (3, 1, "c"), (4, 1, "d")]
    dumps.load_full_dump(spark, listens(spark, *first), scratch_dir, "2025-06-02")
    assert dumps.append_incremental_dumps(spark, scratch_dir, tagged(spark, *later[:2])) == ["2025-06-03"]
    assert dumps.append_incremental_dumps(spark, scratch_dir, tagged(spark, *later)) == ["2025-06-04"]
    assert dumps.append_incremental_dumps(spark, scratch_dir, tagged(spark, *later)) == []
    everything = sorted(first + later[1:])
    assert held(spark, scratch_dir) == everything
    dumps.load_full_dump(spark, listens(spark, *first), scratch_dir, "2025-06-02")
    assert held(spark, scratch_dir) == everything

    dumps.load_full_dump(spark, listens(spark, (1, 9, "z")), scratch_dir, "2025-06-03")
    assert held(spark, scratch_dir) == [(1, 9, "z")]
    assert dumps.append_incremental_dumps(spark, scratch_dir, tagged(spark, *later)) == ["2025-06-04"]
    assert held(spark, scratch_dir) == [(1, 9, "z"), (4, 1, "d")]


def test_increments_need_a_full_dump(spark, scratch_dir):
    with pytest.raises(ValueError):
        dumps.append_incremental_dumps(spark, scratch_dir, tagged(spark, (1, 1, "a")))


def test_exports_write_what_they_return(spark, scratch_dir):
    rows = listens(spark, (1, 1, "a"), (3, 1, "b"), (2, 1, "c"), (2, 2, "d"), (2, 3, "gone"))
    users = spark.createDataFrame([(1, "Ana"), (2, "Bo")], "user_id long, user_name string")
    archive = exports.user_listen_archive(rows, users)
    back = exports.publish_user_archives(archive, f"{scratch_dir}/users")
    assert back.dtypes == archive.dtypes and Counter(map(str, back.collect())) == Counter(map(str, archive.collect()))
    lines = [json.loads(x) for f in sorted(glob.glob(f"{scratch_dir}/users/runs/*/user_id=1/*.json")) for x in open(f)]
    assert [(x["pos"], x["recording_msid"]) for x in lines] == [(1, "b"), (2, "c"), (3, "a")]

    dump = exports.full_listen_dump(rows, users, "2025-06-02 00:00:00")
    kept = exports.publish_listen_dump(dump, f"{scratch_dir}/full", "..2025-06-02")
    written = [json.loads(x)["recording_msid"] for f in glob.glob(f"{scratch_dir}/full/json/runs/*/year=2025/month=6/*.json") for x in open(f)]
    assert sorted(written) == sorted(r.recording_msid for r in kept.collect()) == ["a", "c", "d"]
    assert sinks.latest_run(spark, f"{scratch_dir}/full", "..2025-06-02")


def compressed_ids(pattern):
    return [json.loads(x)["recording_msid"] for f in sorted(glob.glob(pattern)) for x in gzip.open(f, "rt")]


def test_listen_dumps_can_be_compressed(spark, scratch_dir):
    dump = exports.full_listen_dump(listens(spark, (1, 1, "a"), (2, 1, "b")), spark.createDataFrame([(1, "Ana")], "user_id long, user_name string"), "2025-06-02 00:00:00")
    exports.publish_listen_dump(dump, scratch_dir, compression="gzip")
    assert sorted(compressed_ids(f"{scratch_dir}/json/runs/*/year=2025/month=6/*.json.gz")) == ["a", "b"]


def test_archives_of_active_accounts_come_in_ordered_parts(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(exports, "ARCHIVE_PART", 2)
    played = [(month, user, f"{month}-{n}") for user in (1, 2) for month in range(1, 7) for n in range(3 if user == 1 else month == 6)]
    rows = listens(spark, *[(1, user, msid) for _, user, msid in played]).withColumn("listened_at", F.expr("make_timestamp(2025, int(substring(recording_msid, 1, 1)), 1, 0, 0, 0)"))
    archive = exports.user_listen_archive(rows, spark.createDataFrame([(1, "Ana"), (2, "Bo")], "user_id long, user_name string"))
    back = exports.publish_user_archives(archive, scratch_dir, "gzip")
    newest_first = [f"{month}-{n}" for month in range(6, 0, -1) for n in range(3)]
    assert [r.recording_msid for r in back.where("user_id = 1").orderBy("pos").collect()] == newest_first
    assert compressed_ids(f"{scratch_dir}/runs/*/user_id=1/*.json.gz") == newest_first
    assert [(r.pos, r.recording_msid) for r in back.where("user_id = 2").collect()] == [(1, "6-0")]
    # All listens move once, to the parts; what else moves are counts.
    plan = archive._jdf.queryExecution().executedPlan().toString()
    assert plan.count("rangepartitioning") == 1


def test_a_published_result_replaces_the_last(spark, scratch_dir):
    for value in ("old", "new"):
        kept = sinks.published(spark.createDataFrame([(1, value)], "n int, kind string"), scratch_dir, ["kind"])
        assert [tuple(r) for r in kept.collect()] == [(1, value)]
    assert [r.kind for r in sinks.read_latest(spark, scratch_dir).collect()] == ["new"]
