"""Deletions and purges of a small listen log made up for the test."""

from datetime import datetime

from playtrail.operators import listen_log

LISTENS = "listened_at timestamp, user_id long, recording_msid string, created timestamp"


def day(n):
    return datetime(2025, 6, n)


def test_totals_after_deletions_and_purges(spark):
    old = spark.createDataFrame([(day(1), 1, "a", day(2)), (day(1), 1, "a", day(9)), (day(2), 1, "b", day(2)), (day(3), 2, "a", day(3)), (day(4), 2, "b", day(4))], LISTENS)
    fresh = spark.createDataFrame([(day(5), 1, "c", day(5)), (day(6), 3, "a", day(6))], LISTENS)
    events = spark.createDataFrame([(1, "purge_listens", day(1)), (1, "purge_listens", day(5)), (2, "recording_pin", day(9))], "user_id long, event_type string, created timestamp")
    store = old.unionByName(fresh)
    survivors = listen_log.purge_user_listens(listen_log.apply_deletes(store, old.where("user_id = 2 and recording_msid = 'b'")), listen_log.last_purges(events))
    users = spark.createDataFrame([(1,), (4,)], "user_id long")
    got = sorted(tuple(r) for r in listen_log.store_changes(store, survivors, fresh, users).collect())
    assert got == [(1, 1, day(1), day(1), 1, 2), (2, 1, day(3), day(3), 0, 1), (3, 1, day(6), day(6), 1, 0), (4, 0, None, None, 0, 0)]
