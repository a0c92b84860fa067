"""Blocks and pins on events made up for the test, with the rows expected of them."""

from collections import Counter
from datetime import datetime

from playtrail.operators import user_events

EVENTS = "event_id long, user_id long, event_type string, created timestamp, recording_msid string, recording_mbid string, entity string, entity_mbid string, until timestamp, message string"
AS_OF = datetime(2025, 6, 15)


def day(n):
    return datetime(2025, 6, n)


def test_active_blocks(spark):
    block = lambda k, user, mbid, made, until: (k, user, "do_not_recommend", day(made), None, None, "artist", mbid, until and day(until), None)
    rows = [block(1, 1, "a", 1, None), block(2, 1, "b", 1, 10), block(3, 1, "c", 1, 10), block(4, 1, "c", 2, 20), block(5, 2, "a", 1, None), block(6, 2, "a", 3, 9), block(7, 2, "d", 16, None)]
    got = user_events.active_blocks(spark.createDataFrame(rows, EVENTS), AS_OF).collect()
    assert sorted((r.user_id, r.entity_mbid, r.created, r.until, r.user_total) for r in got) == [(1, "a", day(1), None, 2), (1, "c", day(1), day(20), 2)]


def test_pins(spark):
    pin = lambda k, user, made, until: (k, user, "recording_pin", day(made), None, f"r{k}", None, None, day(until), "hi")
    events = spark.createDataFrame([pin(1, 1, 1, 8), pin(2, 1, 12, 19), pin(3, 2, 2, 9), pin(4, 3, 13, 20), pin(5, 3, 14, 21), pin(6, 3, 16, 23)], EVENTS)
    follows = spark.createDataFrame([(1, 3, "follow", day(1)), (1, 2, "follow", day(1)), (2, 1, "follow", day(20))], "user_0 long, user_1 long, relationship_type string, created timestamp")
    got = sorted((r.user_id, r.pinned_by, r.event_id, r.pinned_until.day, r.current) for r in user_events.pins_as_of(events, follows, AS_OF).collect())
    assert got == [(1, 1, 1, 8, False), (1, 1, 2, 19, True), (1, 3, 5, 21, True), (2, 2, 3, 9, False), (3, 3, 4, 14, False), (3, 3, 5, 21, True)]


def test_posts_of_a_much_followed_author_are_delivered_in_many_tasks(spark):
    posts = spark.createDataFrame([(k, 1) for k in range(5)] + [(9, 2)], "event_id long, author_id long")
    readers = spark.range(2000).selectExpr("id as user_id", "1L as author_id").union(spark.sql("select 7L, 2L"))
    got = user_events.delivered(posts, readers).selectExpr("user_id", "event_id", "spark_partition_id() as task").collect()
    assert sorted((r.user_id, r.event_id) for r in got) == sorted([(u, k) for u in range(2000) for k in range(5)] + [(7, 9)])
    assert max(Counter(r.task for r in got).values()) < len(got) / 2
