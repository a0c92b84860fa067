"""Incremental totals and the key store, on listens made up for the tests."""

import glob
import os
from datetime import datetime

from playtrail.operators import listen_log
from playtrail.plans import listen_log as jobs

LISTENS = "listened_at timestamp, user_id long, recording_msid string"


def listen(month, user, text):
    return (datetime(2024, month, 5), user, text)


def test_repeated_deliveries_equal_a_rebuild(spark, scratch_dir):
    first = [listen(1, 1, "a"), listen(1, 1, "a"), listen(2, 2, "b")]
    deliveries = {"one": [listen(1, 1, "a"), listen(3, 1, "c"), listen(3, 1, "c")], "two": [listen(3, 1, "c"), listen(1, 3, "d"), listen(2, 2, "e")]}
    os.makedirs(f"{scratch_dir}/data")
    frame = lambda rows: spark.createDataFrame(rows, LISTENS)
    frame(first).write.parquet(f"{scratch_dir}/data/listens.parquet")
    users = spark.createDataFrame([(1,), (2,), (9,)], "user_id long")
    users.write.parquet(f"{scratch_dir}/data/users.parquet")
    jobs.user_listen_totals(spark, f"{scratch_dir}/data", f"{scratch_dir}/totals")
    for part in ("one", "two", "one", "two"):
        got = jobs.add_to_listen_totals(spark, frame(deliveries[part]), part, f"{scratch_dir}/totals")
    want = listen_log.user_listen_totals(frame(first + deliveries["one"] + deliveries["two"]), users)
    assert sorted(map(tuple, got.select(*want.columns).collect())) == sorted(map(tuple, want.collect()))
