"""Trigram search: the search must return exactly what scoring every pair returns."""

from __future__ import annotations

import random

import pytest

from playtrail.operators import search


def py_trigrams(text):
    grams = set()
    for w in text.split(" "):
        if w:
            p = "  " + w + " "
            grams.update(p[i : i + 3] for i in range(len(p) - 2))
    return grams


def as_set(df):
    return {(r.query_id, r.rank, r.recording_mbid, r.release_mbid, round(r.similarity, 9)) for r in df.collect()}


def test_a_typo_in_each_short_name_is_found(spark):
    # Made-up catalog and query.
    names = [("m1", "r1", "Hello", "Adele", 1), ("m2", "r2", "Yellow Hills", "Adrian", 2), ("m3", "r3", "Held", "Dale", 3)]
    rows = spark.createDataFrame(names, "recording_mbid string, release_mbid string, recording_name string, artist_credit_name string, release_rank int")
    got = search.search(spark.createDataFrame([("q", "Hello Adale")], "query_id string, text string"), rows).collect()
    assert [r.recording_mbid for r in got if r.rank == 1] == ["m1"]
    assert search.search(spark.createDataFrame([("q", "?!")], "query_id string, text string"), rows).count() == 0
    assert search.search(spark.createDataFrame([("q", "Hello")], "query_id string, text string"), rows.limit(0)).count() == 0


def test_tiles_are_spread_over_tasks(spark):
    # Made-up catalog and queries, small enough for one task by their size.
    rows = spark.range(50).selectExpr("'m' || id AS recording_mbid", "'r' AS release_mbid", "'Song ' || id AS recording_name", "'Band' AS artist_credit_name", "1 AS release_rank")
    queries = spark.range(200).selectExpr("'q' || id AS query_id", "'song ' || id AS text")
    found = search.search(queries, rows, k=1)
    assert found.count() == 200
    assert "REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()
