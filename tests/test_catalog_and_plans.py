"""Release ranking against a plain Python sort, the text-key law, and plan shape checks."""

import pytest
from pyspark.sql import functions as F
from playtrail.operators import catalog as catalog_ops
from playtrail.operators.catalog import FORMAT_ORDER, VARIOUS_ARTISTS, type_pair_order
from playtrail.plans import catalog, listen_log, sessions, year
from playtrail.sources.tables import Tables
from playtrail.sources import sinks


def test_rank_releases_matches_python_sort(spark, small_dir):
    t = Tables(spark, small_dir)
    va_ids = {r.artist_mbid for r in t.artists.where(F.col("artist_name") == VARIOUS_ARTISTS).collect()}
    pairs = {p: i for i, p in enumerate(type_pair_order())}
    fmt = {f: i for i, f in enumerate(FORMAT_ORDER)}

    def key(r):
        is_va = any(a.artist_mbid in va_ids for a in r.artists)
        f = len(FORMAT_ORDER) + 1 if r.format is None else fmt.get(r.format, len(FORMAT_ORDER))
        return (
            is_va,
            pairs.get((r.primary_type, r.secondary_type), len(pairs)),
            f,
            (r.date_year is None, r.date_year or 0),
            r.date_month or 12,
            r.date_day or 28,
            (r.country is None, r.country or ""),
            (r.artist_credit_id is None, r.artist_credit_id or 0),
            (r.release_group_name is None, (r.release_group_name or "").encode()),
            r.release_mbid,
        )

    want = {r.release_mbid: i + 1 for i, r in enumerate(sorted(t.releases.collect(), key=key))}
    got = {r.release_mbid: r.rank for r in catalog.rank_releases(spark, small_dir).collect()}
    assert got == want


@pytest.mark.parametrize(
    "job",
    [
        listen_log.enrich_listens,
        listen_log.listen_pages,
        sessions.similar_recordings,
        sessions.similar_users,
        year.year_report,
        catalog.rank_releases,
        catalog.search_recordings,
    ],
)
def test_plans_have_no_cartesian_or_row_udf(spark, small_dir, job, monkeypatch):
    # The plan of interest is the one that a job writes, not that of reading its result back.
    monkeypatch.setattr(sinks, "published", lambda df, *_: df)
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan, f"{job.__name__} plans {bad}"


def test_window_scan_pushes_filters(spark, small_dir):
    from playtrail.plans import sources

    plan = sources.scan_listen_window(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(listened_at), GreaterThanOrEqual(listened_at" in plan


def test_area_walk_finds_nearest_country(spark):
    # Made-up area tree: a chain 40 deep under country C, a nested country D, a cycle and a dangling parent.
    chain = [(f"c{i}", f"c{i - 1}" if i else "C", None) for i in range(40)]
    rows = chain + [
        ("C", None, "CC"),
        ("D", "c5", "DD"),
        ("d0", "D", None),
        ("loop1", "loop2", None),
        ("loop2", "loop1", None),
        ("orphan", "gone", None),
    ]
    areas = spark.createDataFrame(rows, "area_id string, parent_id string, country_code string")
    artists = spark.createDataFrame(
        [("a1", "A", "c3"), ("a2", "B", "d0"), ("a3", "L", "loop1"), ("a4", "O", "orphan"), ("a5", "N", None), ("a6", "Z", "C")],
        "artist_mbid string, artist_name string, area_id string",
    )
    got = {r.artist_mbid: r.country_code for r in catalog_ops.artist_countries(artists, areas).collect()}
    assert got == {"a1": "CC", "a2": "DD", "a3": None, "a4": None, "a5": None, "a6": "CC"}
    codes = {r.area_id: r.country_code for r in catalog_ops.area_countries(areas).collect()}
    # Brute force: follow parents one by one, nearest code wins.
    parent = {a: p for a, p, _ in rows}
    own = {a: c for a, _, c in rows}
    for a in parent:
        cur, seen, want = a, set(), None
        while cur in parent and cur not in seen:
            if own[cur]:
                want = own[cur]
                break
            seen.add(cur)
            cur = parent[cur]
        assert codes[a] == want, a


def test_area_walk_over_many_areas(spark):
    areas = spark.range(5000).selectExpr("id AS area_id", "IF(id > 0, id - 1, NULL) AS parent_id", "IF(id % 1000 = 0, concat('C', id DIV 1000), NULL) AS country_code")
    codes = catalog_ops.area_countries(areas)
    assert codes.count() == 5000 and codes.where("country_code = concat('C', area_id DIV 1000)").count() == 5000
