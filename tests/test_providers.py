"""Service records made up for the test, with the rows expected of them."""

import json
from datetime import datetime

from playtrail.operators import covers, donations

RECORDS = "record_id long, user_id long, created timestamp, body string"


def records(spark, *rows):
    return spark.createDataFrame([(k, user, datetime(2025, 6, d), json.dumps(body)) for k, (user, d, body) in enumerate(rows)], RECORDS)


def people(*names):
    return [{"id": f"id-{n}", "name": n} for n in names]


def album(key, name, kind, date, *tracks):
    return {"id": key, "name": name, "album_type": kind, "release_date": date, "artists": people("Ann"), "tracks": [
        {"id": i, "name": n, "track_number": k, "artists": a} for k, (i, n, a) in enumerate(tracks, 1)
    ]}


def test_cover_colors(spark):
    color = lambda caa, r, g, b: (None, 1, {"caa_id": caa, "release_mbid": f"r{caa}", "red": r, "green": g, "blue": b})
    colors = covers.cover_colors(records(spark, color(1, 250, 0, 0), color(2, 200, 0, 0), color(3, 0, 0, 255), color(4, 0, 0, 0)))
    art = "release_mbid string, cover_art array<struct<caa_id long, is_front boolean>>"
    releases = spark.createDataFrame([("r1", [(1, True), (8, False)]), ("r2", [(2, True), (9, True)]), ("r3", None), ("r4", [(4, False)])], art)
    assert {tuple(r) for r in covers.reconcile_covers(releases, colors).collect()} == {(9, "r2", "no_color"), (3, "r3", "no_cover"), (4, "r4", "no_cover")}
    near = covers.releases_by_color(colors, {"red": (255, 0, 0), "blue": (0, 0, 250)}, 1, "s", pool=2).collect()
    assert {r.color for r in near} == {"red", "blue"} and next(r.caa_id for r in near if r.color == "red") in (1, 2)
    exact = covers.releases_by_color(colors, {"blue": (0, 0, 250)}, 1, "s", pool=1).collect()
    assert [(r.caa_id, r.distance) for r in exact] == [(3, 5.0)]


def test_donors(spark):
    gift = lambda user, d, cents, **more: (user, d, {"donor_name": f"n{user}", "amount_cents": cents - 50, "fee_cents": 50, "currency": "usd", "is_donation": True, **more})
    paid = records(spark, gift(1, 1, 500), gift(1, 9, 300), gift(2, 5, 499, anonymous=False), gift(3, 5, 9000, anonymous=True), gift(None, 5, 9000), gift(4, 5, 9000, is_donation=False), gift(5, 28, 9000))
    got = sorted((r.ranking, r["rank"], r.user_id, r.donation, r.badge) for r in donations.donor_rankings(paid, datetime(2025, 6, 20)).collect())
    assert got == [("biggest", 1, 1, 8.0, True), ("biggest", 2, 2, 4.99, False), ("recent", 1, 1, 3.0, True), ("recent", 2, 2, 4.99, False), ("recent", 3, 1, 5.0, True)]
