"""Main colours of front covers: what is missing or outdated, and covers near a colour."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail.functions.ranking import seeded_order, top_k
from playtrail.operators.providers import parsed

COLOR = "caa_id long, release_mbid string, red int, green int, blue int"


def cover_colors(records: DataFrame) -> DataFrame:
    """One colour per cover, the newest measured, from records (``record_id``, ``created``, ``body``)."""
    rows = parsed(records.select("record_id", "created", "body"), COLOR).where("caa_id is not null")
    newest = rows.groupBy("caa_id").agg(F.max_by(F.struct("release_mbid", "red", "green", "blue"), F.struct("created", "record_id")).alias("c"))
    return newest.select("caa_id", "c.*")


def reconcile_covers(releases: DataFrame, colors: DataFrame) -> DataFrame:
    """Front covers to measure (``no_color``) and colours to drop because their cover is gone (``no_cover``)."""
    art = releases.select("release_mbid", F.explode("cover_art").alias("a")).where("a.is_front")
    fronts = art.groupBy(F.col("a.caa_id").alias("caa_id")).agg(F.min("release_mbid").alias("cover_release"))
    both = fronts.join(colors.select("caa_id", F.col("release_mbid").alias("color_release")), "caa_id", "full")
    state = F.when(F.col("color_release").isNull(), "no_color").when(F.col("cover_release").isNull(), "no_cover")
    return both.select("caa_id", F.coalesce("cover_release", "color_release").alias("release_mbid"), state.alias("state")).where("state is not null")


def releases_by_color(colors: DataFrame, wanted: Mapping[str, tuple[int, int, int]], count: int, seed: str, pool: int = 4) -> DataFrame:
    """``count`` covers for each wanted colour, drawn from the ``pool`` times as many that are nearest to it.

    ``wanted`` maps names to red, green and blue from 0 to 255; distance is
    the straight line between colours.  The same seed draws the same covers.
    """
    asked = F.array(*[F.struct(F.lit(n).alias("color"), *[F.lit(v).alias(c) for c, v in zip("rgb", rgb)]) for n, rgb in wanted.items()])
    each = colors.select("*", F.explode(asked).alias("w"))
    apart = F.sqrt(sum(F.pow(F.col(c) - F.col(f"w.{c[0]}"), F.lit(2)) for c in ("red", "green", "blue")))
    near = top_k(each.select("w.color", *colors.columns, apart.alias("distance")), ["color"], [F.col("distance"), F.col("caa_id")], count * pool, "nearness")
    draw = seeded_order(seed, F.col("caa_id").cast("string"))
    return top_k(near, ["color"], [draw, F.col("caa_id")], count, "pos").drop("nearness")
