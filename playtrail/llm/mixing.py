"""Mixing sources to target weights along a low-discrepancy schedule.

Every source's documents stand in a shuffled order and are cut into blocks of
equal words.  The golden-ratio sequence visits the sources in proportion to
the blocks they owe, evenly at every stretch of the mix, and the n-th visit to
a source takes its n-th block, going round again when the source is used up.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtrail.functions.ranking import group_row_number
from playtrail.llm.words import saved, word_count

BLOCK_WORDS = 1024
MOST_TIMES = 3
CHUNK_ROWS = 5_000
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def fill_targets(sizes: list[int], weights: list[float], most_times: int = MOST_TIMES) -> list[float]:
    """Words to take from each source: shares of all words by weight, none above its limit.

    What a source cannot give is shared out among the others by weight, again
    and again until none is above ``most_times`` its size.
    """
    total, limits = float(sum(sizes)), [most_times * float(s) for s in sizes]
    full: set[int] = set()
    while True:
        rest = total - sum(limits[k] for k in full)
        weight = sum(w for k, w in enumerate(weights) if k not in full)
        targets = [limits[k] if k in full else rest * w / weight for k, w in enumerate(weights)]
        over = {k for k, t in enumerate(targets) if k not in full and t > limits[k]}
        if not over:
            return targets
        full |= over


def running_total(df: DataFrame, by: str, order: str, size: str, name: str, chunks: int) -> DataFrame:
    """Sum of ``size`` over the earlier rows of each group, for an ``order`` of evenly spread hashes.

    The hash range is cut into chunks that are summed apart, so a group of any
    size is spread over many tasks.
    """
    cut = df.withColumn("__chunk", F.floor(F.col(order) / F.lit(2.0**64 / chunks)))
    sums = cut.groupBy(by, "__chunk").agg(F.sum(size).alias("__sum"))
    earlier = Window.partitionBy(by).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(by, "__chunk", F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__start"))
    inside = Window.partitionBy(by, "__chunk").orderBy(order, "row").rowsBetween(Window.unboundedPreceding, -1)
    summed = cut.withColumn("__inside", F.coalesce(F.sum(size).over(inside), F.lit(0)))
    return summed.join(starts, [by, "__chunk"]).withColumn(name, F.col("__start") + F.col("__inside")).drop("__chunk", "__start", "__inside")


def visits(spark, owed: list[int]) -> DataFrame:
    """The schedule: ``place`` in the mix, the ``source`` visited, and its ``turn``, from 0."""
    total = sum(owed)
    upto = np.cumsum(owed) / max(total, 1)

    @F.pandas_udf("int")
    def source_at(place: pd.Series) -> pd.Series:
        point = (place.to_numpy(np.uint64) * _GOLDEN).astype(np.float64) / 2.0**64
        return pd.Series(np.minimum(np.searchsorted(upto, point, side="right"), len(upto) - 1).astype(np.int32))

    places = spark.range(total).select(F.col("id").alias("place"), source_at("id").alias("source"))
    turns = group_row_number(places, ["source"], [F.col("place")], "turn", F.shiftright("place", 14))
    return turns.withColumn("turn", F.col("turn") - 1)


def mix_sources(docs: DataFrame, weights: Column | None = None, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", block_words: int = BLOCK_WORDS, row_col: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The mix of all documents, as two tables.

    The first has one row per document: ``row`` (a number for the row), the
    id, ``size`` in words, ``source_size``, and ``target``, the words to take
    from its source.  The second is the schedule: ``place`` in the mix,
    ``row``, ``round`` (how often the source was used up before), and the
    words from ``first`` up to but not including ``last``.

    Sources stand in code point order, null last, and weigh 1, 2, 3, repeating.
    Taken words differ from the target by less than one.  Texts without words
    are never taken.  One number for each source is collected, nothing else.
    Documents are shuffled by id and text, so the mix doesn't depend on how the
    rows are stored or dealt.  ``row_col`` names numbers that the rows already have.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("name"), word_count(text_col).alias("size"), F.xxhash64(id_col, text_col).alias("mark"), (F.col(row_col) if row_col else F.monotonically_increasing_id()).alias("row"))
    rows = saved(rows)
    found = sorted(((r.name is None, r.name or "", r.size, r.n) for r in rows.groupBy("name").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).toLocalIterator()))
    sizes = [x[2] for x in found]
    targets = fill_targets(sizes, [1 + k % 3 for k in range(len(found))]) if sum(sizes) else [0.0] * len(found)
    length = [-(-s // max(1, round(s / block_words))) if s else 1 for s in sizes]
    blocks = [-(-s // n) for s, n in zip(sizes, length)]
    owed = [int(t) // s * b + -(-(int(t) % s) // n) if s else 0 for t, s, b, n in zip(targets, sizes, blocks, length)]
    table = spark.createDataFrame(
        [(k, None if x[0] else x[1], s, t, n, b, o) for k, (x, s, t, n, b, o) in enumerate(zip(found, sizes, targets, length, blocks, owed))],
        "source int, name string, source_size long, target double, length long, blocks long, owed long",
    )
    placed = rows.join(table, rows["name"].eqNullSafe(table["name"])).select("id", "row", "mark", "size", "source", "source_size", "target", "length")

    chunks = max(1, sum(x[3] for x in found) // CHUNK_ROWS)
    shuffled = placed.where("size > 0").withColumn("order", F.xxhash64("mark", F.lit("mix")))
    lined = running_total(shuffled.select("source", "row", "size", "length", "order"), "source", "order", "size", "start", chunks)
    cuts = lined.select("*", F.explode(F.expr("sequence(start div length, (start + size - 1) div length)")).alias("block"))

    wanted = table.where("owed > 0").select("source", "source_size", "length", "blocks", F.col("target").cast("long").alias("words"), F.explode(F.expr("sequence(0, owed - 1)")).alias("turn"))
    wanted = wanted.withColumn("round", F.expr("turn div blocks")).withColumn("block", F.expr("turn % blocks"))
    wanted = wanted.withColumn("until", F.expr("least((block + 1) * length, source_size, words - round * source_size)"))
    timed = wanted.join(visits(spark, owed), ["source", "turn"], "left").select("source", "block", "round", "until", F.coalesce("place", F.lit(sum(owed)) + F.col("turn")).alias("place"))

    taken = cuts.join(timed, ["source", "block"]).select(
        "place", "row", "round",
        F.expr("greatest(start, block * length) - start").alias("first"),
        F.expr("least(start + size, until) - start").alias("last"),
    ).where("last > first")
    return placed.select("row", F.col("id").alias(id_col), "size", "source_size", "target"), taken


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """The documents as the mix takes them, with the columns of ``docs``.

    A document comes once for every round that takes words of it; where a
    round ends inside it, only the words taken stay in its text.  Rows that
    agree in id, source and text share their turns.
    """
    numbered = saved(docs.withColumn("__row", F.monotonically_increasing_id()))
    rows, taken = mix_sources(numbered, id_col=id_col, source_col=source_col, text_col=text_col, row_col="__row")
    rounds = taken.groupBy("row", "round").agg(F.min("first").alias("__first"), F.max("last").alias("__last"))
    parts = rounds.join(rows.select("row", "size"), "row").select(F.col("row").alias("__row"), "__first", "__last", (F.col("__last") - F.col("__first") == F.col("size")).alias("__whole"))
    words = F.expr(f"array_join(slice(regexp_extract_all(`{text_col}`, '[^\\\\x20\\\\x09-\\\\x0D]+', 0), int(__first + 1), int(__last - __first)), ' ')")
    return numbered.join(parts, "__row").withColumn(text_col, F.when(F.col("__whole"), F.col(text_col)).otherwise(words)).select(*docs.columns)
