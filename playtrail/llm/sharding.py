"""Cutting a corpus into shards of equal bytes by a histogram sort.

Documents sort by a key made from a hash of their text and a hash of their id.
The Spark driver proposes boundaries, all partitions count the exact bytes
below them, and the boundaries next to each target are proposed more finely,
until every shard is as large as it should be.  Only then do rows move, once.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtrail.llm.words import saved

COPY_BITS = 20
PROBES = 32
TOLERANCE = 0.001
PART_BYTES = 64 << 20
MOST_PARTS = 16_384


def sort_key(id_col: str, text_col: str) -> Column:
    """The text's hash with its last 20 bits taken from the id's hash.

    Copies of one text stand together, yet a boundary can pass between them
    when one text holds more than a shard.
    """
    text = F.shiftleft(F.shiftright(F.xxhash64(text_col), COPY_BITS), COPY_BITS)
    return text.bitwiseOR(F.xxhash64(id_col).bitwiseAND(F.lit((1 << COPY_BITS) - 1)))


def part_of(key: Column, bounds: list[int]) -> Column:
    """How many of the sorted boundaries are at or below the key."""
    at = np.array(bounds, np.int64)

    @F.pandas_udf("int")
    def place(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(at, keys.to_numpy(np.int64), side="right").astype(np.int32))

    return place(key)


def bytes_below(sizes: DataFrame, probes: list[int]) -> list[int]:
    """For each probe, the exact sum of ``size`` over keys below it."""
    counted = sizes.select(part_of(F.col("key"), probes).alias("part"), "size").groupBy("part").agg(F.sum("size").alias("size"))
    held = dict(counted.toArrow().to_pandas().itertuples(index=False))
    return list(np.cumsum([held.get(k, 0) for k in range(len(probes))]))


def find_bounds(sizes: DataFrame, parts: int, tolerance: float) -> list[int]:
    """Boundaries that cut the rows into ``parts`` runs of equal bytes, within ``tolerance`` bytes.

    ``sizes`` has ``key`` and ``size``.  A boundary is only placed between
    copies of one text when none around them comes near enough.  Rows with
    the same key stay together whatever their size.
    """
    low, high, total = sizes.agg(F.min("key"), F.max("key"), F.sum("size")).first()
    if low is None:
        return []
    targets = [total * k / parts for k in range(1, parts)]
    spans = [(low, high + 1) for _ in targets]
    chosen, misses = [low] * len(targets), [float(t) for t in targets]
    while open_ := [k for k, miss in enumerate(misses) if miss > tolerance and spans[k][1] - spans[k][0] > 1]:
        probes: set[int] = set()
        for a, b in {spans[k] for k in open_}:
            grain = 1 << COPY_BITS if b - a > 2 << COPY_BITS else 1
            found = {(a + (b - a) * i // (PROBES + 1)) // grain * grain for i in range(1, PROBES + 1)} | ({a + 1, b - 1} if b - a <= PROBES else set())
            probes |= {p for p in found if a < p < b} or {(a + b) // 2}
        ordered = sorted(probes)
        below = bytes_below(sizes, ordered)
        for k in open_:
            a, b = spans[k]
            inside = slice(bisect_right(ordered, a), bisect_left(ordered, b))
            for probe, held in zip(ordered[inside], below[inside]):
                if abs(held - targets[k]) < misses[k]:
                    chosen[k], misses[k] = probe, abs(held - targets[k])
                if held <= targets[k]:
                    spans[k] = (max(spans[k][0], probe), spans[k][1])
                else:
                    spans[k] = (spans[k][0], min(spans[k][1], probe))
    return list(np.maximum.accumulate(np.array(chosen, np.int64)).tolist())


def shard_by_bytes(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with ``shard``, from 0, and ``slot``, their gapless place in it from 0.

    A row's size is the UTF-8 bytes of its text, none for null, plus one.
    Shards differ from an equal share by a thousandth of it, or by the rows
    that agree in both text and id, which stay together.  Columns named
    ``shard`` or ``slot`` are replaced.

    Each shard is cut further into parts of about 64 MB, up to a fixed number
    in all, so that no task has to sort a whole shard.
    """
    size = (F.coalesce(F.octet_length(text_col), F.lit(0)) + 1).cast("long")
    sizes = saved(docs.select(sort_key(id_col, text_col).alias("key"), size.alias("size")))
    total = sizes.agg(F.sum("size")).first()[0] or 0
    each = max(1, min(MOST_PARTS // shards, -(-total // (PART_BYTES * shards))))
    bounds = find_bounds(sizes, shards * each, total / shards * TOLERANCE / 2)
    counts = sizes.select(part_of(F.col("key"), bounds).alias("part")).groupBy("part").count().toArrow().to_pandas()
    held = dict(counts.itertuples(index=False))
    before = [sum(held.get(p, 0) for p in range(part // each * each, part)) for part in range(shards * each)]

    order = Window.partitionBy("__part").orderBy("__key", id_col)
    placed = docs.drop("shard", "slot").withColumn("__key", sort_key(id_col, text_col)).withColumn("__part", part_of(F.col("__key"), bounds))
    start = F.element_at(F.lit(np.array(before, np.int64)), F.col("__part") + 1)
    return (
        placed.withColumn("__place", F.row_number().over(order) - 1)
        .withColumn("shard", F.floor(F.col("__part") / each).cast("int"))
        .withColumn("slot", (start + F.col("__place")).cast("long"))
        .drop("__key", "__part", "__place")
    )
