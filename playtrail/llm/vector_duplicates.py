"""Vectors that nearly coincide, found with randomly rotated binary codes.

A vector's code holds the signs of its rotated coordinates, and with it the
factor by which the code shortens inner products.  Dividing by that factor
makes the product of a code with another rotated vector an unbiased estimate
of their cosine, with a known spread.  Only pairs whose estimate lies within
five standard errors of the threshold or above it are computed exactly.

Pairs meet in tables keyed by a few signs.  The number of signs grows with the
logarithm of the number of vectors, so a key holds about as many vectors at
any size, and there are enough tables that a pair at the threshold meets in
none of them with a probability of 0.00001.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail.llm.components import connected_components, least_reachable
from playtrail.llm.words import saved

KEY_ROWS = 512
TILE_ROWS = 2048
MISSED = 1e-5
ERRORS = 5.0
STRIP = 128


def rotations(wide: int, signs: int) -> np.ndarray:
    """Enough fixed random rotations, side by side, to give that many signs."""
    rng = np.random.default_rng(wide)
    return np.hstack([np.linalg.qr(rng.standard_normal((wide, wide)))[0] for _ in range(max(1, -(-signs // wide)))])


def plan_tables(rows: int, least: float) -> tuple[int, int]:
    """Signs to a key, and the number of tables."""
    bits = min(30, max(1, round(math.log2(max(rows, 2) / KEY_ROWS))))
    meet = (1 - math.acos(least) / math.pi) ** bits
    return bits, math.ceil(math.log(MISSED) / math.log(1 - meet))


def unit_rows(packed: pa.Array) -> np.ndarray:
    rows = np.frombuffer(b"".join(packed.to_pylist()), np.float64).reshape(len(packed), -1)
    return rows / np.sqrt((rows**2).sum(axis=1, keepdims=True))


def _tile_links(table: pa.Table, least: float) -> pa.Table:
    """Links between the two sides of one tile: how many each vector has, and whom it can reach.

    A pair counts only in the first table where it meets.
    """
    ids, copies, side, at = (table.column(c).to_numpy() for c in ("vec_id", "copies", "side", "at"))
    vectors = unit_rows(table.column("vector").combine_chunks())
    keys = np.frombuffer(b"".join(table.column("keys").to_pylist()), np.int32).reshape(len(ids), -1)[:, : at[0]]
    factor, wide = table.column("factor").to_numpy(), vectors.shape[1]
    rotated = vectors @ rotations(wide, 1)
    signs = np.unpackbits(np.frombuffer(b"".join(table.column("code").to_pylist()), np.uint8).reshape(len(ids), -1), axis=1)[:, :wide] * 2.0 - 1
    within = table.column("within")[0].as_py()
    left, right = (np.arange(len(ids)),) * 2 if within else (np.flatnonzero(side == 0), np.flatnonzero(side == 1))
    spread = ERRORS * math.sqrt(1 - least**2) * np.sqrt(np.maximum(0, 1 - factor**2) / max(wide - 1, 1)) / factor

    links, node, root = np.zeros(len(ids), np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    for start in range(0, len(left), STRIP):
        some = left[start : start + STRIP]
        guess = signs[some] @ rotated[right].T / math.sqrt(wide) / factor[some, None]
        likely = guess >= (least - spread[some] - 1e-9)[:, None]
        if within:
            likely &= some[:, None] < right[None, :]
        columns = np.flatnonzero(likely.any(axis=0))
        i, j = np.nonzero(likely[:, columns] & (vectors[some] @ vectors[right[columns]].T >= least))
        i, j = some[i], right[columns[j]]
        new = ~(keys[i] == keys[j]).any(axis=1)
        i, j = i[new], j[new]
        if len(i):
            np.add.at(links, i, copies[j])
            np.add.at(links, j, copies[i])
            node, root = least_reachable(np.concatenate([node, ids[i]]), np.concatenate([root, ids[j]]))
    some = np.flatnonzero(links)
    reached = root[np.searchsorted(node, ids[some])] if len(some) else np.empty(0, np.int64)
    return pa.table({"vec_id": ids[some], "links": links[some], "root": reached})


def duplicate_vectors(vectors: DataFrame, least: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other rows with a cosine of at least ``least``, in
    double precision; ``component_id`` is the least id reachable by such links,
    and ``kept`` marks the row that has it.  A vector that is null, empty or
    zero, or that holds a null or a value that isn't finite, links with
    nothing, nor do vectors of different lengths.  Rows with a null id stand
    alone.  Other columns are left out.

    Equal vectors are merged before the search.  Where one key holds very many
    different vectors, they are compared in tiles of bounded size and only
    counts leave the tile, never its pairs.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    good = "vec_id is not null and size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(vector, x -> x != 0)"
    marked = saved(rows.withColumn("vector", F.when(F.expr(f"coalesce({good}, false)"), F.col("vector"))))
    distinct = saved(marked.where("vector is not null").groupBy("vector").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")))
    bits, tables = plan_tables(distinct.count(), least)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns: dict[int, np.ndarray] = {}
        powers = 1 << np.arange(bits, dtype=np.int32)
        for batch in batches:
            out = []
            for vector in batch.column(0):
                v = vector.values.to_numpy()
                v = v / np.abs(v).max()
                if len(v) not in turns:
                    turns[len(v)] = rotations(len(v), bits * tables)
                turned = (v / np.sqrt(v @ v)) @ turns[len(v)]
                keys = (turned[: bits * tables] > 0).reshape(tables, bits).astype(np.int32) @ powers
                own = turned[: len(v)]
                out.append((v.tobytes(), len(v), keys.astype(np.int32), np.packbits(own > 0).tobytes(), np.abs(own).sum() / math.sqrt(len(v))))
            packed, wide, keys, code, factor = zip(*out) if out else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), batch.column(2), pa.array(packed, pa.binary()), pa.array(wide, pa.int32()), pa.array([k.tolist() for k in keys], pa.list_(pa.int32())), pa.array([k.tobytes() for k in keys], pa.binary()), pa.array(code, pa.binary()), pa.array(factor, pa.float64())],
                names=["vec_id", "copies", "vector", "wide", "key_list", "keys", "code", "factor"],
            )

    coded = saved(distinct.select("vector", "vec_id", "copies").mapInArrow(encode, "vec_id long, copies long, vector binary, wide int, key_list array<int>, keys binary, code binary, factor double"))
    places = coded.select("wide", "vec_id", F.posexplode("key_list").alias("at", "key"))
    parts = places.groupBy("wide", "at", "key").agg(F.ceil(F.count(F.lit(1)) / TILE_ROWS).cast("int").alias("parts"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    spread = places.join(parts, ["wide", "at", "key"]).withColumn("own", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int"))
    tiles = spread.select("*", F.explode(F.expr("sequence(0, parts - 1)")).alias("other")).select(
        "wide", "at", "key", "vec_id",
        F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
        (F.col("own") > F.col("other")).cast("int").alias("side"), (F.col("own") == F.col("other")).alias("within"),
    )
    full = tiles.join(coded.drop("wide", "key_list"), "vec_id")
    found = saved(full.groupBy("wide", "at", "key", "i", "j").applyInArrow(lambda table: _tile_links(table, least), "vec_id long, links long, root long"))

    roots = connected_components(found, "vec_id", "root").withColumnRenamed("node", "vec_id")
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    classes = distinct.join(links, "vec_id", "left").join(roots, "vec_id", "left").select(
        "vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("root", "vec_id").alias("component_id")
    )
    return marked.join(classes, "vector", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.lit(True)).alias("kept"),
    )
