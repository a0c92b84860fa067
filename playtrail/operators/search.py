"""Typo-tolerant free-text search of recordings by title and artist credit.

A text is prepared (punctuation dropped, lower-cased, accents folded) and cut
into word trigrams: each word padded with two spaces before and one after.
A catalog row's similarity to a query is the Jaccard similarity of their
trigram sets; each query keeps its ``k`` best rows, ties going to the more
preferred release.

Queries and catalog meet in tiles of bounded size.  In a tile, each trigram
lists the rows that hold it; a common one marks them in a vector over all rows
instead, which is much faster to add up than a long list.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrail.functions.ranking import top_k
from playtrail.operators.matching import prepare

TOP_K = 10
# Texts on each side of a tile.
TILE_TEXTS = 65_536
# A trigram held by more than one row in so many is common.
COMMON = 32
# Rows of which only the most similar one is looked at to find a bound for the k-th best.
RUN = 64
FOUND = ["recording_mbid", "release_mbid", "recording_name", "artist_credit_name", "release_rank"]


def word_trigrams(text: Column) -> Column:
    """The distinct trigrams of a prepared text's words."""
    words = F.filter(F.split(text, " "), lambda w: w != "")
    padded = F.transform(words, lambda w: F.concat(F.lit("  "), w, F.lit(" ")))
    grams = F.transform(
        padded, lambda p: F.transform(F.sequence(F.lit(1), F.length(p) - 2), lambda i: F.substring(p, i, 3))
    )
    return F.array_distinct(F.flatten(grams))


class TrigramLists:
    """The rows of a tile by trigram; rows are numbered in the order that breaks ties."""

    def __init__(self, grams: pa.ListArray):
        self.sizes = grams.value_lengths().to_numpy()
        self.held, at = np.unique(grams.flatten().to_numpy(), return_inverse=True)
        self.rows = np.repeat(np.arange(len(self.sizes)), self.sizes)[np.argsort(at, kind="stable")]
        self.upto = np.concatenate([[0], np.cumsum(np.bincount(at, minlength=len(self.held)))])
        # No row shares more trigrams than it has, so this type holds every count.
        self.count = np.min_scalar_type(self.sizes.max())
        self.marks = {g: self.marked(g) for g in np.flatnonzero(np.diff(self.upto) * COMMON > len(self.sizes)).tolist()}

    def marked(self, gram: int) -> np.ndarray:
        marks = np.zeros(len(self.sizes), self.count)
        marks[self.rows[self.upto[gram] : self.upto[gram + 1]]] = 1
        return marks

    def best(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k rows most similar to a set of trigrams, best first, and their similarity."""
        place = np.minimum(np.searchsorted(self.held, query), len(self.held) - 1)
        shared = np.zeros(len(self.sizes), self.count)
        for gram in place[self.held[place] == query].tolist():
            if gram in self.marks:
                shared += self.marks[gram]
            else:
                shared[self.rows[self.upto[gram] : self.upto[gram + 1]]] += 1
        alike = shared / (len(query) + self.sizes - shared)
        # The k-th best of the runs' best rows is no better than the k-th best row.
        tops = np.maximum.reduceat(alike, np.arange(0, len(alike), RUN))
        least = np.partition(tops, len(tops) - k)[len(tops) - k] if len(tops) >= k else 0.0
        seen = np.flatnonzero((alike >= least) & (shared > 0))
        order = np.lexsort((seen, -alike[seen]))[:k]
        return seen[order], alike[seen[order]]


def _tile(k: int):
    def search(texts: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("release_rank", "ascending"), ("recording_mbid", "ascending"), ("release_mbid", "ascending")])
        keys, at, similarity = [], [np.empty(0, np.int64)], [np.empty(0)]
        if rows.num_rows:
            lists = TrigramLists(rows.column("grams").combine_chunks())
            for key, grams in zip(texts.column("key").to_pylist(), texts.column("grams").combine_chunks()):
                found, alike = lists.best(grams.values.to_numpy(), k)
                keys += [key] * len(found)
                at.append(found)
                similarity.append(alike)
        out = rows.select(FOUND).take(pa.array(np.concatenate(at)))
        return out.append_column("key", pa.array(keys, pa.string())).append_column("similarity", pa.array(np.concatenate(similarity)))

    return search


def search(queries: DataFrame, catalog: DataFrame, k: int = TOP_K, least: float = 0.0) -> DataFrame:
    """Best ``k`` catalog rows per query, exactly.

    ``queries`` holds ``(query_id, text)``; ``catalog`` holds
    ``(recording_mbid, release_mbid, recording_name, artist_credit_name,
    release_rank)`` with one row per searchable recording.  Returns
    ``(query_id, rank, recording_mbid, release_mbid, recording_name,
    artist_credit_name, similarity)``, best first, then by release rank and
    ids.  Rows that share no trigram with the query, or whose similarity is
    below ``least``, aren't found.  Identical texts are searched once.
    """
    hashed = lambda text: F.transform(word_trigrams(text), lambda gram: F.xxhash64(gram))
    keyed = queries.select("query_id", prepare(F.col("text")).alias("key"))
    texts = keyed.where("key is not null").select("key").distinct().withColumn("grams", hashed(F.col("key"))).where("size(grams) > 0")
    rows = catalog.select(*FOUND, hashed(prepare(F.concat_ws(" ", "recording_name", "artist_credit_name"))).alias("grams")).where("size(grams) > 0")

    blocks = -(-rows.count() // TILE_TEXTS)
    parts = max(-(-queries.count() // TILE_TEXTS), -(-2 * queries.sparkSession.sparkContext.defaultParallelism // max(blocks, 1)))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(max(n, 1) - 1)))
    left = texts.withColumn("part", F.pmod(F.xxhash64("key"), F.lit(parts)).cast("int")).withColumn("block", every(blocks))
    right = rows.withColumn("of", F.pmod(F.xxhash64("recording_mbid", "release_mbid"), F.lit(max(blocks, 1))).cast("int")).withColumn("to", every(parts))
    kinds = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in FOUND)
    # Tiles are small but take long, so they are dealt out by number; by size, Spark would put many into one task.
    tasks = 4 * parts * max(blocks, 1)
    left, right = left.repartition(tasks, "part", "block"), right.repartition(tasks, "to", "of")
    found = left.groupBy("part", "block").cogroup(right.groupBy("to", "of")).applyInArrow(_tile(k), f"{kinds}, key string, similarity double")

    order = [F.desc("similarity"), F.asc("release_rank"), F.asc("recording_mbid"), F.asc("release_mbid")]
    best = top_k(found.where(F.col("similarity") >= least), ["key"], order, k, "rank")
    return keyed.join(best, "key").select(
        "query_id", F.col("rank").cast("int").alias("rank"), "recording_mbid", "release_mbid", "recording_name", "artist_credit_name", "similarity"
    )
