"""Near-duplicate documents: an LSH forest proposes pairs, full shingle sets decide.

Every distinct shingle set gets 64 minhash values.  Sixteen sorted orders each
start at another of them; in a sorted order the sets next to each other share
the longest prefixes, so the depth at which two sets meet adapts to how
crowded their region is.  Neighbours that share at least three values are
candidates, and confirmed ones merge most groups of copies at little cost.

What neighbours leave apart is then searched in full.  Sets that share the
first three values of an order, look alike and aren't joined yet belong to one
region; sets with a similarity of 0.75 do so with a probability above 0.9998,
however crowded their surroundings are.  All sets of a region meet in tiles of
bounded size, where those that share no rare shingle are passed over: a passage
that thousands of documents quote leads to no comparison by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrail.llm.components import connected_components, least_reachable
from playtrail.llm.words import byte_texts, mix, shingles, small_batches
from playtrail.llm.workspace import Workspace

HASHES = 64
ORDERS = 16
STEP = HASHES // ORDERS
DEPTH = 8
LEAST_SHARED = 3
NEIGHBOURS = 8
TILE_ROWS = 4096
TILE_SHINGLES = 1 << 21
STRIP = 64
TILE = ["key", "i", "j"]
_FACTORS = mix(np.arange(1, HASHES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The minhash values of a shingle set, as 32-bit integers."""
    low = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for k in range(0, len(hashes), 2048):
        np.minimum(low, (hashes[k : k + 2048, None] * _FACTORS).min(axis=0), out=low)
    return (low >> np.uint64(32)).astype(">u4")


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        rows = []
        for text in byte_texts(batch.column(1)):
            found = shingles(text)
            key = int(mix(found).sum(dtype=np.uint64).astype(np.int64)) if len(found) else None
            rows.append((len(found), key, signature(found).tobytes() if len(found) else None))
        n, key, signed = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), pa.array(key, pa.int64()), pa.array(signed, pa.binary())], names=["doc_id", "n_shingles", "set_key", "signature"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of rows that stand near each other in one sorted run and share a prefix.

    Each row meets the eight rows before it.  Pairs whose sizes or signatures
    rule out the similarity, by more than four standard errors, are left out.
    """
    kept = None
    for batch in batches:
        if not batch.num_rows:
            continue
        order, doc, n = (batch.column(k).to_numpy() for k in (0, 2, 3))
        label = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint32).reshape(-1, DEPTH)
        sketch = np.frombuffer(b"".join(batch.column(4).to_pylist()), np.uint8).reshape(-1, HASHES)
        rows = (order, label, doc, n, sketch)
        fresh = 0
        if kept is not None:
            fresh, rows = len(kept[0]), tuple(np.concatenate(x) for x in zip(kept, rows))
        order, label, doc, n, sketch = rows
        pairs = []
        for k in range(1, min(NEIGHBOURS, len(doc) - 1) + 1):
            j = np.arange(max(k, fresh), len(doc))
            j = j[(order[j] == order[j - k]) & (label[j, :LEAST_SHARED] == label[j - k, :LEAST_SHARED]).all(axis=1)]
            j = j[100 * np.minimum(n[j], n[j - k]) >= 75 * np.maximum(n[j], n[j - k])]
            alike = (sketch[j] == sketch[j - k]).sum(axis=1)
            j, alike = j[alike >= HASHES // 2], alike[alike >= HASHES // 2]
            pairs.append((np.minimum(doc[j], doc[j - k]), np.maximum(doc[j], doc[j - k]), alike))
        if pairs:
            a, b, alike = (np.concatenate(x) for x in zip(*pairs))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(alike.astype(np.int32))], names=["a", "b", "alike"])
        kept = tuple(x[-NEIGHBOURS:] for x in rows)


def sketch() -> Column:
    """The last byte of every minhash value."""
    return F.concat(*[F.substring("signature", 4 * k + 4, 1) for k in range(HASHES)])


def candidate_pairs(sets: DataFrame) -> DataFrame:
    """Pairs (``a`` < ``b``) of documents that are neighbours in some order, and how alike they look.

    ``sets`` has one row for each distinct set.  The document's id ends the
    sort key, so a crowd of equal signatures still spreads over partitions.
    """
    signed = sets.withColumn("round", F.concat("signature", F.substring("signature", 1, 4 * DEPTH)))
    labels = signed.withColumn("sketch", sketch()).select(F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))).alias("order"), "*")
    rows = labels.select("order", F.expr(f"substring(round, {4 * STEP} * order + 1, {4 * DEPTH})").alias("label"), "doc_id", "n_shingles", "sketch")
    runs = rows.repartitionByRange("order", "label", "doc_id").sortWithinPartitions("order", "label", "doc_id")
    return runs.mapInArrow(_neighbours, "a long, b long, alike int").groupBy("a", "b").agg(F.max("alike").alias("alike"))


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        found = [shingles(text) for text in byte_texts(batch.column(1))]
        keys = [int(mix(x).sum(dtype=np.uint64).astype(np.int64)) for x in found]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(keys, pa.int64()), pa.array([x.tobytes() for x in found], pa.binary())], names=["doc_id", "set_key", "hashes"])


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for x, y in zip(batch.column(2), batch.column(3)):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            both = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
            keep.append(100 * both >= 75 * (len(x) + len(y) - both))
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs whose whole shingle sets have a similarity of 0.75 or more."""
    left = pairs.select("a", "b").join(sets.select(F.col("doc_id").alias("a"), F.col("hashes").alias("x")).hint("merge"), "a")
    whole = left.join(sets.select(F.col("doc_id").alias("b"), F.col("hashes").alias("y")).hint("merge"), "b").select("a", "b", "x", "y")
    return whole.mapInArrow(_linked, "a long, b long")


def whole_sets(texts: DataFrame, sets: DataFrame, some: DataFrame) -> DataFrame:
    """The shingles (``hashes``) of those sets whose ``doc_id`` is in ``some``."""
    needed = some.join(sets.select("doc_id", "set_key"), "doc_id")
    found = texts.join(some, "doc_id", "left_semi").mapInArrow(_sets, "doc_id long, set_key long, hashes binary")
    return found.join(needed, ["doc_id", "set_key"], "left_semi").dropDuplicates(["doc_id"])


def tiles(members: DataFrame) -> DataFrame:
    """Deals the sets of every ``key`` into blocks, and copies them to the tiles that compare two blocks.

    ``members`` has ``key``, ``doc_id``, ``root`` and ``size``.  The sets of a
    key's largest component lie in blocks of their own, which are never
    compared with each other.  ``side`` tells the two blocks of a tile apart.
    """
    parts = members.groupBy("key", "root").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size"))
    blocks = lambda n, size: F.greatest(F.ceil(n / TILE_ROWS), F.ceil(size / TILE_SHINGLES)).cast("int")
    crowds = parts.groupBy("key").agg(
        F.max(F.struct("n", "size", "root")).alias("main"), F.sum("n").alias("n"), F.sum("size").alias("size")
    ).where("n > main.n").select(
        "key", F.col("main.root").alias("main"), blocks(F.col("main.n"), F.col("main.size")).alias("inner"),
        blocks(F.col("n") - F.col("main.n"), F.col("size") - F.col("main.size")).alias("outer"),
    )
    dealt = members.join(crowds, "key").withColumn("inside", F.col("root") == F.col("main")).withColumn(
        "own", F.expr("cast(if(inside, outer + pmod(xxhash64(doc_id), inner), pmod(xxhash64(doc_id), outer)) as int)")
    )
    return dealt.select("key", "doc_id", "root", "own", F.explode(F.expr("sequence(0, if(inside, outer, outer + inner) - 1)")).alias("other")).select(
        "key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), (F.col("own") > F.col("other")).cast("int").alias("side"), "doc_id", "root"
    )


def _sides(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the two blocks that a tile compares; they are the same for a block with itself."""
    side = table.column("side").to_numpy()
    if table.column("i")[0] == table.column("j")[0]:
        return (np.arange(len(side)),) * 2
    return np.flatnonzero(side == 0), np.flatnonzero(side == 1)


def _alike(table: pa.Table) -> pa.Table:
    """Pairs of one tile that look similar but lie in different components, thinned to one for each row."""
    doc, root, n = (table.column(c).to_numpy() for c in ("doc_id", "root", "n_shingles"))
    look = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(-1, HASHES)
    left, right = _sides(table)
    node, least = np.empty(0, np.int64), np.empty(0, np.int64)
    for start in range(0, len(left), STRIP):
        some = left[start : start + STRIP, None]
        a, b = np.nonzero((root[some] != root[right]) & (100 * np.minimum(n[some], n[right]) >= 75 * np.maximum(n[some], n[right])))
        a, b = some[a, 0], right[b]
        alike = (look[a] == look[b]).sum(axis=1) >= HASHES // 2
        if alike.any():
            node, least = least_reachable(np.concatenate([node, doc[a[alike]]]), np.concatenate([least, doc[b[alike]]]))
    return pa.table({"a": node, "b": least})


def _may_link(row: np.ndarray, at: np.ndarray, n: np.ndarray, root: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which rows may be linked to a row of ``right`` in another component.

    ``row`` and ``at`` list the shingles of every row, as numbers.  With each
    row's shingles in one common order, rarest first, a linked pair shares one
    among the first seventh of the smaller set and the first quarter of the
    larger one.
    """
    order = np.lexsort((at, np.bincount(at)[at], row))
    row, at = row[order], at[order]
    place = np.arange(len(row)) - (np.cumsum(n) - n)[row]
    first = {"smaller": place <= n[row] - -(-6 * n[row] // 7), "larger": place <= n[row] - -(-3 * n[row] // 4)}
    theirs, hit = np.isin(row, right), np.zeros(len(n), bool)
    for own, other in (("smaller", "larger"), ("larger", "smaller")):
        low, high = np.full(at.max() + 1, np.iinfo(np.int64).max), np.full(at.max() + 1, np.iinfo(np.int64).min)
        there = theirs & first[other]
        np.minimum.at(low, at[there], root[row[there]])
        np.maximum.at(high, at[there], root[row[there]])
        here = first[own] & (low[at] <= high[at]) & ((low[at] != root[row]) | (high[at] != root[row]))
        hit[row[here]] = True
    return hit


def _tile_links(table: pa.Table) -> pa.Table:
    """Links of one tile between different components, from whole shingle sets, thinned to one for each row."""
    doc, root = (table.column(c).to_numpy() for c in ("doc_id", "root"))
    found = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("hashes").combine_chunks()]
    n = np.array([len(x) for x in found])
    left, right = _sides(table)
    node, least = np.empty(0, np.int64), np.empty(0, np.int64)
    row = np.repeat(np.arange(len(n)), n)
    held, at = np.unique(np.concatenate(found), return_inverse=True)
    open_rows = _may_link(row, at, n, root, right)
    if left is right:
        # Links of the largest component are found from their other ends.
        roots, counts = np.unique(root, return_counts=True)
        open_rows &= root != roots[np.argmax(counts)]
    theirs = np.isin(row, right)
    owners = row[theirs][np.argsort(at[theirs], kind="stable")]
    ends = np.cumsum(np.bincount(at[theirs], minlength=len(held)))
    starts = np.concatenate([[0], np.cumsum(n)])
    for k in left[open_rows[left]]:
        place = at[starts[k] : starts[k + 1]]
        first = np.where(place > 0, ends[place - 1], 0)
        size = ends[place] - first
        shared = np.bincount(owners[np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())], minlength=len(doc))
        near = np.flatnonzero((100 * shared >= 75 * (n[k] + n - shared)) & (root != root[k]))
        if len(near):
            node, least = least_reachable(np.concatenate([node, np.full(len(near), doc[k])]), np.concatenate([least, doc[near]]))
    return pa.table({"a": node, "b": least})


def crowded_links(texts: DataFrame, sets: DataFrame, roots: DataFrame, work: Workspace) -> DataFrame:
    """Links (``a``, ``b``) that join what ``roots`` leaves apart, among all sets that share a prefix."""
    keys = F.array(*[F.hash(F.substring("signature", 4 * STEP * k + 1, 4 * LEAST_SHARED)) for k in range(ORDERS)])
    component = F.coalesce("root", "doc_id").alias("root")
    by_doc = roots.withColumnRenamed("node", "doc_id")
    places = sets.select("doc_id", F.posexplode(keys).alias("order", "hash")).join(by_doc, "doc_id", "left").select(
        F.expr("shiftleft(cast(order as long), 32) + hash").alias("key"), "doc_id", component, F.lit(0).alias("size")
    )
    mixed = places.groupBy("key").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least != most").select("key")
    members = work.keep(places.join(mixed, "key", "left_semi"))
    looks = sets.select("doc_id", "n_shingles", sketch().alias("sketch"))
    alike = tiles(members).join(looks.hint("merge"), "doc_id").groupBy(*TILE).applyInArrow(_alike, "a long, b long")
    regions = connected_components(alike, "a", "b")
    work.drop(members)

    inside = regions.unionByName(regions.select(F.col("root").alias("node"), "root").distinct()).select(F.col("node").alias("doc_id"), F.col("root").alias("key"))
    shingled = work.keep(whole_sets(texts, sets, inside.select("doc_id")).select("doc_id", "hashes"))
    members = inside.join(sets.select("doc_id", F.col("n_shingles").alias("size")), "doc_id").join(by_doc, "doc_id", "left").select("key", "doc_id", component, "size")
    found = work.keep(tiles(members).join(shingled.hint("merge"), "doc_id").groupBy(*TILE).applyInArrow(_tile_links, "a long, b long"))
    work.drop(shingled)
    return found


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the least id reachable by links between texts with a
    shingle similarity of 0.75 or more, and ``kept`` marks the document that
    has it.  Texts without words have no shingles and stand alone.  Rows with
    a null id take part in no link and are kept; rows that repeat an id get
    equal results.  Other columns are left out.

    Equal sets are first merged, so copies cost nothing.  Each set is then
    compared with the neighbour that looks most like it, which joins most
    groups of edited copies.  A last search covers all that this leaves apart.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    work = Workspace(docs.sparkSession)
    signed = work.keep(texts.mapInArrow(_signed, "doc_id long, n_shingles long, set_key long, signature binary"))
    sets = signed.where("n_shingles > 0").groupBy("set_key", "n_shingles", "signature").agg(F.min("doc_id").alias("doc_id")).dropna(subset=["doc_id"])
    sets = work.keep(sets)
    best = work.keep(candidate_pairs(sets).groupBy("b").agg(F.max_by("a", F.struct("alike", "a")).alias("a")))
    full = work.keep(whole_sets(texts, sets, best.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()))
    roots = connected_components(confirmed(best, full), "a", "b")
    work.drop(best, full)
    apart = crowded_links(texts, sets, roots, work)
    roots = connected_components(apart.unionByName(roots.select(F.col("root").alias("a"), F.col("node").alias("b"))), "a", "b")

    merged = sets.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("set_key", "n_shingles", F.coalesce("root", "doc_id").alias("component"))
    return (
        signed.select("doc_id", "n_shingles", "set_key")
        .join(merged, ["set_key", "n_shingles"], "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
