"""Ranking, capping and replacement helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    k: int | None,
    rank_col: str = "rank",
) -> DataFrame:
    """Number the rows of each ``by`` group in ``order`` and keep the first ``k``.

    ``order`` must be a total order within a group so that the result is
    deterministic.  A direct filter on ``row_number`` lets Spark plan a
    per-partition group limit before the window's shuffle.
    """
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    out = df.withColumn(rank_col, F.row_number().over(w))
    if k is not None:
        out = out.where(F.col(rank_col) <= k)
    return out


def competition_rank(df: DataFrame, by: Sequence[str], order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Standard competition rank (1, 2, 2, 4) within each group."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, F.rank().over(w))


def seeded_order(seed: Column | str, key: Column | str) -> Column:
    """A reproducible pseudo-random order: the hex MD5 of seed followed by key."""
    seed = F.lit(seed) if isinstance(seed, str) else seed
    key = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(seed, key))


def global_top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of the whole frame, numbered 1..k.

    ``orderBy().limit()`` plans a distributed top-k (each partition keeps its
    own k, then one merge); the numbering window then runs over k rows only.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def with_scalar(df: DataFrame, scalar: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``.

    Each column becomes a scalar subquery, so the plan holds neither a join
    nor a nested loop, nothing passes through the Spark driver, and a shuffle
    shared by the aggregate and ``df`` can be reused rather than recomputed.
    """
    cols = [scalar.select(f.name).scalar().alias(f.name) for f in scalar.schema.fields]
    return df.select("*", *cols)


def group_row_number(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    name: str,
    chunk: Column,
    chunk_ascending: bool = True,
) -> DataFrame:
    """Number the rows of each ``by`` group 1..n in ``order``, splitting big groups.

    A plain ``Window.partitionBy(by)`` sorts a whole group in one task, and one
    account may hold a third of all rows.  Instead each group is cut into
    chunks by ``chunk``, a coarsening of the leading order key (for example
    the month of a timestamp ordered on): rows are numbered within their
    (group, chunk) and shifted by the sizes of the group's earlier chunks.
    The shift table has one row per (group, chunk).  With no ``by`` this
    numbers the whole frame without a single-task window over all rows.
    """
    d = df.withColumn("__chunk", chunk)
    chunk_order = F.col("__chunk").asc_nulls_first() if chunk_ascending else F.col("__chunk").desc_nulls_last()
    sizes = d.groupBy(*by, "__chunk").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*by).orderBy(chunk_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("__off", F.coalesce(F.sum("__n").over(before), F.lit(0))).drop("__n")
    local = d.withColumn("__local", F.row_number().over(Window.partitionBy(*by, "__chunk").orderBy(*order)))
    return (
        local.join(offsets, [*by, "__chunk"] if by else ["__chunk"], "inner" if by else "inner")
        .withColumn(name, F.col("__off") + F.col("__local"))
        .drop("__chunk", "__local", "__off")
    )
