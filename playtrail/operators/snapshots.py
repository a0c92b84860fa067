"""Comparing two snapshots of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fingerprint(columns: dict[str, Column]) -> Column:
    """One 64-bit mark for each column, in the order of their names.

    Null has a mark of its own, apart from that of an empty text or list.
    """
    return F.array(*[F.xxhash64(c.isNull(), F.to_json(F.struct(c.alias("v")))) for _, c in sorted(columns.items())])


def snapshot_diff(old: DataFrame, new: DataFrame, key: str, unordered: Sequence[str] = ()) -> DataFrame:
    """Rows that differ between two snapshots: the key, ``change`` and ``changed_columns``.

    ``change`` is ``added``, ``removed`` or ``changed``; for the last,
    ``changed_columns`` names the columns in alphabetical order.  Lists in
    ``unordered`` columns are equal if they hold the same entries equally
    often.  Only marks of the columns are compared, so a wide row moves as a
    few numbers; keys are expected once in each snapshot.
    """
    names = sorted(c for c in new.columns if c != key)

    def marked(rows: DataFrame, name: str) -> DataFrame:
        columns = {c: F.array_sort(c) if c in unordered else F.col(c) for c in names}
        return rows.select(key, fingerprint(columns).alias(name))

    both = marked(old, "before").join(marked(new, "after"), key, "full")
    known = F.array(*[F.lit(c) for c in names])
    differs = F.filter(F.transform(F.arrays_zip(known.alias("name"), "before", "after"), lambda c: F.when(c["before"] != c["after"], c["name"])), lambda c: c.isNotNull())
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
    changed = F.when(change == "changed", differs).otherwise(F.array().cast("array<string>"))
    return both.where("before is null or after is null or before != after").select(key, change.alias("change"), changed.alias("changed_columns"))
