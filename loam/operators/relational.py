"""Relational building blocks: anti-join loads, key lookups, join-based updates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loam.functions.scalar import is_true

# A join deals out the rows of this many most frequent values, into so many parts each.
FREQUENT_VALUES = 50
PARTS = 64


def delete_where(df: DataFrame, bad: Column) -> DataFrame:
    """Remove rows whose predicate is true; a NULL predicate keeps the row."""
    return df.filter(~is_true(bad))


def update_where(df: DataFrame, cond: Column, assignments: dict[str, Column]) -> DataFrame:
    """Assign columns on rows matching ``cond``; every expression sees the old row."""
    matched = is_true(cond)
    return df.withColumns({c: F.when(matched, e).otherwise(F.col(c))
                           for c, e in assignments.items()})


def new_rows(source: DataFrame, target: DataFrame | None, keys: Sequence[str]) -> DataFrame:
    """Source rows whose key is absent from the target (NOT EXISTS, as an anti-join).

    Only the target's key columns are read. The source is not deduplicated.
    """
    if target is None:
        return source
    return source.join(target.select(*keys).distinct(), list(keys), "left_anti")


def update_from(target: DataFrame, source: DataFrame, keys: Sequence[str],
                assignments: dict[str, Column]) -> DataFrame:
    """UPDATE ... FROM: matched rows take new values, unmatched rows keep theirs.

    ``source`` must be unique on ``keys``; ``assignments`` may refer to source
    columns by name.
    """
    marked = source.withColumn("_matched", F.lit(True))
    joined = target.join(marked, list(keys), "left")
    out = joined.withColumns({c: F.when(F.col("_matched"), e).otherwise(target[c])
                              for c, e in assignments.items()})
    return out.select(*[F.col(c) for c in target.columns])


def spread(rows: DataFrame, lookup: DataFrame, key: str, by: str,
           seen_in: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Both sides of a join by ``key``, ready to be joined by (``key``, ``_part``) instead.

    A value that many rows share, such as a best seller, would otherwise meet
    its lookup row in one task. Its rows are dealt out by their values of
    ``by``, and its lookup rows are repeated for each part; other values stay whole.
    NULLs, which match nothing, are dealt out too. Each row keeps the matches
    it had. Frequent values are looked up in ``seen_in``, a table cheaper to
    read than ``rows`` that holds the same references.
    """
    top = F.expr(f"transform(approx_top_k(`{key}`, {FREQUENT_VALUES}, 10000), x -> x.item)")
    frequent = (rows if seen_in is None else seen_in).select(top).scalar()
    shared = F.col(key).isNull() | F.coalesce(F.array_contains(frequent, F.col(key)), F.lit(False))
    part = F.pmod(F.xxhash64(by), F.lit(PARTS)).cast("int")
    parts = F.when(shared, F.sequence(F.lit(0), F.lit(PARTS - 1))).otherwise(F.array(F.lit(0)))
    return (rows.withColumn("_part", F.when(shared, part).otherwise(0)),
            lookup.filter(F.col(key).isNotNull()).select("*", F.explode(parts).alias("_part")))


def spread_join(rows: DataFrame, lookup: DataFrame, key: str, by: str, how: str = "inner",
                seen_in: DataFrame | None = None) -> DataFrame:
    """``rows.join(lookup, key, how)`` for values of ``key`` that very many rows share.

    ``how`` is inner, left, left_semi or left_anti. See :func:`spread`.
    """
    left, right = spread(rows, lookup, key, by, seen_in)
    return left.join(right, [key, "_part"], how).drop("_part")


def signed_differences(before: DataFrame, after: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows that came or went between two states, with ``copies``: how many more there are now.

    Rows are compared by ``columns`` alone, NULL equal to NULL, and counted
    before they are shuffled. Rows as frequent as before are left out.
    """
    signed = (before.select(*columns, F.lit(-1).alias("copies"))
              .unionByName(after.select(*columns, F.lit(1).alias("copies"))))
    return signed.groupBy(*columns).agg(F.sum("copies").alias("copies")).filter("copies <> 0")


def lookup_scalar(dim: DataFrame, cond: Column, column: str) -> Column:
    """Scalar subquery: the value of ``column`` in the one row matching ``cond``.

    No matching row gives NULL; several matching rows raise an error when the
    query runs, as a SQL scalar subquery does.
    """
    return dim.filter(cond).select(column).scalar()
