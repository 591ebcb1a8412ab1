"""Constraint checks and referential actions as jobs over whole tables.

Parquet enforces no keys, so what a database checks on each write becomes a
set-based job here. Checks return the offending rows; actions return the
child table after the action. All work in one pass per table, with at most
one shuffle per check (per value for uniqueness, per key for references).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loam.operators.relational import spread_join


def _names_where(conds: dict[str, Column]) -> Column:
    """Array of the names whose condition is true."""
    return F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in conds.items()]),
                    lambda x: x.isNotNull())


def not_null_violations(df: DataFrame, table: str, key: str,
                        columns: Sequence[str]) -> DataFrame:
    """table_name, row_id, column_name for each required column holding NULL."""
    missing = _names_where({c: F.col(c).isNull() for c in columns})
    return df.select(F.lit(table).alias("table_name"), F.col(key).alias("row_id"),
                     F.explode(missing).alias("column_name"))


def unique_violations(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """table_name, column_name, value, occurrences for each value used more than once.

    Values compare exactly. Counting is a partial aggregate, so one value
    repeated on a third of the rows combines map-side.
    """
    cells = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns])).alias("_c")).select("_c.*").filter(F.col("value").isNotNull())
    return (cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1)
            .select(F.lit(table).alias("table_name"), "column_name", "value", "occurrences"))


def length_violations(df: DataFrame, table: str, key: str,
                      limits: Sequence[tuple[str, int]]) -> DataFrame:
    """table_name, row_id, column_name, length for strings over their limit (in characters)."""
    over = F.filter(F.array(*[
        F.when(F.length(c) > n, F.struct(F.lit(c).alias("column_name"),
                                         F.length(c).alias("length")))
        for c, n in limits]), lambda x: x.isNotNull())
    return (df.select(F.lit(table).alias("table_name"), F.col(key).alias("row_id"),
                      F.explode(over).alias("_v"))
            .select("table_name", "row_id", "_v.column_name",
                    F.col("_v.length").cast("int").alias("length")))


def foreign_key_violations(child: DataFrame, table: str, key: str, column: str,
                           parent: DataFrame, parent_key: str) -> DataFrame:
    """table_name, row_id, column_name, missing_id for non-NULL references to no parent."""
    parents = parent.select(F.col(parent_key).alias(column))
    references = child.select(key, column) if key != column else child.select(key)
    return (spread_join(references.filter(F.col(column).isNotNull()), parents, column, key,
                        "left_anti")
            .select(F.lit(table).alias("table_name"), F.col(key).alias("row_id"),
                    F.lit(column).alias("column_name"), F.col(column).alias("missing_id")))


def restrict_violations(deleted: DataFrame, parent_table: str, parent_key: str,
                        child: DataFrame, child_table: str, column: str) -> DataFrame:
    """parent_table, parent_id, child_table, children for deleted parents still referenced.

    Children are counted per reference first (partial aggregation absorbs a
    hot parent), then matched to the deleted parents.
    """
    counts = (child.filter(F.col(column).isNotNull()).groupBy(column)
              .agg(F.count(F.lit(1)).alias("children")))
    gone = deleted.select(F.col(parent_key).alias(column)).distinct()
    return (counts.join(gone, column)
            .select(F.lit(parent_table).alias("parent_table"), F.col(column).alias("parent_id"),
                    F.lit(child_table).alias("child_table"), "children"))


def set_null(child: DataFrame, deleted_keys: DataFrame, column: str,
             parent_key: str) -> DataFrame:
    """References to deleted parents become NULL; everything else is unchanged."""
    gone = deleted_keys.select(F.col(parent_key).alias("_gone")).distinct() \
        .withColumn("_hit", F.lit(True))
    joined = child.join(gone, child[column] == gone["_gone"], "left")
    return joined.select(*[F.when(F.col("_hit"), F.lit(None).cast(child.schema[c].dataType))
                           .otherwise(child[c]).alias(c) if c == column else child[c]
                           for c in child.columns])


def rewrite_keys(child: DataFrame, key_map: DataFrame, column: str) -> DataFrame:
    """Rewrite ``column`` through key_map(old_key, new_key); unmapped values stay."""
    joined = child.join(key_map, child[column] == key_map["old_key"], "left")
    return joined.select(*[F.coalesce(key_map["new_key"], child[c]).alias(c) if c == column
                           else child[c] for c in child.columns])
