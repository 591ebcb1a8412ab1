"""Find the keys of undocumented tables and the columns that refer to them, by value alone.

Every number of every table is turned into a row (value, column, rows that hold
it), counted before it is shuffled. A value then meets the columns it occurs in,
at most as many as the tables have, so columns are compared without joining any
two tables, and a value on a third of all rows is one row by then.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from loam.session import cut_lineage


def _distinct_rows(df: DataFrame, numbers: list[str]) -> DataFrame:
    """The 64-bit columns of ``df`` with rows equal in every column counted once."""
    others = [c for c in df.columns if c not in numbers]
    # Short, as every row carries it; it only tells apart rows whose numbers are all equal.
    rest = F.xxhash64(F.to_json(F.struct(*others))) if others else F.lit(0)
    return df.select(*numbers, rest.alias("_others")).distinct().select(*numbers)


def _values(df: DataFrame, table: str) -> DataFrame | None:
    """table_name, column_name, value and the rows with it; NULL is a value here."""
    numbers = [f.name for f in df.schema if isinstance(f.dataType, LongType)]
    if not numbers:
        return None
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                                for c in numbers]))
    return (_distinct_rows(df, numbers).select(cells.alias("_c"))
            .groupBy("_c.column_name", "_c.value").agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit(table).alias("table_name"), "column_name", "value", "n"))


def discover_references(tables: dict[str, DataFrame], least_found: float = 0.95) -> DataFrame:
    """Which columns may refer to which keys, the likeliest first, and how many values dangle.

    A key is a 64-bit column without NULLs or repeated values. Any other 64-bit
    column may refer to a key of another table if at least ``least_found`` of
    its non-NULL values, counted by row, occur there. Small numbers occur in
    every key that counts from 1; the true parent is usually the one whose keys
    the column uses most, so candidates are ranked by ``used_share``, the part
    of the key's values that the column holds. Rows equal in every column count
    once. Empty tables and columns of NULLs refer to nothing.
    """
    found = [v for v in (_values(df, name) for name, df in tables.items()) if v is not None]
    if not found:
        raise ValueError("no table has a 64-bit column")
    values = cut_lineage(reduce(DataFrame.unionByName, found))
    some = F.col("value").isNotNull()
    columns = values.groupBy("table_name", "column_name").agg(
        F.coalesce(F.sum(F.when(some, F.col("n"))), F.lit(0)).alias("value_count"),
        F.count("value").alias("distinct_values"),
        (F.bool_and(some) & (F.max("n") == 1)).alias("is_key"))
    # One row per column of the tables.
    marked = values.filter(some).join(
        F.broadcast(columns.select("table_name", "column_name", "is_key")),
        ["table_name", "column_name"])
    place = F.struct("table_name", "column_name", "n")
    met = marked.groupBy("value").agg(
        F.collect_list(F.when(F.col("is_key"), place)).alias("keys"),
        F.collect_list(F.when(~F.col("is_key"), place)).alias("users"))
    shared = (met.select(F.explode("users").alias("u"), "keys")
              .select("u", F.explode("keys").alias("k"))
              .filter("u.table_name <> k.table_name")
              .groupBy(F.col("u.table_name").alias("table_name"),
                       F.col("u.column_name").alias("column_name"),
                       F.col("k.table_name").alias("key_table"),
                       F.col("k.column_name").alias("key_column"))
              .agg(F.sum("u.n").alias("found"), F.count(F.lit(1)).alias("used")))
    keys = columns.select(F.col("table_name").alias("key_table"),
                          F.col("column_name").alias("key_column"),
                          F.col("distinct_values").alias("key_values"))
    likeliest = Window.partitionBy("table_name", "column_name").orderBy(F.desc("used_share"))
    return (shared.join(columns, ["table_name", "column_name"])
            .join(keys, ["key_table", "key_column"])
            .filter(F.col("found") >= F.lit(least_found) * F.col("value_count"))
            .select("table_name", "column_name", "key_table", "key_column", "value_count",
                    (F.col("value_count") - F.col("found")).alias("dangling"),
                    (F.col("used") / F.col("key_values")).alias("used_share"))
            .withColumn("likelihood_rank", F.dense_rank().over(likeliest)))
