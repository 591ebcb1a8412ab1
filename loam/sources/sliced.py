"""A stored table that is quick to search by any of several columns.

Each column's values are cut into a few slices of about equal rows, and the
table is stored in one folder per combination of slices. A search by one
column opens only the folders of one of its slices, whichever column it is:
with three columns of eight slices, about an eighth of the table. Sorting by
one column would serve that column alone.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loam.sources.sinks import write_clustered

SLICES = 8
SAMPLE_ROWS = 200_000


def random_rows(df: DataFrame, about: int = SAMPLE_ROWS) -> DataFrame:
    """About so many random rows of ``df``, or all if there are fewer."""
    share = min(1.0, about / max(1, df.count()))
    return df if share == 1 else df.sample(share, seed=7)


def slice_ends(sample: DataFrame, columns: list[str], slices: int = SLICES) -> dict[str, list]:
    """For each column the last value of every slice but the last, in ascending order.

    The sample, which is collected, only decides how even the slices are. A value
    is never split, so a very frequent one makes its slice larger.
    """
    rows = sample.select(*columns).collect()
    ends = {}
    for c in columns:
        counts = Counter(r[c] for r in rows if r[c] is not None)
        left, free, size, found = sum(counts.values()), slices, 0, []
        for value in sorted(counts):
            size += counts[value]
            if free > 1 and size * free >= left:  # what is left is shared evenly
                found.append(value)
                left, free, size = left - size, free - 1, 0
        ends[c] = found
    return ends


def _slice(value: Column, ends: list) -> Column:
    """The number of the slice a value falls into; NULL falls into the first."""
    return reduce(Column.__add__, [F.coalesce(value > F.lit(e), F.lit(False)).cast("int")
                                   for e in ends], F.lit(0))


def write_sliced(df: DataFrame, path: str, columns: list[str], key: str,
                 slices: int = SLICES, sample: DataFrame | None = None) -> None:
    """Store ``df`` at a new ``path``, to be searched by any of ``columns``.

    ``key`` is a unique column; it spreads a large combination over several
    tasks and files. At most ``slices`` to the power of the number of columns
    folders arise. Where rows of ``df`` are costly to compute, pass a ``sample`` of
    them (see :func:`random_rows`); otherwise one is drawn here.
    """
    ends = slice_ends(random_rows(df) if sample is None else sample, columns, slices)
    parts = [f"{c}_slice" for c in columns]
    write_clustered(df.withColumns({p: _slice(F.col(c), ends[c]) for p, c in zip(parts, columns)}),
                    path, partition_by=parts, cluster_by=columns[:1], tie_break=[key])
    # Readers of the table skip names that start with an underscore.
    (df.sparkSession.createDataFrame(
        [(c, [str(e) for e in ends[c]]) for c in columns], "name string, ends array<string>")
     .coalesce(1).write.parquet(f"{path}/_slices"))


def sliced_schema(schema: T.StructType, columns: Iterable[str]) -> T.StructType:
    """The schema of a table stored by :func:`write_sliced`; an empty one has no folders to tell it."""
    return T.StructType([*schema, *[T.StructField(f"{c}_slice", T.IntegerType()) for c in columns]])


def search(spark: SparkSession, path: str, column: str, value) -> DataFrame:
    """The rows of a sliced table whose ``column`` equals ``value``, from one slice's folders."""
    rows = spark.read.parquet(path)
    row = spark.read.parquet(f"{path}/_slices").filter(F.col("name") == column).first()
    kind = rows.schema[column].dataType
    number = spark.range(1).select(_slice(
        F.lit(value).cast(kind), [F.lit(e).cast(kind) for e in row["ends"]])).first()[0]
    return (rows.filter((F.col(f"{column}_slice") == number) & (F.col(column) == F.lit(value)))
            .select(*[c for c in rows.columns if not c.endswith("_slice")]))


def search_cost(rows: DataFrame, column: str) -> DataFrame:
    """How much of a sliced table, as read from its path, a search by ``column`` opens.

    One row (none for an empty table): key_values, fact_count, busiest_facts (rows
    of the most frequent value), mean_share (averaged over values) and
    busiest_share (for the most frequent value).
    """
    values = rows.groupBy(column, F.col(f"{column}_slice").alias("_slice")).agg(
        F.count(F.lit(1)).alias("_n"))
    # One row per slice.
    sizes = values.groupBy("_slice").agg(F.sum("_n").alias("_rows"))
    share = F.col("_rows") / F.col("_all")
    return (values.join(F.broadcast(sizes), "_slice")
            .withColumn("_all", sizes.agg(F.sum("_rows")).scalar())
            .agg(F.count(F.lit(1)).alias("key_values"), F.sum("_n").alias("fact_count"),
                 F.max("_n").alias("busiest_facts"), F.avg(share).alias("mean_share"),
                 F.max(F.struct("_n", share.alias("s")))["s"].alias("busiest_share"))
            .filter("key_values > 0"))
