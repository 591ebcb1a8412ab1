"""Dense, repeatable positions and surrogate keys without a single-partition window.

A global ``row_number()`` pulls every row into one task. Instead rows are
range-partitioned on the ordering columns and sorted inside each partition;
a row's ordinal inside its partition comes from ``monotonically_increasing_id``
(partition index in the upper bits, the row's place in the partition in the
lower 33). The bucketed rows are materialised, because range bounds are
sampled and a recomputation could move rows between buckets; each bucket is
counted, and a row's position is the running count of earlier buckets plus
its ordinal. That is one shuffle of the data; only the per-bucket counts (one
row per bucket) are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loam.session import cut_lineage


def _order_exprs(order_by) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def with_positions(df: DataFrame, order_by, name: str = "position", after: int | Column = 0,
                   buckets: int | None = None) -> DataFrame:
    """Add ``name`` = after + k for the row that is k-th in ``order_by`` order.

    The ordering must be total (end it with a unique column) for positions to
    be repeatable. Positions are dense and do not depend on how the input is
    split. ``after`` may be a literal or a scalar Column (for example a scalar
    subquery over an existing table's maximum key).
    """
    order = _order_exprs(order_by)
    n = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = F.spark_partition_id()
    bucketed = cut_lineage(
        df.repartitionByRange(n, *order).sortWithinPartitions(*order)
        .withColumn("_bucket", part)
        .withColumn("_ordinal", F.monotonically_increasing_id()
                    - F.shiftleft(part.cast("long"), 33)))
    counts = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per bucket: a window without partitioning is fine here.
    offsets = counts.select(
        "_bucket",
        F.coalesce(F.sum("_rows").over(
            Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_offset"))
    after_col = after if isinstance(after, Column) else F.lit(after)
    return (bucketed
            .join(F.broadcast(offsets), "_bucket")
            .withColumn(name, (after_col + F.col("_offset") + F.col("_ordinal") + 1).cast("long"))
            .drop("_bucket", "_offset", "_ordinal"))


def assign_keys(df: DataFrame, name: str, order_by, after: int | Column = 0) -> DataFrame:
    """Surrogate keys numbered from ``after + 1`` in ``order_by`` order, placed first."""
    keyed = with_positions(df, order_by, name=name, after=after)
    return keyed.select(name, *[c for c in df.columns if c != name])


def assign_any_keys(df: DataFrame, name: str, after: int | Column = 0) -> DataFrame:
    """Unique surrogate keys above ``after``, with gaps and in no order, placed first.

    A key holds the number of its row's partition in the upper bits and the
    row's place in it below, so rows are numbered as they pass, without a
    shuffle, a sort or a copy. Computed anew, a row may get another key: write
    the result once and read it from there.
    """
    after_col = after if isinstance(after, Column) else F.lit(after)
    return df.select((after_col + F.monotonically_increasing_id() + 1).cast("long").alias(name),
                     *df.columns)


def max_key(df: DataFrame | None, key: str) -> Column:
    """The largest key of an existing table as a scalar subquery, 0 if empty."""
    if df is None:
        return F.lit(0).cast("long")
    return F.coalesce(df.select(F.max(key)).scalar(), F.lit(0)).cast("long")
