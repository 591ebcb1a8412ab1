"""Writers: table snapshots, appends, run folders with a commit marker, clustered layout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loam.sources.feeds import read_optional

COMMIT_MARKER = "_committed"


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a new Parquet table; an existing path is an error, never replaced."""
    df.write.mode(mode).parquet(path, compression="zstd")


def snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new ``path`` and return the written rows."""
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def mark_committed(spark: SparkSession, folder: str, note: str = "") -> None:
    """Make a run folder visible to readers, or point them at something new in it.

    A marker is added beside the earlier ones, which stay valid until it is complete.
    """
    marker = _markers(spark, folder)
    turn = 1 + (0 if marker is None else marker.agg(F.max("turn")).first()[0] or 0)
    spark.range(1, numPartitions=1).select(F.lit(note).alias("note"), F.lit(turn).alias("turn")) \
        .write.mode("append").parquet(f"{folder}/{COMMIT_MARKER}")


def committed_note(spark: SparkSession, folder: str) -> str | None:
    """The note in the folder's last marker, None where there is no marker."""
    marker = _markers(spark, folder)
    return None if marker is None else marker.agg(
        F.max_by("note", F.coalesce("turn", F.lit(0)))).first()[0]


def _markers(spark: SparkSession, folder: str) -> DataFrame | None:
    return read_optional(spark, f"{folder}/{COMMIT_MARKER}", "note string, turn int")


def write_clustered(df: DataFrame, path: str, partition_by: Sequence[str],
                    cluster_by: Sequence[str], tie_break: Sequence[str] = (),
                    mode: str = "errorifexists") -> None:
    """Partition folders by ``partition_by``; rows sorted by ``cluster_by`` inside each file.

    Rows are range-partitioned on (partition columns, cluster columns,
    tie-break columns) so each task writes a few partition folders with
    sorted, non-overlapping files: readers prune folders by partition value
    and skip row groups by the Parquet min/max statistics of the cluster
    columns. The tie-break (a unique column) lets the rows of one hot cluster
    value spread over several tasks instead of one.
    """
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [*partition_by, *cluster_by, *tie_break]
    (df.repartitionByRange(n, *[F.col(c) for c in order])
     .sortWithinPartitions(*order)
     .write.mode(mode).partitionBy(*partition_by).parquet(path, compression="zstd"))
