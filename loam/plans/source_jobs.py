"""Source and sink jobs: attaching feeds by name, conforming, and batch appends."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loam.session import run_dir
from loam.sources.catalog import attach, conform
from loam.sources.feeds import read_optional, read_table
from loam.tables import FEEDS, WAREHOUSE

log = logging.getLogger(__name__)


def attach_source_schema(spark: SparkSession, root: str) -> DataFrame:
    """Register the nine feeds by name; table_name, column count and row count of each."""
    tables = attach(spark, root)
    parts = [spark.table(name).groupBy().agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"),
                     F.lit(len(df.columns)).cast("int").alias("columns"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def conform_to_warehouse_schema(spark: SparkSession, root: str,
                                out: str | None = None) -> DataFrame:
    """Products in the product dimension's shape; NULL required cells are reported.

    The conformed rows keep the source product_id in place of a history key.
    Violations are written beside the result and logged.
    """
    spec = WAREHOUSE["dim_product"]
    shape = replace(spec, key="product_id",
                    columns=tuple(c for c in spec.columns if c[0] != "product_history_id"))
    conformed, violations = conform(read_table(spark, root, "shop_products"), shape)
    folder = out or run_dir(spark, "conform_products")
    violations.write.mode("errorifexists").parquet(f"{folder}/violations")
    missing = spark.read.parquet(f"{folder}/violations").count()
    if missing:
        log.warning("%d required product cells are NULL; see %s/violations", missing, folder)
    return conformed


def appended_batches(spark: SparkSession, table: str) -> set[str]:
    """Ids of the batches recorded in ``table`` (one small row per batch)."""
    done = read_optional(spark, f"{table}/_batches")
    return set() if done is None else {r["id"] for r in done.select("id").collect()}


def append_batches(df: DataFrame, table: str, batch_col: str) -> list[str]:
    """Append the batches in ``df`` (named by ``batch_col``) that ``table`` lacks, in id order.

    Each batch is an append of its own: its rows go to their own
    ``batch=<id>`` partition and only then is the batch recorded in
    ``_batches``. A recorded batch is skipped; one whose write was cut short
    is written again in full. Returns the ids appended. Every append reads
    ``df`` once, so keep it partitioned by ``batch_col``.
    """
    spark = df.sparkSession
    done = appended_batches(spark, table)
    ids = sorted({r[0] for r in df.select(batch_col).distinct().collect()} - done)  # one per batch
    for batch in ids:
        (df.filter(F.col(batch_col) == batch).drop(batch_col)
         .write.mode("overwrite").parquet(f"{table}/data/batch={batch}"))
        spark.range(1, numPartitions=1).select(F.lit(batch).alias("id")) \
            .write.mode("append").parquet(f"{table}/_batches")
    return ids


def read_appended(spark: SparkSession, table: str) -> DataFrame:
    """Rows of every recorded batch."""
    batches = spark.read.parquet(f"{table}/_batches").select(F.col("id").alias("batch"))
    return (spark.read.parquet(f"{table}/data")
            .withColumn("batch", F.col("batch").cast("string"))
            .join(F.broadcast(batches), "batch", "left_semi").drop("batch"))


def append_order_batches(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Orders appended month by month of extraction, in month order; the table after all months.

    The feed is split into months in one pass; ranges of order_id spread a
    large month over several tasks and files.
    """
    folder = out or run_dir(spark, "order_batches")
    month = F.coalesce(F.date_format("extracted_at", "yyyy-MM"), F.lit("undated"))
    (read_table(spark, root, "shop_orders").withColumn("month", F.concat(F.lit("m"), month))
     .repartitionByRange("month", "order_id")
     .write.mode("errorifexists").partitionBy("month").parquet(f"{folder}/extracted"))
    table = f"{folder}/shop_orders"
    append_batches(spark.read.parquet(f"{folder}/extracted"), table, "month")
    return read_appended(spark, table).select(*FEEDS["shop_orders"].names)
