"""Product history maintained from the change feed read as a stream.

Each micro-batch appends its messages to a change log and then writes the whole
history of the products they touch, both under ``batch_id=<n>``; the log is
split into product buckets, so a batch reads the log of its own buckets only.
A product's history is the one its latest batch wrote: nothing is ever replaced
but the output of the batch itself, so a batch cut short anywhere loses nothing
and its replay after a restart writes the same rows again. Histories are built
from the catalogue and the logged changes, so a late change lands by its own
timestamp and a message delivered again changes nothing.

Superseded histories stay on disk. To drop them, write :func:`read_history`'s
result to a new table between two runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from loam.functions.scalar import HISTORY_START
from loam.operators import history as H
from loam.tables import FEEDS

CATALOGUE = -1  # batch_id of the first versions, written before any change arrives


def _keyed(history: DataFrame) -> DataFrame:
    """History keys from the natural key (product_id, start_date), so products
    built in different batches never share one."""
    return history.withColumn("product_history_id", F.xxhash64("product_id", "start_date"))


def _first_versions(products: DataFrame, as_of: str) -> DataFrame:
    """The catalogue's versions under provisional keys, which :func:`_keyed` replaces."""
    return H.enable_history(products.withColumn("product_history_id", F.col("product_id")), as_of)


def initial_history(products: DataFrame, path: str, as_of: str = HISTORY_START) -> None:
    """Write the catalogue's first versions, before the stream starts."""
    (_keyed(_first_versions(products, as_of))
     .write.mode("errorifexists").parquet(f"{path}/batch_id={CATALOGUE}"))


def start_product_history(changes: DataFrame, products: DataFrame, history_path: str,
                          log_path: str, checkpoint: str, buckets: int,
                          as_of: str = HISTORY_START,
                          available_now: bool = True) -> StreamingQuery:
    """Keep the history at ``history_path`` current from a change stream.

    ``initial_history`` must have written the catalogue's first versions.
    ``buckets`` splits the change log; choose it so that a micro-batch touches
    few of them.
    """
    spark = changes.sparkSession
    log_schema = (FEEDS["shop_product_changes"].schema
                  .add("bucket", T.IntegerType()).add("batch_id", T.LongType()))

    def apply(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("bucket", F.pmod(F.xxhash64("product_id"), F.lit(buckets)).cast("int"))
         .repartition("bucket").write.mode("overwrite").partitionBy("bucket")
         .parquet(f"{log_path}/batch_id={batch_id}"))
        log = spark.read.schema(log_schema).parquet(log_path)
        arrived = log.filter(F.col("batch_id") == batch_id)
        touched = [r["bucket"] for r in arrived.select("bucket").distinct().collect()]
        if not touched:
            return  # at most ``buckets`` values above
        ids = arrived.select("product_id").distinct()
        known = log.filter(F.col("bucket").isin(touched) & (F.col("batch_id") <= batch_id))
        built = H.apply_changes(
            _first_versions(products.join(ids, "product_id", "left_semi"), as_of),
            known.join(ids, "product_id", "left_semi").drop("bucket", "batch_id"))
        _keyed(built).write.mode("overwrite").parquet(f"{history_path}/batch_id={batch_id}")

    writer = (changes.writeStream.foreachBatch(apply)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Every product's versions as its latest batch wrote them."""
    stored = spark.read.parquet(path)
    latest = stored.groupBy("product_id").agg(F.max("batch_id").alias("batch_id"))
    return stored.join(latest, ["product_id", "batch_id"], "left_semi").drop("batch_id")
