"""Sales facts and daily revenue maintained from order and line feeds read as streams.

Orders and lines arrive as separate file streams. A stream-stream inner join
holds whichever side arrives first in the state store until its partner
arrives, so a line that lands before its order waits for it. Every sink is
written per micro-batch under ``batch_id=<n>`` with overwrite: a batch
replayed after a restart replaces its own output instead of adding it again,
and the checkpoint records which batches are done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loam.functions.scalar import money
from loam.operators import warehouse as W
from loam.tables import FEEDS

# RocksDB lets large join state spill to local disk. Every query here has one
# stateful operator; saying so makes it drop late rows by the current watermark
# instead of the one before.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
}
# Each partition of state is opened and saved in every micro-batch, however little it holds.
DAY_STATE_PARTITIONS = 4


def read_feed_stream(spark: SparkSession, path: str, name: str,
                     files_per_batch: int | None = None) -> DataFrame:
    """A feed folder as a stream of Parquet files with the feed's declared schema."""
    reader = spark.readStream.schema(FEEDS[name].schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _start_with_state(spark: SparkSession, writer, partitions: int | None = None
                      ) -> StreamingQuery:
    """Start a query with ``STATE_SETTINGS``, leaving the session's settings as they were.

    They are recorded in the query's checkpoint, so a restart keeps them.
    ``partitions`` is the number of state partitions, the session's by default.
    """
    settings = dict(STATE_SETTINGS)
    if partitions:
        settings["spark.sql.shuffle.partitions"] = str(partitions)
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        return writer.start()
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def joined_sales_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Each line with its order's customer and date, as soon as both have arrived."""
    heads = orders.select("order_id", "customer_id", F.col("order_date").alias("date"))
    return lines.select("order_detail_id", "order_id", "product_id", "quantity") \
        .join(heads, "order_id")


def _batch_writer(path: str, transform):
    def write(batch: DataFrame, batch_id: int) -> None:
        transform(batch).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def start_fact_sales(orders: DataFrame, lines: DataFrame, dims: dict[str, DataFrame],
                     customers: DataFrame, products: DataFrame, sink: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Append sales facts (dimension keys, source-priced) as order lines meet their orders.

    ``dims`` are the loaded dimension tables; ``customers`` and ``products``
    are the source tables that map source ids to them.
    """
    cmap = W.customer_map(customers, dims["dim_customer"])
    pmap = W.product_map(products, dims["dim_product"])
    dmap = W.date_map(dims["dim_date"])

    def to_facts(batch: DataFrame) -> DataFrame:
        return (batch.join(cmap, "customer_id").join(dmap, "date").join(pmap, "product_id")
                .select("order_detail_id", "customer_key",
                        F.col("_dim_product").alias("product_id"), "date_key", "quantity",
                        money("price", "quantity").alias("total_price")))

    writer = (joined_sales_lines(orders, lines).writeStream
              .foreachBatch(_batch_writer(sink, to_facts))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _start_with_state(orders.sparkSession, writer)


def read_fact_sales(spark: SparkSession, sink: str) -> DataFrame:
    """Facts appended by the stream so far, one row per order line."""
    return spark.read.parquet(sink).drop("batch_id")


def start_daily_revenue(orders: DataFrame, lines: DataFrame, products: DataFrame,
                        sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Per micro-batch, the revenue and line count each order date gained.

    Late orders and lines only add to their day; the current figure of a
    day is the sum of its rows over all batches (see :func:`daily_revenue`).
    """
    priced = products.filter(F.col("price") > 0).select("product_id", "price")

    def to_deltas(batch: DataFrame) -> DataFrame:
        return (batch.filter(F.col("quantity") > 0).join(priced, "product_id")
                .groupBy("date").agg(F.sum(F.col("price") * F.col("quantity")).alias("revenue"),
                                     F.count(F.lit(1)).alias("lines")))

    writer = (joined_sales_lines(orders, lines).writeStream
              .foreachBatch(_batch_writer(sink, to_deltas))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _start_with_state(orders.sparkSession, writer)


def daily_revenue(spark: SparkSession, sink: str) -> DataFrame:
    """date, revenue, lines: the days updated so far, with their current totals."""
    return (spark.read.parquet(sink).groupBy("date")
            .agg(F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
                 F.sum("lines").cast("long").alias("lines")))


def order_amounts(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per order: revenue and count of its sale lines (batch side of a stream join)."""
    priced = products.filter(F.col("price") > 0).select("product_id", "price")
    return (lines.filter(F.col("quantity") > 0).join(priced, "product_id")
            .groupBy("order_id").agg(F.sum(F.col("price") * F.col("quantity")).alias("revenue"),
                                     F.count(F.lit(1)).alias("lines")))


def start_daily_revenue_watermarked(orders: DataFrame, amounts: DataFrame, sink: str,
                                    checkpoint: str, delay: str = "7 days",
                                    available_now: bool = True) -> StreamingQuery:
    """Daily revenue over the order stream without orders that arrive too late.

    The event time is the order date; an order dated ``delay`` or more before
    the latest order date of earlier micro-batches is dropped, and the state
    of such days with it. Each micro-batch writes the new totals of the days it
    changed, so the last days are there too (see :func:`latest_daily_revenue`).
    The order heads of a micro-batch are broadcast to ``amounts``, which is then
    read but not shuffled each time; limit the files of a trigger accordingly.
    """
    timed = orders.select("order_id", F.col("order_date").alias("date"),
                          F.col("order_date").cast("timestamp").alias("event_time"))
    # Grouping on the event time itself (one instant per order date) lets the
    # watermark drop whole days.
    days = (F.broadcast(timed.withWatermark("event_time", delay))
            .join(amounts, "order_id")
            .groupBy("event_time", "date")
            .agg(F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
                 F.sum("lines").cast("long").alias("lines"))
            .select("date", "revenue", "lines"))
    writer = (days.writeStream.outputMode("update")
              .foreachBatch(_batch_writer(sink, lambda batch: batch))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _start_with_state(orders.sparkSession, writer, DAY_STATE_PARTITIONS)


def latest_daily_revenue(spark: SparkSession, sink: str) -> DataFrame:
    """date, revenue, lines: each day's totals as the last micro-batch that changed it left them."""
    return (spark.read.parquet(sink).groupBy("date")
            .agg(F.max_by("revenue", "batch_id").alias("revenue"),
                 F.max_by("lines", "batch_id").alias("lines")))
