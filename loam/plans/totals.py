"""Stored order totals, kept current from the differences between two states of the shop.

Layout of a totals folder::

    <folder>/totals/batch=<name>/     orders a batch of differences touched, as it left them
    <folder>/_applied/batch=<name>/   one row once the batch counts: its place among the batches

An order's total is the one its latest counting batch wrote. A batch writes
only the orders it touches; its files count once its marker stands, so a batch
cut short is simply run again, and one that counts is never added twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loam.functions.scalar import money
from loam.operators.relational import signed_differences, spread_join
from loam.session import run_dir
from loam.sources.feeds import read_optional

SUM = "decimal(38,2)"


def amount_differences(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """order_id with the priced lines and the money it gains or loses between two states.

    Lines that came or went count at the new price, and the old lines of
    products whose price changed at the difference of the prices. All other
    lines cancel out, and none of them is priced.
    """
    lines = signed_differences(before["shop_order_lines"], after["shop_order_lines"],
                               ["order_id", "product_id", "quantity"])
    new = after["shop_products"].select("product_id", F.col("price").alias("_new"))
    old = before["shop_products"].select("product_id", F.col("price").alias("_old"))
    repriced = (old.join(new, "product_id", "full")
                .filter(~F.col("_old").eqNullSafe(F.col("_new"))))

    def priced(price: str) -> Column:
        return (F.col(price).isNotNull() & F.col("quantity").isNotNull()).cast("long")

    def amount(price: str) -> Column:
        return F.coalesce(F.col(price) * F.col("quantity"), F.lit(0)).cast(SUM)

    moved = spread_join(lines, new, "product_id", "order_id",
                        seen_in=after["shop_order_lines"]).select(
        "order_id", (F.col("copies") * priced("_new")).alias("lines"),
        (F.col("copies") * amount("_new")).cast(SUM).alias("amount"))
    changed = spread_join(before["shop_order_lines"].select("order_id", "product_id", "quantity"),
                          repriced, "product_id", "order_id",
                          seen_in=after["shop_order_lines"]).select(
        "order_id", (priced("_new") - priced("_old")).alias("lines"),
        (amount("_new") - amount("_old")).cast(SUM).alias("amount"))
    return (moved.unionByName(changed).filter(F.col("order_id").isNotNull()).groupBy("order_id")
            .agg(F.sum("lines").alias("lines"), F.sum("amount").cast(SUM).alias("amount"))
            .filter("lines <> 0 OR amount <> 0"))


def _applied(spark: SparkSession, folder: str) -> dict[str, int]:
    """Batches that count, with their places; one row per batch."""
    marks = read_optional(spark, f"{folder}/_applied", "place long, batch string")
    return {} if marks is None else {r["batch"]: r["place"] for r in marks.collect()}


def stored_totals(spark: SparkSession, folder: str, until: str | None = None) -> DataFrame:
    """order_id, priced lines and their amount, as the batches up to ``until`` left them."""
    applied = _applied(spark, folder)
    last = max(applied.values(), default=0) if until is None else applied[until]
    counting = sorted(b for b, place in applied.items() if place <= last)
    rows = read_optional(spark, f"{folder}/totals",
                         f"order_id long, lines long, amount {SUM}, place long, batch string")
    if rows is None or not counting:
        return spark.createDataFrame([], f"order_id long, lines long, amount {SUM}")
    return (rows.filter(F.col("batch").isin(counting)).groupBy("order_id")
            .agg(F.max_by(F.struct("lines", "amount"), "place").alias("_t"))
            .select("order_id", "_t.*"))


def apply_differences(spark: SparkSession, folder: str, batch: str,
                      differences: DataFrame) -> bool:
    """Add a batch of :func:`amount_differences` to the stored totals, once.

    ``batch`` names the batch for good. Returns False, having done nothing, if
    it counts already. Batches of one folder are applied one after the other.
    """
    applied = _applied(spark, folder)
    if batch in applied:
        return False
    place = max(applied.values(), default=0) + 1
    stored = stored_totals(spark, folder).select(
        "order_id", F.col("lines").alias("_lines"), F.col("amount").alias("_amount"))
    (differences.join(stored, "order_id", "left")
     .select("order_id", (F.col("lines") + F.coalesce("_lines", F.lit(0))).alias("lines"),
             (F.col("amount") + F.coalesce("_amount", F.lit(0))).cast(SUM).alias("amount"),
             F.lit(place).cast("long").alias("place"))
     .write.mode("overwrite").parquet(f"{folder}/totals/batch={batch}"))
    (spark.range(1, numPartitions=1).select(F.lit(place).cast("long").alias("place"))
     .write.mode("overwrite").parquet(f"{folder}/_applied/batch={batch}"))
    return True


def order_totals_at(spark: SparkSession, folder: str, orders: DataFrame,
                    until: str | None = None) -> DataFrame:
    """order_id and total_price of ``orders``; NULL without priced lines."""
    stored = stored_totals(spark, folder, until).filter("lines > 0")
    return orders.select("order_id").join(stored, "order_id", "left").select(
        "order_id", money("amount").alias("total_price"))


def maintain_order_totals(spark: SparkSession, before: dict[str, DataFrame],
                          after: dict[str, DataFrame], folder: str | None = None) -> DataFrame:
    """Store the order totals of one state of the shop and bring them to a later state.

    Returns each order of the later state with its total in both; ``changed``
    marks orders that are new or whose total differs. A total is NULL where no
    line has a price.
    """
    folder = folder or run_dir(spark, "order-totals")
    nothing = {name: df.limit(0) for name, df in before.items()}
    apply_differences(spark, folder, "before", amount_differences(nothing, before))
    apply_differences(spark, folder, "after", amount_differences(before, after))
    old = order_totals_at(spark, folder, before["shop_orders"], "before").select(
        "order_id", F.col("total_price").alias("total_before"), F.lit(True).alias("_known"))
    new = order_totals_at(spark, folder, after["shop_orders"], "after")
    return new.join(old, "order_id", "left").select(
        "order_id", "total_before", F.col("total_price").alias("total_after"),
        (F.col("_known").isNull()
         | ~F.col("total_before").eqNullSafe(F.col("total_price"))).alias("changed"))
