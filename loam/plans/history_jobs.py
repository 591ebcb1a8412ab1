"""Product history jobs: enabling history, applying the change feed, reading it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loam.functions.scalar import HISTORY_START
from loam.operators import history as H
from loam.operators import warehouse as W
from loam.operators.recorded_history import recorded_history
from loam.operators.relational import lookup_scalar
from loam.operators.sales import REVENUE, sales
from loam.session import run_dir
from loam.sources.feeds import read_feeds, read_table
from loam.sources.sinks import snapshot
from loam.tables import TRACKED


def scd2_enable(spark: SparkSession, root: str, as_of: str = HISTORY_START) -> DataFrame:
    """The catalogue as a product dimension with history columns."""
    return H.enable_history(read_table(spark, root, "shop_products"), as_of)


def product_history(spark: SparkSession, root: str, as_of: str = HISTORY_START) -> DataFrame:
    """Initial versions from ``as_of`` with the whole change feed applied (not written)."""
    t = read_feeds(spark, root, ["shop_products", "shop_product_changes"])
    return H.build_history(t["shop_products"], t["shop_product_changes"], as_of)


def product_history_update(spark: SparkSession, root: str, as_of: str = HISTORY_START,
                           out: str | None = None) -> DataFrame:
    """Apply the change feed as type 2 history and write the new history table."""
    out = out or run_dir(spark, "product_history")
    return snapshot(product_history(spark, root, as_of), f"{out}/dim_product_history")


def product_history_with_late_changes(spark: SparkSession, root: str,
                                      as_of: str = HISTORY_START,
                                      out: str | None = None) -> DataFrame:
    """Write the history on both time axes: late changes split closed versions, and what was
    known before stays (read it with :func:`loam.operators.recorded_history.known_after`)."""
    t = read_feeds(spark, root, ["shop_products", "shop_product_changes"])
    out = out or run_dir(spark, "recorded_history")
    return snapshot(recorded_history(t["shop_products"], t["shop_product_changes"], as_of),
                    f"{out}/product_history_recorded")


def scd2_detect_changes(spark: SparkSession, root: str) -> DataFrame:
    """Which feed images differ from the catalogue row, and in which columns."""
    t = read_feeds(spark, root, ["shop_products", "shop_product_changes"])
    return H.detect_changes(t["shop_products"], t["shop_product_changes"])


def scd2_expire_versions(spark: SparkSession, root: str,
                         as_of: str = HISTORY_START) -> DataFrame:
    """Initial versions that the change feed closes, with their own values."""
    history = product_history(spark, root, as_of)
    return (history.filter(~F.col("current_flag")
                           & (F.col("start_date") == F.lit(as_of).cast("timestamp_ntz")))
            .select("product_id", *TRACKED, "start_date", "end_date", "current_flag"))


def product_snapshot_as_of(spark: SparkSession, root: str,
                           at: str = "2024-07-01 00:00:00") -> DataFrame:
    """Every product as it stood at instant ``at``."""
    return H.snapshot_at(product_history(spark, root), at).select(
        "product_id", *TRACKED, "start_date")


def product_price_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Each product's price as maximal intervals of one price."""
    return H.price_timeline(product_history(spark, root))


def sales_at_price_when_sold(spark: SparkSession, root: str) -> DataFrame:
    """Each sale at the price in force when its day began, beside today's catalogue price.

    Sales older than the history take the price of the product's first version.
    """
    t = read_feeds(spark, root, ["shop_order_lines", "shop_orders", "shop_products"])
    sale = sales(t["shop_order_lines"], t["shop_orders"], t["shop_products"])
    prices = H.at_midnight(sale.select("product_id", "date").distinct(),
                           product_history(spark, root), "price", "_then")
    then = F.coalesce("_then", "price")
    amount = (then * F.col("quantity")).cast(REVENUE)
    loaded = F.col("amount").cast(REVENUE)
    return sale.join(prices, ["product_id", "date"]).select(
        "order_detail_id", "product_id", "date", "quantity", then.alias("price_when_sold"),
        amount.alias("amount_when_sold"), loaded.alias("amount_loaded"),
        (amount - loaded).cast(REVENUE).alias("difference"))


def warehouse_history_report(spark: SparkSession, root: str) -> DataFrame:
    """Versions of each loaded product with the sales facts dated inside their interval."""
    t = read_feeds(spark, root)
    dims = W.build_dimensions(t)
    lines = W.fact_lines_sales(t["shop_order_lines"], t["shop_orders"], t["shop_customers"],
                               t["shop_products"], dims["dim_customer"], dims["dim_product"],
                               dims["dim_date"])
    per_day = (lines.groupBy(F.col("source_product_id").alias("product_id"), "date_key")
               .agg(F.count(F.lit(1)).alias("facts"), F.sum("quantity").alias("units"),
                    F.sum("total_price").alias("revenue"))
               .join(W.date_map(dims["dim_date"]), "date_key").drop("date_key"))
    loaded = t["shop_products"].join(dims["dim_product"], "product_name", "left_semi")
    versions = H.with_version_numbers(
        product_history(spark, root).join(loaded, "product_id", "left_semi"))
    sold = (H.at_midnight(per_day, versions, "start_date", "start_date")
            .groupBy("product_id", "start_date")
            .agg(*[F.sum(c).alias(c) for c in ("facts", "units", "revenue")]))
    return versions.join(sold, ["product_id", "start_date"], "left").select(
        "product_id", "version", "product_name", "price", "start_date", "end_date",
        "current_flag", *[F.coalesce(c, F.lit(0)).cast(kind).alias(c) for c, kind in
                          (("facts", "long"), ("units", "long"), ("revenue", REVENUE))])


def change_feed_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The change feed without re-delivered messages."""
    return H.dedupe_feed(read_table(spark, root, "shop_product_changes"))


def product_edit_by_name(spark: SparkSession, root: str,
                         name: str = "Lavender seed packet #1",
                         category_name: str = "seeds",
                         effective_at: str = "2024-06-30 00:00:00") -> DataFrame:
    """Re-price and re-categorise the current version of a product found by name.

    The category is looked up by exact name as a scalar subquery: none gives
    NULL, several are an error. Returns the versions of the edited product.
    """
    t = read_feeds(spark, root, ["shop_products", "shop_categories"])
    history = H.enable_history(t["shop_products"])
    category = lookup_scalar(t["shop_categories"], F.col("category_name") == category_name,
                             "category_id")
    edited = H.edit_current(history, F.col("product_name") == name,
                            {"price": F.lit("4.99").cast("decimal(10,2)"),
                             "available_quantity": F.lit(100),
                             "category_id": category},
                            effective_at)
    ids = history.filter(F.col("product_name") == name).select("product_id")
    return (edited.join(ids, "product_id", "left_semi")
            .select("product_id", "product_name", "category_id", "price", "available_quantity",
                    "start_date", "end_date", "current_flag"))
