"""Derived columns and row-level functions over the operational feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loam.functions.scalar import date_parts, email_is_valid, money, period_days as days_between, \
    valid_period as is_valid_period
from loam.operators import pricing as P
from loam.operators.keys import assign_keys
from loam.sources.feeds import read_feeds, read_table


def rental_line_days(spark: SparkSession, root: str) -> DataFrame:
    """Each rental line with the days its rental ran."""
    t = read_feeds(spark, root, ["shop_rental_lines", "shop_rentals"])
    return P.rental_line_days(t["shop_rental_lines"], t["shop_rentals"])


def order_line_price(spark: SparkSession, root: str) -> DataFrame:
    """Each order line priced as its own product's price times its quantity."""
    t = read_feeds(spark, root, ["shop_order_lines", "shop_products"])
    return P.order_line_price(t["shop_order_lines"], t["shop_products"])


def rental_line_price(spark: SparkSession, root: str) -> DataFrame:
    """Each rental line priced as daily rate times quantity times days rented."""
    t = read_feeds(spark, root, ["shop_rental_lines", "shop_rentals", "shop_products"])
    return P.rental_line_price(t["shop_rental_lines"], t["shop_rentals"], t["shop_products"])


def order_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each order with the sum of its priced lines (NULL when it has none)."""
    t = read_feeds(spark, root, ["shop_orders", "shop_order_lines", "shop_products"])
    return P.order_totals(t["shop_orders"], t["shop_order_lines"], t["shop_products"])


def rental_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each rental with the sum of its priced lines (NULL when it has none)."""
    t = read_feeds(spark, root, ["shop_rentals", "shop_rental_lines", "shop_products"])
    return P.rental_totals(t["shop_rentals"], t["shop_rental_lines"], t["shop_products"])


def assign_surrogate_keys(spark: SparkSession, root: str, after: int = 0) -> DataFrame:
    """Dense keys after ``after`` for order lines in order_detail_id order."""
    lines = read_table(spark, root, "shop_order_lines").select("order_detail_id")
    return assign_keys(lines, "new_key", ["order_detail_id"], after=after) \
        .select("order_detail_id", "new_key")


def valid_period(spark: SparkSession, root: str) -> DataFrame:
    """Whether each rental starts strictly before it is returned."""
    return read_table(spark, root, "shop_rentals").select(
        "rental_id", is_valid_period("rental_date", "return_date").alias("is_valid"))


def period_days(spark: SparkSession, root: str) -> DataFrame:
    """Signed whole days from each rental's start to its return."""
    return read_table(spark, root, "shop_rentals").select(
        "rental_id", days_between("rental_date", "return_date").alias("days"))


def _flag(c: str):
    return F.coalesce(email_is_valid(c), F.lit(False)).alias("is_valid")


def email_validity(spark: SparkSession, root: str) -> DataFrame:
    """Whether each customer and supplier email is well formed."""
    t = read_feeds(spark, root, ["shop_customers", "shop_suppliers"])
    customers = t["shop_customers"].select(F.lit("customer").alias("source"),
                                           F.col("customer_id").alias("row_id"), "email",
                                           _flag("email"))
    suppliers = t["shop_suppliers"].select(F.lit("supplier").alias("source"),
                                           F.col("supplier_id").alias("row_id"),
                                           F.col("contact_email").alias("email"),
                                           _flag("contact_email"))
    return customers.unionByName(suppliers)


def distinct_dates(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct order date and rental start date with its calendar parts."""
    t = read_feeds(spark, root, ["shop_orders", "shop_rentals"])
    dates = (t["shop_orders"].select(F.col("order_date").alias("date"))
             .unionByName(t["shop_rentals"].select(F.col("rental_date").alias("date")))
             .distinct())
    return dates.select("date", *date_parts("date"))


def sales_lines_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Order lines joined to their order, customer and product."""
    t = read_feeds(spark, root, ["shop_order_lines", "shop_orders", "shop_customers",
                                 "shop_products"])
    heads = (t["shop_orders"].select("order_id", "order_date", "customer_id")
             .join(t["shop_customers"].select("customer_id", "email"), "customer_id"))
    products = t["shop_products"].select("product_id", "product_name",
                                         F.col("price").alias("unit_price"))
    return (t["shop_order_lines"].join(heads, "order_id").join(products, "product_id")
            .select("order_detail_id", "order_id", "order_date", "customer_id", "email",
                    "product_id", "product_name", "quantity", "unit_price",
                    money("unit_price", "quantity").alias("amount")))
