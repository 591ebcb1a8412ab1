"""Derived columns of the operational tables: rental days, line amounts, totals.

Each line is priced from its own product (a left join on product_id), and
header totals aggregate lines by key before joining back to the headers, so
the wide join sees one row per header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loam.functions.scalar import money, period_days
from loam.operators.relational import spread_join


def rental_line_days(lines: DataFrame, rentals: DataFrame) -> DataFrame:
    """Lines plus days_rented from their rental; NULL when the rental is NULL or unknown."""
    spans = rentals.select("rental_id",
                           period_days("rental_date", "return_date").alias("days_rented"))
    return lines.join(spans, "rental_id", "left").select(*lines.columns, "days_rented")


def order_line_price(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines plus price = product price x quantity, decimal(10,2); overflow raises."""
    unit = products.select("product_id", F.col("price").alias("_unit"))
    return (spread_join(lines, unit, "product_id", "order_detail_id", "left")
            .select(*lines.columns, money("_unit", "quantity").alias("price")))


def rental_line_price(lines: DataFrame, rentals: DataFrame, products: DataFrame) -> DataFrame:
    """Lines plus days_rented and price = rate x quantity x days, decimal(10,2)."""
    with_days = rental_line_days(lines, rentals)
    unit = products.select("product_id", F.col("price").alias("_unit"))
    return (spread_join(with_days, unit, "product_id", "rental_detail_id", "left", lines)
            .select(*with_days.columns,
                    money("_unit", "quantity", "days_rented").alias("price")))


def header_totals(headers: DataFrame, priced_lines: DataFrame, key: str,
                  amount: str = "price") -> DataFrame:
    """Headers plus total_price = sum of their lines' non-NULL amounts, decimal(10,2).

    A header without lines, or with only NULL amounts, keeps a NULL total.
    Lines naming no header are ignored.
    """
    sums = (priced_lines.filter(F.col(key).isNotNull()).groupBy(key)
            .agg(F.sum(amount).alias("_total")))
    cols = [c for c in headers.columns if c != "total_price"]
    return (headers.join(sums, key, "left")
            .select(*cols, money("_total").alias("total_price")))


def order_totals(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    unit = products.select("product_id", F.col("price").alias("_unit"))
    amounts = spread_join(lines, unit, "product_id", "order_id").select(
        "order_id", (F.col("_unit") * F.col("quantity")).alias("amount"))
    return header_totals(orders, amounts, "order_id", "amount")


def rental_totals(rentals: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    unit = products.select("product_id", F.col("price").alias("_unit"))
    spans = rentals.select("rental_id", period_days("rental_date", "return_date").alias("_days"))
    amounts = (spread_join(lines, unit, "product_id", "rental_id").join(spans, "rental_id")
               .select("rental_id",
                       (F.col("_unit") * F.col("quantity") * F.col("_days")).alias("amount")))
    return header_totals(rentals, amounts, "rental_id", "amount")
