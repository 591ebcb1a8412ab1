"""Cleansing jobs: one rule each, the cascades they trigger, and the quarantine.

Jobs that cascade write the surviving parents and children under ``out``
(a fresh folder under the session's shared folder when not given) and return
the written rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loam.operators import cleansing as C
from loam.session import run_dir
from loam.sources.feeds import read_feeds, read_table
from loam.sources.sinks import snapshot
from loam.tables import FEEDS


def clean_customer_email(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose email is well formed."""
    return C.clean(read_table(spark, root, "shop_customers"), "R1")


def clean_supplier_email(spark: SparkSession, root: str) -> DataFrame:
    """Suppliers whose contact email is well formed."""
    return C.clean(read_table(spark, root, "shop_suppliers"), "R2")


def clean_product_price(spark: SparkSession, root: str) -> DataFrame:
    """Products priced above zero."""
    return C.clean(read_table(spark, root, "shop_products"), "R3")


def clean_product_stock(spark: SparkSession, root: str) -> DataFrame:
    """Products whose stock is not negative (unknown stock stays)."""
    return C.clean(read_table(spark, root, "shop_products"), "R4")


def clean_rental_quantity(spark: SparkSession, root: str) -> DataFrame:
    """Rental lines with a positive quantity."""
    return C.clean(read_table(spark, root, "shop_rental_lines"), "R5")


def clean_order_quantity(spark: SparkSession, root: str) -> DataFrame:
    """Order lines with a positive quantity."""
    return C.clean(read_table(spark, root, "shop_order_lines"), "R6")


def clean_birth_dates(spark: SparkSession, root: str, floor: str | None = None) -> DataFrame:
    """Customers born on or after the floor date (unknown birth dates stay)."""
    return C.clean(read_table(spark, root, "shop_customers"), "R9", floor)


def _clean_headers(spark, root, headers, lines, key, code, floor, out, job):
    """Apply a header rule, cascade to the lines, write both; returns the written pair."""
    t = read_feeds(spark, root, [headers, lines])
    bad = C.rule(code).bad(floor)
    kept_heads = C.clean(t[headers], code, floor)
    kept_lines = C.cascade(t[lines], C.removed(t[headers], key, bad), key)
    out = out or run_dir(spark, job)
    return (snapshot(kept_heads, f"{out}/{headers}"), snapshot(kept_lines, f"{out}/{lines}"))


def clean_rental_dates(spark: SparkSession, root: str, floor: str | None = None,
                       out: str | None = None) -> DataFrame:
    """Rentals dated before the floor go, and their lines; returns surviving lines."""
    _, lines = _clean_headers(spark, root, "shop_rentals", "shop_rental_lines", "rental_id",
                              "R7", floor, out, "clean_rental_dates")
    return lines


def clean_order_dates(spark: SparkSession, root: str, floor: str | None = None,
                      out: str | None = None) -> DataFrame:
    """Orders dated before the floor go, and their lines; returns surviving orders."""
    heads, _ = _clean_headers(spark, root, "shop_orders", "shop_order_lines", "order_id",
                              "R8", floor, out, "clean_order_dates")
    return heads


def clean_rental_period(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rentals not returned strictly after they start go, and their lines; returns rentals."""
    heads, _ = _clean_headers(spark, root, "shop_rentals", "shop_rental_lines", "rental_id",
                              "R10", None, out, "clean_rental_period")
    return heads


def quarantine_rejected_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every raw row a cleansing rule rejects, with the first rule; written as a table."""
    names = list(dict.fromkeys(r.table for r in C.RULES))
    t = read_feeds(spark, root, names)
    rejects = C.quarantine(t, {n: FEEDS[n].key for n in names})
    out = out or run_dir(spark, "quarantine")
    return snapshot(rejects, f"{out}/quarantine")
