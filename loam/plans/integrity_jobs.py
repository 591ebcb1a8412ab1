"""Integrity checks and referential actions over the raw feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loam.functions.scalar import BIRTH_FLOOR, email_is_valid, is_true
from loam.operators import discovery
from loam.operators import integrity as I
from loam.operators.cleansing import cascade
from loam.session import run_dir
from loam.sources.feeds import read_feeds
from loam.sources.sinks import snapshot
from loam.tables import FEEDS, OPERATIONAL

def _union(dfs) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Customer and product cells the warehouse requires but that are NULL."""
    t = read_feeds(spark, root, ["shop_customers", "shop_products"])
    return _union([I.not_null_violations(t[n], n, FEEDS[n].key, FEEDS[n].required)
                   for n in ("shop_customers", "shop_products")])


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Repeated values in supplier contacts, product names and category names."""
    t = read_feeds(spark, root, ["shop_suppliers", "shop_products", "shop_categories"])
    return _union([I.unique_violations(t[n], n, FEEDS[n].unique)
                   for n in ("shop_suppliers", "shop_products", "shop_categories")])


def check_type_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Strings longer than their declared limit, in characters."""
    names = ("shop_customers", "shop_suppliers", "shop_categories")
    t = read_feeds(spark, root, names)
    return _union([I.length_violations(t[n], n, FEEDS[n].key, FEEDS[n].limits) for n in names])


def _references(t):
    for name in OPERATIONAL:
        for ref in FEEDS[name].references:
            yield name, ref


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Child rows whose non-NULL reference names no parent row."""
    t = read_feeds(spark, root, OPERATIONAL)
    return _union([I.foreign_key_violations(t[n], n, FEEDS[n].key, r.column, t[r.parent],
                                            r.parent_key) for n, r in _references(t)])


def _deleted_customers(customers: DataFrame, with_birth: bool = True) -> DataFrame:
    bad = ~email_is_valid("email")
    if with_birth:
        bad = bad | (F.col("birth_date") < F.lit(BIRTH_FLOOR).cast("date"))
    return customers.filter(is_true(bad))


def _deleted_products(products: DataFrame, with_stock: bool = True) -> DataFrame:
    bad = F.col("price") <= 0
    if with_stock:
        bad = bad | (F.col("available_quantity") < 0)
    return products.filter(is_true(bad))


def delete_restrict(spark: SparkSession, root: str) -> DataFrame:
    """Cleansed-away customers and products that children still reference."""
    t = read_feeds(spark, root, ["shop_customers", "shop_orders", "shop_rentals",
                                 "shop_products", "shop_order_lines", "shop_rental_lines"])
    customers = _deleted_customers(t["shop_customers"])
    products = _deleted_products(t["shop_products"])
    return _union([
        I.restrict_violations(customers, "shop_customers", "customer_id", t["shop_orders"],
                              "shop_orders", "customer_id"),
        I.restrict_violations(customers, "shop_customers", "customer_id", t["shop_rentals"],
                              "shop_rentals", "customer_id"),
        I.restrict_violations(products, "shop_products", "product_id", t["shop_order_lines"],
                              "shop_order_lines", "product_id"),
        I.restrict_violations(products, "shop_products", "product_id", t["shop_rental_lines"],
                              "shop_rental_lines", "product_id"),
    ])


def delete_cascade(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Deleting bad-email customers and unpriced products removes their orders and lines.

    Writes the surviving orders and lines; returns the lines.
    """
    t = read_feeds(spark, root, ["shop_customers", "shop_orders", "shop_order_lines",
                                 "shop_products"])
    customers = _deleted_customers(t["shop_customers"], with_birth=False).select("customer_id")
    products = _deleted_products(t["shop_products"], with_stock=False).select("product_id")
    orders = cascade(t["shop_orders"], customers, "customer_id")
    removed_orders = t["shop_orders"].join(customers, "customer_id", "left_semi") \
        .select("order_id")
    lines = cascade(cascade(t["shop_order_lines"], removed_orders, "order_id"), products,
                    "product_id")
    out = out or run_dir(spark, "delete_cascade")
    snapshot(orders, f"{out}/shop_orders")
    return snapshot(lines.select(*t["shop_order_lines"].columns), f"{out}/shop_order_lines")


def delete_set_null(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Deleting mis-spelt categories clears the products' references to them.

    A category is deleted when its name differs from its own trimmed,
    lower-case form. Writes the remaining categories; returns the products.
    """
    t = read_feeds(spark, root, ["shop_products", "shop_categories"])
    cats = t["shop_categories"]
    deleted = cats.filter(F.col("category_name") != F.lower(F.trim("category_name")))
    out = out or run_dir(spark, "delete_set_null")
    snapshot(cats.join(deleted.select("category_id"), "category_id", "left_anti")
             .select(*cats.columns), f"{out}/shop_categories")
    return I.set_null(t["shop_products"], deleted, "category_id", "category_id")


def customer_merge_map(customers: DataFrame) -> DataFrame:
    """old_key -> new_key for customers merged into another with the same email
    (trimmed, any case), kept under the smallest id. Customers that keep
    their own id are left out, so the map holds only the merged few."""
    norm = customers.select("customer_id", F.lower(F.trim("email")).alias("_email"))
    keep = norm.groupBy("_email").agg(F.min("customer_id").alias("new_key"))
    return (norm.join(keep, "_email").filter(F.col("customer_id") != F.col("new_key"))
            .select(F.col("customer_id").alias("old_key"), "new_key"))


def update_cascade(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Orders (and rentals) re-pointed at the surviving customer of each shared email."""
    t = read_feeds(spark, root, ["shop_customers", "shop_orders", "shop_rentals"])
    key_map = customer_merge_map(t["shop_customers"])
    out = out or run_dir(spark, "update_cascade")
    snapshot(I.rewrite_keys(t["shop_rentals"], key_map, "customer_id"), f"{out}/shop_rentals")
    return snapshot(I.rewrite_keys(t["shop_orders"], key_map, "customer_id"),
                    f"{out}/shop_orders")


def warehouse_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Violations per table and kind: not-null, unique, length and foreign key."""
    t = read_feeds(spark, root, OPERATIONAL)

    def count(df, table, kind):
        return df.groupBy().agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(table).alias("table_name"), F.lit(kind).alias("kind"), "violations")

    def extra(df, table, columns):
        # Each row after the first with a value counts once.
        return (I.unique_violations(df, table, columns).groupBy()
                .agg(F.sum(F.col("occurrences") - 1).cast("long").alias("violations"))
                .select(F.lit(table).alias("table_name"), F.lit("unique").alias("kind"),
                        "violations"))

    parts = [
        count(I.not_null_violations(t["shop_customers"], "shop_customers", "customer_id",
                                    ["birth_date"]), "shop_customers", "not_null"),
        count(I.not_null_violations(t["shop_products"], "shop_products", "product_id",
                                    ["available_quantity"]), "shop_products", "not_null"),
        extra(t["shop_suppliers"], "shop_suppliers", ["contact_phone", "contact_email"]),
        extra(t["shop_products"], "shop_products", ["product_name"]),
        extra(t["shop_categories"], "shop_categories", ["category_name"]),
        count(I.length_violations(t["shop_customers"], "shop_customers", "customer_id",
                                  [("email", 60), ("address", 255)]),
              "shop_customers", "length"),
    ]
    for name in OPERATIONAL:
        refs = [I.foreign_key_violations(t[name], name, FEEDS[name].key, r.column, t[r.parent],
                                         r.parent_key) for r in FEEDS[name].references]
        if refs:
            parts.append(count(_union(refs), name, "foreign_key"))
    return _union(parts).filter(F.col("violations") > 0)


def discover_references(spark: SparkSession, root: str) -> DataFrame:
    """Which columns of the nine feeds refer to which feed's key, told by their values alone."""
    return discovery.discover_references(read_feeds(spark, root))
