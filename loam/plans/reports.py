"""Sales and rental reports over the raw feeds in a folder.

Each job takes a session and the folder holding the feeds and returns a
DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loam.operators import sales as S
from loam.operators.pricing import order_totals as order_totals_op
from loam.sources.feeds import read_feeds, read_table


def _sale(spark: SparkSession, root: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    t = read_feeds(spark, root, ["shop_order_lines", "shop_orders", "shop_products",
                                 "shop_customers", "shop_categories", "shop_suppliers"])
    return S.sales(t["shop_order_lines"], t["shop_orders"], t["shop_products"]), t


def _product_sales(spark: SparkSession, root: str, period: Column, **bounds: str) -> DataFrame:
    t = read_feeds(spark, root, ["shop_order_lines", "shop_orders", "shop_products"])
    return S.product_sales(t["shop_order_lines"], t["shop_orders"], t["shop_products"], period,
                           **bounds)


def revenue_by_category_quarter(spark: SparkSession, root: str) -> DataFrame:
    """Sales revenue, units and lines per category and calendar quarter."""
    quarterly = _product_sales(spark, root, F.trunc("date", "quarter"))
    return S.revenue_by_category_quarter(quarterly, read_table(spark, root, "shop_categories"))


def rental_revenue_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Rental revenue, distinct rentals and rented line-days by month of rental start."""
    t = read_feeds(spark, root, ["shop_rental_lines", "shop_rentals", "shop_products"])
    counted = S.rental_lines_counted(t["shop_rental_lines"], t["shop_rentals"],
                                     t["shop_products"])
    return S.rental_revenue_by_month(counted)


def top_products_by_revenue(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k best-selling products by revenue in each year."""
    yearly = _product_sales(spark, root, F.year("date"))
    return S.top_products_by_revenue(yearly, read_table(spark, root, "shop_products"), k)


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """Orders, revenue and first and last sale date per known customer."""
    sale, t = _sale(spark, root)
    return S.customer_lifetime_value(sale, t["shop_customers"])


def monthly_revenue_running_total(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue with a year-to-date running total."""
    return S.monthly_revenue_running_total(
        _product_sales(spark, root, F.trunc("date", "month")))


def revenue_rollup_year_quarter_month(spark: SparkSession, root: str) -> DataFrame:
    """Revenue by month with quarter, year and grand-total subtotals."""
    return S.revenue_rollup_year_quarter_month(
        _product_sales(spark, root, F.trunc("date", "month")))


def supplier_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    """Each supplier's revenue and its share of all sales revenue."""
    ever = _product_sales(spark, root, F.lit(0))
    return S.supplier_revenue_share(ever, read_table(spark, root, "shop_suppliers"))


def customer_rfm_scores(spark: SparkSession, root: str, as_of: str = "2025-01-01") -> DataFrame:
    """Recency, frequency and monetary quintile scores per customer."""
    sale, t = _sale(spark, root)
    return S.customer_rfm_scores(sale, t["shop_customers"], as_of)


def revenue_by_age_band(spark: SparkSession, root: str) -> DataFrame:
    """Revenue by the customer's age band on the day of each sale."""
    sale, t = _sale(spark, root)
    return S.revenue_by_age_band(sale, t["shop_customers"])


def stock_shortfall(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """Products that sold more units in ``year`` than they have in stock."""
    sold = _product_sales(spark, root, F.lit(year), since=f"{year}-01-01",
                          before=f"{year + 1}-01-01")
    return S.stock_shortfall(sold, read_table(spark, root, "shop_products"))


def monthly_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Active customers per first-purchase cohort and months since it."""
    sale, t = _sale(spark, root)
    return S.monthly_cohort_retention(sale, t["shop_customers"])


def basket_product_pairs(spark: SparkSession, root: str, min_orders: int = 5) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` orders."""
    t = read_feeds(spark, root, ["shop_order_lines", "shop_orders", "shop_products"])
    return S.basket_product_pairs(
        S.baskets(t["shop_order_lines"], t["shop_orders"], t["shop_products"]), min_orders)


def daily_units_on_rent(spark: SparkSession, root: str) -> DataFrame:
    """Units of each product out on rent on each day."""
    t = read_feeds(spark, root, ["shop_rental_lines", "shop_rentals", "shop_products"])
    counted = S.rental_lines_counted(t["shop_rental_lines"], t["shop_rentals"],
                                     t["shop_products"])
    return S.daily_units_on_rent(counted)


def late_arrivals_report(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Orders and rentals that reached the feed more than ``days`` days after they happened."""
    t = read_feeds(spark, root, ["shop_orders", "shop_rentals"])
    orders = t["shop_orders"].select(F.lit("order").alias("source"),
                                     F.col("order_id").alias("row_id"),
                                     F.col("order_date").alias("event_date"), "extracted_at")
    rentals = t["shop_rentals"].select(F.lit("rental").alias("source"),
                                       F.col("rental_id").alias("row_id"),
                                       F.greatest("rental_date", "return_date").alias("event_date"),
                                       "extracted_at")
    # Whole days from the event's midnight to the extraction instant, rounded
    # down, equal the calendar-day difference to the extraction date.
    both = orders.unionByName(rentals).withColumn(
        "lag_days", F.datediff(F.to_date("extracted_at"), F.col("event_date")))
    return both.filter(F.col("lag_days") > days)


def reconcile_sales_to_orders(spark: SparkSession, root: str) -> DataFrame:
    """Per order date, order totals against what the sales fact load accepts."""
    from loam.operators.warehouse import build_warehouse_facts_view

    t = read_feeds(spark, root)
    totals = order_totals_op(t["shop_orders"], t["shop_order_lines"], t["shop_products"])
    facts = build_warehouse_facts_view(t)
    return S.reconcile_sales_to_orders(totals, facts)


def approx_distinct_customers_by_month(spark: SparkSession, root: str,
                                       lg_k: int = 14) -> DataFrame:
    """Approximate distinct buying customers per month.

    Each month keeps a HyperLogLog sketch (2^lg_k buckets, about 0.8% error
    at 14; exact while a month has few customers). Sketches are partial
    aggregates, so a hot customer costs nothing extra, and they merge, so
    daily sketches could be rolled up to months without rescanning orders.
    """
    orders = read_feeds(spark, root, ["shop_orders"])["shop_orders"]
    return (orders.filter(F.col("customer_id").isNotNull())
            .groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).cast("double")
                 .alias("approx_customers")))


def approx_order_value_quantiles(spark: SparkSession, root: str,
                                 accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order totals."""
    t = read_feeds(spark, root, ["shop_orders", "shop_order_lines", "shop_products"])
    totals = order_totals_op(t["shop_orders"], t["shop_order_lines"], t["shop_products"]) \
        .filter(F.col("total_price").isNotNull())
    qs = [0.5, 0.9, 0.99]
    values = totals.agg(F.percentile_approx(F.col("total_price").cast("double"), qs, accuracy)
                        .alias("v"))
    return values.select(F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"),
                                                F.col("v").alias("value"))).alias("z")) \
        .select(F.col("z.q").alias("q"), F.col("z.value").alias("value"))


def customer_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Customer records grouped into one person by shared email or phone."""
    from loam.operators.identity import identity_clusters

    return identity_clusters(read_feeds(spark, root, ["shop_customers"])["shop_customers"])


def supplier_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Supplier records grouped into one business by shared contact email or phone."""
    from loam.operators.identity import identity_clusters

    suppliers = read_feeds(spark, root, ["shop_suppliers"])["shop_suppliers"]
    return identity_clusters(suppliers, "supplier_id", "contact_email", "contact_phone")


def predict_missing_category(spark: SparkSession, root: str) -> DataFrame:
    """Categories for products without a known one, learned from name and description."""
    from loam.operators import learning as L

    t = read_feeds(spark, root, ["shop_products", "shop_categories"])
    labelled = L.labelled_products(t["shop_products"], t["shop_categories"])
    model = L.train_category_model(labelled)
    return L.predict_category(model, L.unlabelled_products(t["shop_products"],
                                                           t["shop_categories"]))


def forecast_monthly_demand(spark: SparkSession, root: str, alpha: float = 0.3) -> DataFrame:
    """Next month's units per product by exponential smoothing of monthly sales."""
    from loam.operators import learning as L

    monthly = _product_sales(spark, root, F.trunc("date", "month")).select(
        "product_id", F.col("period").alias("month"), F.col("units").cast("long").alias("units"))
    return L.forecast_next_month(monthly, alpha)
