"""Sales and rental facts as analysts use them, and the reports built on them.

A *sale* is an order line with a positive quantity whose order exists and whose
product exists with a positive price; its amount is quantity x price, exact.
A *rental line* counts when its quantity is positive, its rental exists and
runs forward in time, and its product exists with a positive price.

Every report aggregates before it joins to anything wide and lets adaptive
execution choose broadcast or sort-merge joins from runtime sizes; hot keys
(the walk-in customer, the best-selling product) are absorbed by partial
aggregation and by skew-join splitting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loam.functions.scalar import completed_years, period_days
from loam.operators.keys import with_positions
from loam.session import cut_lineage

REVENUE = "decimal(20,2)"


def sales(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """order_detail_id, order_id, customer_id, date, product_id, quantity, price, amount,
    and the product's category_id and supplier_id (pruned away when unused)."""
    good_lines = lines.filter(F.col("quantity") > 0).select(
        "order_detail_id", "order_id", "product_id", "quantity")
    heads = orders.select("order_id", "customer_id", F.col("order_date").alias("date"))
    priced = products.filter(F.col("price") > 0).select("product_id", "price", "category_id",
                                                        "supplier_id")
    return (good_lines.join(heads, "order_id").join(priced, "product_id")
            .withColumn("amount", F.col("price") * F.col("quantity")))


def product_sales(lines: DataFrame, orders: DataFrame, products: DataFrame,
                  period: Column, since: str | None = None,
                  before: str | None = None) -> DataFrame:
    """Sales summed per product and ``period`` (an expression over ``date``).

    A product has one price, so quantities are summed first and only one row
    per product and period meets the product table: the best seller's lines
    never travel to one task. ``since`` and ``before`` bound the order date
    and reach the scan. Columns: product_id, period, units, lines, amount and
    the product's category_id and supplier_id.
    """
    heads = orders.select("order_id", F.col("order_date").alias("date"))
    if since:
        heads = heads.filter(F.col("date") >= F.lit(since).cast("date"))
    if before:
        heads = heads.filter(F.col("date") < F.lit(before).cast("date"))
    sums = (lines.filter(F.col("quantity") > 0).select("order_id", "product_id", "quantity")
            .join(heads, "order_id").groupBy("product_id", period.alias("period"))
            .agg(F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("lines")))
    priced = products.filter(F.col("price") > 0).select("product_id", "price", "category_id",
                                                        "supplier_id")
    return sums.join(priced, "product_id").withColumn(
        "amount", (F.col("price") * F.col("units")).cast("decimal(38,2)")).drop("price")


def rental_lines_counted(lines: DataFrame, rentals: DataFrame, products: DataFrame) -> DataFrame:
    """Counting rental lines with days and amount = quantity x price x days."""
    good_lines = lines.filter(F.col("quantity") > 0).select(
        "rental_detail_id", "rental_id", "product_id", "quantity")
    heads = (rentals.filter(F.col("rental_date") < F.col("return_date"))
             .select("rental_id", "customer_id", "rental_date", "return_date"))
    priced = products.filter(F.col("price") > 0).select("product_id", "price")
    return (good_lines.join(heads, "rental_id").join(priced, "product_id")
            .withColumn("days", period_days("rental_date", "return_date"))
            .withColumn("amount", F.col("price") * F.col("quantity") * F.col("days")))


def revenue_by_category_quarter(quarterly: DataFrame, categories: DataFrame) -> DataFrame:
    """Revenue, units and lines per category name and calendar quarter.

    ``quarterly`` holds product sales per first day of the quarter; the
    category table is broadcast (a fixed handful of rows).
    """
    names = F.broadcast(categories.select("category_id", "category_name"))
    return (quarterly.join(names, "category_id", "left")
            .groupBy("category_name", F.year("period").alias("year"),
                     F.quarter("period").alias("quarter"))
            .agg(F.sum("amount").cast(REVENUE).alias("revenue"),
                 F.sum("units").cast("long").alias("units"),
                 F.sum("lines").cast("long").alias("lines")))


def rental_revenue_by_month(counted: DataFrame) -> DataFrame:
    return (counted.groupBy(F.year("rental_date").alias("year"),
                            F.month("rental_date").alias("month"))
            .agg(F.sum("amount").cast(REVENUE).alias("revenue"),
                 F.countDistinct("rental_id").alias("rentals"),
                 F.sum(F.col("quantity").cast("long") * F.col("days")).cast("long")
                 .alias("line_days")))


def top_k_per_group(df: DataFrame, group: str, order, k: int, spread_by: str,
                    buckets: int = 64) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, as column ``rank``.

    Exact and without one task per group: rows are first ranked inside
    (group, hash bucket of ``spread_by``) and only each bucket's first ``k``
    survive; the global first ``k`` of a group are among them, so the final
    window per group sees at most ``k * buckets`` rows however large it is.
    """
    bucket = F.pmod(F.xxhash64(spread_by), F.lit(buckets))
    local = Window.partitionBy(group, bucket).orderBy(*order)
    trimmed = df.withColumn("_r", F.row_number().over(local)).filter(F.col("_r") <= k)
    final = Window.partitionBy(group).orderBy(*order)
    return (trimmed.withColumn("rank", F.row_number().over(final)).filter(F.col("rank") <= k)
            .drop("_r"))


def top_products_by_revenue(yearly: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    per_year = yearly.select(F.col("period").alias("year"), "product_id",
                             F.col("amount").alias("revenue"))
    top = top_k_per_group(per_year, "year", [F.col("revenue").desc(), F.col("product_id")], k,
                          "product_id")
    return (top.join(products.select("product_id", "product_name"), "product_id", "left")
            .select("year", F.col("rank").cast("int").alias("rank"), "product_id",
                    "product_name", F.col("revenue").cast(REVENUE).alias("revenue")))


def customer_lifetime_value(sale: DataFrame, customers: DataFrame) -> DataFrame:
    per_customer = (sale.filter(F.col("customer_id").isNotNull())
                    .groupBy("customer_id")
                    .agg(F.countDistinct("order_id").alias("orders"),
                         F.sum("amount").cast(REVENUE).alias("revenue"),
                         F.min("date").alias("first_sale_date"),
                         F.max("date").alias("last_sale_date")))
    return per_customer.join(customers.select("customer_id"), "customer_id", "left_semi")


def monthly_revenue_running_total(by_month: DataFrame) -> DataFrame:
    monthly = (by_month.groupBy(F.year("period").alias("year"), F.month("period").alias("month"))
               .agg(F.sum("amount").cast(REVENUE).alias("revenue")))
    ytd = Window.partitionBy("year").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("ytd_revenue", F.sum("revenue").over(ytd).cast(REVENUE))


def revenue_rollup_year_quarter_month(by_month: DataFrame) -> DataFrame:
    # One row per month before the rollup copies rows for every level.
    months = by_month.groupBy("period").agg(F.sum("amount").alias("amount"))
    dated = months.select(F.year("period").alias("year"), F.quarter("period").alias("quarter"),
                          F.month("period").alias("month"), "amount")
    rolled = (dated.rollup("year", "quarter", "month")
              .agg(F.sum("amount").cast(REVENUE).alias("revenue"),
                   F.grouping_id().alias("_gid")))
    level = (F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2)
             .when(F.col("_gid") == 3, 1).otherwise(0))
    return rolled.select("year", "quarter", "month", level.cast("int").alias("level"), "revenue")


def supplier_revenue_share(sale: DataFrame, suppliers: DataFrame) -> DataFrame:
    per_supplier = sale.groupBy("supplier_id").agg(F.sum("amount").alias("revenue"))
    total = per_supplier.select(F.sum("revenue")).scalar()
    return (per_supplier.join(suppliers.select("supplier_id", "supplier_name"), "supplier_id")
            .select("supplier_id", "supplier_name", F.col("revenue").cast(REVENUE).alias("revenue"),
                    (F.col("revenue").cast("double") / total.cast("double")).alias("share")))


def customer_rfm_scores(sale: DataFrame, customers: DataFrame,
                        as_of: str = "2025-01-01") -> DataFrame:
    measures = (sale.join(customers.select("customer_id"), "customer_id", "left_semi")
                .groupBy("customer_id")
                .agg(F.datediff(F.lit(as_of).cast("date"), F.max("date")).alias("recency_days"),
                     F.countDistinct("order_id").alias("frequency"),
                     F.sum("amount").cast(REVENUE).alias("monetary")))
    # One row per customer, ranked three times: materialise it once.
    measures = cut_lineage(measures)
    n = measures.select(F.count(F.lit(1))).scalar()

    def score(order, name):
        placed = with_positions(measures, [order, F.col("customer_id")], "_p")
        return placed.select("customer_id", (
            F.lit(1) + F.floor(F.lit(5) * (F.col("_p") - 1) / n)).cast("int").alias(name))

    # Worst first: longest since the last sale, fewest orders, least revenue.
    r = score(F.col("recency_days").desc(), "r_score")
    f = score(F.col("frequency").asc(), "f_score")
    m = score(F.col("monetary").asc(), "m_score")
    return (measures.join(r, "customer_id").join(f, "customer_id").join(m, "customer_id")
            .select("customer_id", F.col("recency_days").cast("int").alias("recency_days"),
                    "frequency", "monetary", "r_score", "f_score", "m_score"))


# Age bands by whole years completed on the day of the sale.
AGE_BANDS = (("under 25", 25), ("25-34", 35), ("35-44", 45), ("45-54", 55), ("55-64", 65))
OLDEST_BAND = "65+"
UNKNOWN_BAND = "unknown"


def age_band(age: Column) -> Column:
    band = F.when(age.isNull(), UNKNOWN_BAND)
    for label, below in AGE_BANDS:
        band = band.when(age < below, label)
    return band.otherwise(OLDEST_BAND)


def revenue_by_age_band(sale: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue per age band on the day of sale, and distinct known customers per band.

    Sales are first summed per (customer, day), so the join to customers
    sees one row per customer and day however many lines a busy customer
    (the walk-in account) has.
    """
    daily = sale.groupBy("customer_id", "date").agg(F.sum("amount").alias("amount"))
    born = customers.select("customer_id", "birth_date")
    aged = daily.join(born, "customer_id", "left").withColumn(
        "age_band", age_band(completed_years("birth_date", "date")))
    return (aged.groupBy("age_band")
            .agg(F.sum("amount").cast(REVENUE).alias("revenue"),
                 F.countDistinct(F.when(F.col("age_band") != UNKNOWN_BAND, F.col("customer_id")))
                 .alias("customers")))


def stock_shortfall(sold_in_year: DataFrame, products: DataFrame) -> DataFrame:
    sold = sold_in_year.select("product_id", F.col("units").cast("long").alias("units_sold"))
    return (sold.join(products.select("product_id", "product_name", "available_quantity"),
                      "product_id")
            .filter(F.col("available_quantity") < F.col("units_sold"))
            .select("product_id", "product_name", "units_sold", "available_quantity",
                    (F.col("units_sold") - F.col("available_quantity")).alias("shortfall")))


def monthly_cohort_retention(sale: DataFrame, customers: DataFrame) -> DataFrame:
    active = (sale.join(customers.select("customer_id"), "customer_id", "left_semi")
              .select("customer_id", F.trunc("date", "month").alias("month"))
              .distinct())
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (active.join(first, "customer_id")
            .withColumn("months_since",
                        F.months_between("month", "cohort_month").cast("int"))
            .groupBy("cohort_month", "months_since")
            .agg(F.count(F.lit(1)).alias("active_customers"))
            .join(sizes, "cohort_month")
            .select("cohort_month", "months_since", "active_customers", "cohort_size",
                    (F.col("active_customers") / F.col("cohort_size")).alias("retention")))


def baskets(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """The distinct products of each order, of lines that count as sales."""
    bought = lines.filter(F.col("quantity") > 0).select("order_id", "product_id").distinct()
    return (bought.join(orders.select("order_id"), "order_id", "left_semi")
            .join(products.filter(F.col("price") > 0).select("product_id"), "product_id",
                  "left_semi"))


def basket_product_pairs(baskets: DataFrame, min_orders: int = 5) -> DataFrame:
    """Pairs of products in at least ``min_orders`` common orders.

    Products in fewer than ``min_orders`` orders cannot be in such a pair, so
    they are pruned before the self-join; each order contributes each distinct
    product once. A very large basket makes one skewed join partition, which
    adaptive execution splits.
    """
    frequent = (baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
                .filter(F.col("n") >= min_orders).select("product_id"))
    kept = baskets.join(frequent, "product_id", "left_semi")
    a = kept.select("order_id", F.col("product_id").alias("product_a"))
    b = kept.select("order_id", F.col("product_id").alias("product_b"))
    return (a.join(b, "order_id").filter(F.col("product_a") < F.col("product_b"))
            .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
            .filter(F.col("orders") >= min_orders))


def daily_units_on_rent(counted: DataFrame) -> DataFrame:
    """Units of each product out on each day, from start/return change points.

    Each line adds its quantity on its start day and removes it on its return
    day. Deltas are summed per (product, day) before the per-product running
    sum, so a product's window holds at most one row per calendar day however
    many rentals it has; only the final expansion emits one row per day.
    """
    deltas = counted.select("product_id", F.col("rental_date").alias("day"),
                            F.col("quantity").cast("long").alias("delta")).unionByName(
        counted.select("product_id", F.col("return_date").alias("day"),
                       (-F.col("quantity").cast("long")).alias("delta")))
    points = deltas.groupBy("product_id", "day").agg(F.sum("delta").alias("delta"))
    w = Window.partitionBy("product_id").orderBy("day")
    level = (points.withColumn("units", F.sum("delta").over(w.rowsBetween(
        Window.unboundedPreceding, 0)))
        .withColumn("until", F.lead("day").over(w)))
    spans = level.filter((F.col("units") > 0) & F.col("until").isNotNull())
    return spans.select(
        F.explode(F.sequence(F.col("day"), F.date_sub(F.col("until"), 1))).alias("day"),
        "product_id", "units")


def reconcile_sales_to_orders(order_totals: DataFrame, facts: DataFrame) -> DataFrame:
    """Per date: order totals vs. what reached the sales facts.

    ``order_totals`` has order_date and total_price; ``facts`` has date and
    total_price.
    """
    # Orders without a total (no priced lines) do not make a date appear.
    o = (order_totals.filter(F.col("total_price").isNotNull())
         .groupBy(F.col("order_date").alias("date"))
         .agg(F.sum("total_price").alias("order_total")))
    f = facts.groupBy("date").agg(F.sum("total_price").alias("fact_total"))
    zero = F.lit(0).cast(REVENUE)
    joined = o.join(f, "date", "full")
    ot = F.coalesce(F.col("order_total").cast(REVENUE), zero)
    ft = F.coalesce(F.col("fact_total").cast(REVENUE), zero)
    return joined.select("date", ot.alias("order_total"), ft.alias("fact_total"),
                         (ot - ft).cast(REVENUE).alias("difference"))
