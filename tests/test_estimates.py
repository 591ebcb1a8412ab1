"""Approximate and learned jobs, held to their stated accuracy."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from loam.operators import learning as L
from loam.plans import operational_jobs, reports
from loam.sources.feeds import read_feeds


def test_distinct_customers_within_five_percent(spark, odd):
    got = {(r.year, r.month): r.approx_customers
           for r in reports.approx_distinct_customers_by_month(spark, odd).collect()}
    orders = read_feeds(spark, odd, ["shop_orders"])["shop_orders"]
    exact = {(r.y, r.m): r.n for r in orders.filter(F.col("customer_id").isNotNull())
             .groupBy(F.year("order_date").alias("y"), F.month("order_date").alias("m"))
             .agg(F.countDistinct("customer_id").alias("n")).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_quantiles_within_one_percent_of_rank(spark, odd):
    totals = sorted(float(r.total_price) for r in operational_jobs.order_totals(spark, odd)
                    .filter(F.col("total_price").isNotNull()).collect())
    n = len(totals)
    for r in reports.approx_order_value_quantiles(spark, odd).collect():
        below = sum(1 for t in totals if t < r.value)
        upto = sum(1 for t in totals if t <= r.value)
        target = r.q * n
        assert below - 0.01 * n <= target <= upto + 0.01 * n


def test_category_model_holds_out_well(spark, medium):
    t = read_feeds(spark, medium, ["shop_products", "shop_categories"])
    labelled = L.labelled_products(t["shop_products"], t["shop_categories"])
    assert L.holdout_accuracy(labelled, seed=3) >= 0.85
    predicted = reports.predict_missing_category(spark, medium)
    known = {r.category_id for r in t["shop_categories"].collect()}
    assert {r.predicted_category_id for r in predicted.collect()} <= known


def test_forecast_is_exponential_smoothing(spark):
    alpha = 0.3
    d = dt.date
    rows = [(1, d(2024, 1, 1), 10), (1, d(2024, 3, 1), 4), (1, d(2024, 4, 1), 6),
            (2, d(2024, 4, 1), 5)]
    monthly = spark.createDataFrame(rows, "product_id long, month date, units long")
    got = {r.product_id: r.forecast_units for r in L.forecast_next_month(monthly, alpha).collect()}
    series = defaultdict(dict)
    for p, m, u in rows:
        series[p][m] = u
    months = [d(2024, k, 1) for k in range(1, 5)]
    want = {}
    for p, s in series.items():
        level = None
        for m in months:
            if level is None:
                if m in s:
                    level = float(s[m])
                continue
            level = alpha * s.get(m, 0) + (1 - alpha) * level
        want[p] = round(level, 3)
    assert got == want
