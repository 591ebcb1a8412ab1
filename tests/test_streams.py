"""Streams against small made-up feeds: late orders, late and repeated changes, cut-short batches."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from loam.operators.history import build_history
from loam.streaming import history as SH
from loam.streaming import sales as SS
from loam.tables import FEEDS


def _land(spark, rows, name, folder):
    spark.createDataFrame(rows, FEEDS[name].schema).coalesce(1).write.mode("append").parquet(folder)


def test_late_orders_are_dropped_and_last_days_kept(spark, tmp_path):
    day, seen = dt.date, dt.datetime(2020, 3, 1)
    batches = [[(1, 1, day(2020, 1, 20), seen), (2, 1, day(2020, 1, 31), seen)],
               # Late by three weeks; within the week; a new day.
               [(3, 1, day(2020, 1, 10), seen), (4, 1, day(2020, 1, 31), seen),
                (5, 1, day(2020, 2, 20), seen)],
               [(6, 1, day(2020, 2, 1), seen), (7, 1, day(2020, 2, 19), seen)]]
    amounts = spark.createDataFrame([(i, Decimal(i), 1) for i in range(1, 8)],
                                    "order_id long, revenue decimal(20,2), lines long")
    folder, sink = str(tmp_path / "orders"), str(tmp_path / "daily")
    for rows in batches:
        _land(spark, rows, "shop_orders", folder)
    orders = SS.read_feed_stream(spark, folder, "shop_orders", 1)
    SS.start_daily_revenue_watermarked(orders, amounts, sink,
                                       str(tmp_path / "checkpoint")).awaitTermination()
    got = {r.date: (int(r.revenue), r.lines) for r in SS.latest_daily_revenue(spark, sink).collect()}
    assert got == {day(2020, 1, 20): (1, 1), day(2020, 1, 31): (6, 2),
                   day(2020, 2, 19): (7, 1), day(2020, 2, 20): (5, 1)}


def test_history_stream_survives_a_batch_cut_short(spark, tmp_path):
    products = spark.createDataFrame(
        [(1, "Fern", 1, 1, Decimal("2.00"), 5, "a"), (2, "Moss", 1, 1, Decimal("3.00"), 5, "b")],
        FEEDS["shop_products"].schema)

    def change(i, product, month, price):
        values = {"change_id": i, "product_id": product, "changed_at": dt.datetime(2024, month, 1),
                  "product_name": "Fern" if product == 1 else "Moss", "category_id": 1,
                  "supplier_id": 1, "price": Decimal(price), "available_quantity": 5,
                  "description": "a" if product == 1 else "b"}
        return tuple(values.get(c) for c in FEEDS["shop_product_changes"].names)

    first = [change(1, 1, 5, 4), change(2, 2, 5, 6)]
    second = [change(3, 1, 3, 9), change(1, 1, 5, 4)]  # a late change and one delivered again
    folder, history, log, checkpoint = (str(tmp_path / n) for n in "abcd")
    SH.initial_history(products, history)

    def run():
        feed = SS.read_feed_stream(spark, folder, "shop_product_changes", 1)
        SH.start_product_history(feed, products, history, log, checkpoint, 4).awaitTermination()

    _land(spark, first, "shop_product_changes", folder)
    run()
    # The next batch had begun to write when it was stopped.
    spark.read.parquet(f"{history}/batch_id=0").limit(1).write.parquet(f"{history}/batch_id=1")
    _land(spark, second, "shop_product_changes", folder)
    run()
    want = build_history(products, spark.createDataFrame(
        first + second, FEEDS["shop_product_changes"].schema)).drop("product_history_id")
    got = SH.read_history(spark, history).select(*want.columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert want.count() == 5


def test_daily_totals_keep_few_state_partitions(spark, tmp_path):
    _land(spark, [(1, 1, dt.date(2020, 1, 20), dt.datetime(2020, 3, 1))], "shop_orders",
          str(tmp_path / "orders"))
    amounts = spark.createDataFrame([(1, Decimal(5), 1)],
                                    "order_id long, revenue decimal(20,2), lines long")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "9")
    try:
        orders = SS.read_feed_stream(spark, str(tmp_path / "orders"), "shop_orders", 1)
        SS.start_daily_revenue_watermarked(orders, amounts, str(tmp_path / "daily"),
                                           str(tmp_path / "checkpoint")).awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "9"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    state = [p for p in (tmp_path / "checkpoint/state/0").iterdir() if p.name.isdigit()]
    assert 1 <= len(state) <= 4
    assert SS.latest_daily_revenue(spark, str(tmp_path / "daily")).count() == 1
