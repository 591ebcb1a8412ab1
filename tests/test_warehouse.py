"""Warehouse loads on tiny made-up feeds: skip rule, versions, prices, repeat runs."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loam.operators import history as H
from loam.operators import warehouse as W
from loam.plans.refresh import WarehouseStore, apply_product_changes, recover_sales, refresh
from loam.tables import FEEDS

D = dt.date
TS = dt.datetime(2024, 1, 1)


def _feeds(spark, orders, lines, price="2.50"):
    # Made-up shop: two customers, one supplier, one category, two products.
    rows = {
        "shop_customers": [(1, "Ann", "Lee", "ann@x.org", "555 0001", D(1980, 1, 1), "1 Rd", None),
                           (2, "Bo", "Ng", "bo@x.org", "555 0002", D(1981, 1, 1), "2 Rd", None)],
        "shop_suppliers": [(1, "Roots", "555 9000", "roots@x.org", "9 Way", "Town", "Land")],
        "shop_categories": [(1, "seeds")],
        "shop_products": [(1, "Basil seeds", 1, 1, Decimal(price), 10, None),
                          (2, "Mint seeds", 1, 1, Decimal("1.00"), 10, "fresh")],
        "shop_orders": orders,
        "shop_order_lines": lines,
        "shop_rentals": [],
        "shop_rental_lines": [],
    }
    return {n: spark.createDataFrame(r, FEEDS[n].schema) for n, r in rows.items()}


def _facts(spark, wh):
    store = WarehouseStore(spark, wh)
    return W.describe_sales(store.visible("fact_sales"), store.visible("dim_customer"),
                            store.visible("dim_product"), store.visible("dim_date"))


def _wh():
    return f"{tempfile.mkdtemp(prefix='loam-wh-')}/{uuid.uuid4().hex}"


def test_fact_skip_rule_across_batches(spark):
    orders = [(1, 1, D(2024, 5, 1), TS), (2, 1, D(2024, 5, 1), TS)]
    first = [(1, 1, 1, 2), (2, 1, 1, 2)]           # two equal lines in one batch
    later = first + [(3, 2, 1, 5)]                   # same customer, product, date later
    wh = _wh()
    refresh(spark, _feeds(spark, orders[:1], first), wh).collect()
    refresh(spark, _feeds(spark, orders, later), wh).collect()
    facts = _facts(spark, wh).collect()
    assert sorted(r.quantity for r in facts) == [2, 2]


def test_old_facts_keep_their_price(spark):
    orders = [(1, 1, D(2024, 5, 1), TS), (2, 2, D(2024, 6, 1), TS)]
    wh = _wh()
    refresh(spark, _feeds(spark, orders[:1], [(1, 1, 1, 2)]), wh).collect()
    refresh(spark, _feeds(spark, orders, [(1, 1, 1, 2), (2, 2, 1, 2)], price="3.00"),
            wh).collect()
    got = sorted((r.date, r.total_price) for r in _facts(spark, wh).collect())
    assert got == [(D(2024, 5, 1), Decimal("5.00")), (D(2024, 6, 1), Decimal("6.00"))]


def test_a_product_with_two_versions_gives_one_fact(spark):
    t = _feeds(spark, [(1, 1, D(2024, 5, 1), TS)], [(1, 1, 1, 2)])
    dims = W.build_dimensions(t)
    changed = H.edit_current(dims["dim_product"], F.col("product_name") == "Basil seeds",
                             {"price": F.lit(Decimal("9.99"))}, "2024-03-01 00:00:00")
    facts = W.fact_lines_sales(t["shop_order_lines"], t["shop_orders"], t["shop_customers"],
                               t["shop_products"], dims["dim_customer"], changed,
                               dims["dim_date"])
    assert changed.count() == 3
    assert facts.count() == 1


def test_lines_get_their_names_as_they_are_resolved(spark):
    t = _feeds(spark, [(1, 1, D(2024, 5, 1), TS)], [(1, 1, 1, 2), (2, 1, 2, 3)])
    dims = W.build_dimensions(t)
    dims["dim_product"] = H.edit_current(
        dims["dim_product"], F.col("product_name") == "Basil seeds",
        {"product_name": F.lit("Sweet basil")}, "2024-03-01 00:00:00")
    three = dims["dim_customer"], dims["dim_product"], dims["dim_date"]
    args = (t["shop_order_lines"], t["shop_orders"], t["shop_customers"], t["shop_products"],
            *three)
    columns = ["order_detail_id", "customer_email", "product_name", "date", "total_price"]
    named = W.fact_lines_sales(*args, named=True).select(columns).collect()
    assert sorted(named) == sorted(
        W.describe_sales(W.fact_lines_sales(*args), *three).select(columns).collect())
    assert "Sweet basil" in {r.product_name for r in named}


def test_repeat_refresh_adds_nothing(spark):
    t = _feeds(spark, [(1, 1, D(2024, 5, 1), TS)], [(1, 1, 1, 2)])
    wh = _wh()
    first = {r.table_name: r.rows_added for r in refresh(spark, t, wh).collect()}
    again = {r.table_name: r.rows_added for r in refresh(spark, t, wh).collect()}
    assert first["fact_sales"] == 1 and first["dim_customer"] == 2
    assert set(again.values()) == {0}


def test_history_on_the_stored_dimension_survives_swapped_names(spark):
    t = _feeds(spark, [(1, 1, D(2024, 5, 1), TS)], [(1, 1, 1, 2), (2, 1, 2, 3)])
    # Made-up changes: the two products swap names, and one names no product.
    changes = spark.createDataFrame(
        [(1, 1, dt.datetime(2024, 6, 1), "Mint seeds", 1, 1, Decimal("2.50"), 10, None),
         (2, 2, dt.datetime(2024, 6, 1), "Basil seeds", 1, 99, Decimal("1.00"), 10, "fresh"),
         (3, 77, dt.datetime(2024, 6, 1), "Ghost", 1, 1, Decimal("1.00"), 1, None)],
        FEEDS["shop_product_changes"].schema)
    wh = _wh()
    refresh(spark, t, wh)
    apply_product_changes(spark, t, changes, wh)
    again = {r.table_name: r.rows_added for r in refresh(spark, t, wh).collect()}
    assert set(again.values()) == {0}
    rows = WarehouseStore(spark, wh).visible("dim_product").collect()
    assert len(rows) == 4 and len({r.product_history_id for r in rows}) == 4
    current = {r.product_id: (r.product_name, r.supplier_id) for r in rows if r.current_flag}
    closed = {r.product_id: r.product_name for r in rows if not r.current_flag}
    assert sorted(closed.values()) == ["Basil seeds", "Mint seeds"]
    assert all(current[p][0] != name for p, name in closed.items())
    assert {s for name, s in current.values() if name == "Basil seeds"} == {None}


def test_skipped_purchases_are_recovered_once(spark):
    orders = [(1, 1, D(2024, 5, 1), TS), (2, 1, D(2024, 5, 1), dt.datetime(2024, 2, 1))]
    lines = [(1, 1, 1, 2), (2, 2, 1, 5)]            # same customer, product and date
    wh = _wh()
    refresh(spark, _feeds(spark, orders[:1], lines[:1]), wh)
    t = _feeds(spark, orders, lines)
    refresh(spark, t, wh)
    assert [r.quantity for r in _facts(spark, wh).collect()] == [2]
    got = sorted(map(tuple, recover_sales(spark, t, wh).collect()))
    assert got == [(D(2024, 1, 1), 1, 0, Decimal("0.00")), (D(2024, 2, 1), 0, 1, Decimal("12.50"))]
    assert sum(r.facts_recovered for r in recover_sales(spark, t, wh).collect()) == 0
    assert sorted(r.quantity for r in _facts(spark, wh).collect()) == [2, 5]


def test_only_lines_without_a_fact_are_resolved_to_recover_them(spark, monkeypatch):
    t = _feeds(spark, [(1, 1, D(2024, 5, 1), TS)], [(1, 1, 1, 2), (2, 1, 1, 3)])
    wh, resolved = _wh(), []
    refresh(spark, t | {"shop_order_lines": t["shop_order_lines"].filter("quantity = 2")}, wh)
    resolve = W.fact_lines_sales

    def seen(lines, *args, **kwargs):
        resolved.extend(r.order_detail_id for r in lines.collect())
        return resolve(lines, *args, **kwargs)

    monkeypatch.setattr(W, "fact_lines_sales", seen)
    assert recover_sales(spark, t, wh).first().facts_recovered == 1
    assert resolved == [2]
