"""A stored warehouse brought in line with other operational tables, on a tiny made-up shop."""

from __future__ import annotations

import tempfile
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loam.plans import corrections as C
from loam.plans.refresh import refresh
from loam.plans.store import WarehouseStore
from loam.tables import FEEDS
from test_corrections import LINES, contents, shop


def named_facts(spark, warehouse):
    """Sales facts with the names that their keys lead to."""
    store = WarehouseStore(spark, warehouse)
    return sorted(map(tuple, store.visible("fact_sales")
                      .join(store.visible("dim_customer"), "customer_key", "left")
                      .join(store.visible("dim_product"), "product_id", "left")
                      .join(store.visible("dim_date"), "date_key", "left")
                      .select("order_detail_id", "email", "product_name", "price", "date",
                              "quantity", "total_price").collect()), key=repr)


def new_warehouse(spark, t):
    warehouse = f"{tempfile.mkdtemp(prefix='loam-resync-')}/{uuid.uuid4().hex}"
    refresh(spark, t, warehouse)
    return warehouse


@pytest.fixture()
def before_and_after(spark):
    """The second state lacks customer 2, prices basil anew and has one more customer and line."""
    t = shop(spark, LINES)
    first = t["shop_customers"].first()
    more = spark.createDataFrame([(0, *first[1:3], "new@x.org", *first[4:])],
                                 FEEDS["shop_customers"].schema)
    order = spark.createDataFrame([(9, 0, t["shop_orders"].first()["order_date"], None)],
                                  FEEDS["shop_orders"].schema)
    line = spark.createDataFrame([(9, 9, 1, 7)], FEEDS["shop_order_lines"].schema)
    price = F.when(F.col("product_id") == 1, F.lit(Decimal("9.00"))).otherwise(F.col("price"))
    return t, t | {
        "shop_customers": t["shop_customers"].filter("customer_id <> 2").union(more),
        "shop_products": t["shop_products"].withColumn("price", price.cast("decimal(10,2)")),
        "shop_orders": t["shop_orders"].union(order),
        "shop_order_lines": t["shop_order_lines"].union(line)}


def test_resync_gives_a_rebuild_and_keeps_keys(spark, before_and_after):
    old, new = before_and_after
    warehouse, rebuilt = new_warehouse(spark, old), new_warehouse(spark, new)
    keys = {r.email: r.customer_key for r in
            WarehouseStore(spark, warehouse).visible("dim_customer").collect()}
    mint = [f for f in contents(spark, warehouse)["fact_sales"] if f[4] == 4]
    report = {r.table_name: tuple(r)[1:] for r in C.resync(spark, new, warehouse).collect()}
    assert report["dim_customer"] == (4, 1, 1, 4)
    assert report["dim_product"] == (2, 1, 1, 2)
    assert report["dim_date"][1:3] == (0, 0)
    assert named_facts(spark, warehouse) == named_facts(spark, rebuilt)
    now = {r.email: r.customer_key for r in
           WarehouseStore(spark, warehouse).visible("dim_customer").collect()}
    assert all(now[email] == keys[email] for email in set(now) & set(keys))
    assert len(set(now.values()) | set(keys.values())) == 5
    assert [f for f in contents(spark, warehouse)["fact_sales"] if f[4] == 4] == mint
    again = C.resync(spark, new, warehouse)
    assert again.filter("rows_deleted + rows_added > 0").isEmpty()


def test_facts_are_rebuilt_under_the_stored_dimension_keys(spark, before_and_after, monkeypatch):
    old, new = before_and_after
    warehouse, loaded = new_warehouse(spark, old), {}
    append = C.append_tables

    def seen(*args):
        loaded.update(append(*args))
        return loaded

    monkeypatch.setattr(C, "append_tables", seen)
    stored = {r.order_detail_id: r.customer_key for r in
              WarehouseStore(spark, warehouse).visible("fact_sales").collect()}
    C.resync(spark, new, warehouse)
    rebuilt = {r.order_detail_id: r.customer_key for r in loaded["fact_sales"].collect()}
    assert set(stored) & set(rebuilt)
    assert all(rebuilt[line] == stored[line] for line in set(stored) & set(rebuilt))


def test_resync_stopped_midway_changes_nothing(spark, before_and_after, monkeypatch):
    old, new = before_and_after
    warehouse = new_warehouse(spark, old)
    before = contents(spark, warehouse)
    remove = WarehouseStore.remove

    def fails(store, table, run, rows):
        if table == "fact_sales":
            raise OSError("disk lost")
        return remove(store, table, run, rows)

    monkeypatch.setattr(WarehouseStore, "remove", fails)
    with pytest.raises(OSError):
        C.resync(spark, new, warehouse)
    assert contents(spark, warehouse) == before


def test_resync_refuses_to_undo_a_merge(spark, before_and_after):
    old, new = before_and_after
    warehouse = new_warehouse(spark, old)
    C.merge_customers(spark, warehouse)
    with pytest.raises(ValueError, match="merged"):
        C.resync(spark, new, warehouse)
