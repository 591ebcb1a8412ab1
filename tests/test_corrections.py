"""Erasing, merging and compacting a stored warehouse, on a tiny made-up shop."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from decimal import Decimal

import pytest

from loam.operators import warehouse as W
from loam.plans import corrections as C
from loam.plans.refresh import refresh
from loam.plans.store import WarehouseStore, new_run
from loam.tables import FEEDS, WAREHOUSE_ORDER

D = dt.date
TS = dt.datetime(2024, 1, 1)
NOTHING = "category_key long"


def shop(spark, lines, rentals=True):
    """Four made-up customers; the first, second and fourth share an email or a phone number."""
    rows = {
        "shop_customers": [(1, "Ann", "Lee", "ann@x.org", "555 000 01", D(1980, 1, 1), "1 Rd", None),
                           (2, "Ann", "Lee", "ANN@x.org", "555 000 02", D(1980, 1, 1), "1 Rd", None),
                           (3, "Bo", "Ng", "bo@x.org", "555 000 03", D(1981, 1, 1), "2 Rd", None),
                           (4, "A.", "Lee", "lee@x.org", "(555) 00002", D(1980, 1, 1), "1 Rd", None)],
        "shop_suppliers": [(1, "Roots", "555 9000", "roots@x.org", "9 Way", "Town", "Land")],
        "shop_categories": [(1, "seeds"), (2, "Seeds ")],
        "shop_products": [(1, "Basil seeds", 1, 1, Decimal("2.50"), 10, None),
                          (2, "Mint seeds", 2, 1, Decimal("1.00"), 10, "fresh")],
        "shop_orders": [(k, k, D(2018 + k, 5, 1), TS) for k in (1, 2, 3, 4)],
        "shop_order_lines": lines,
        "shop_rentals": [(1, 3, D(2019, 1, 1), D(2019, 1, 3), TS)] if rentals else [],
        "shop_rental_lines": [(1, 1, 2, 4)] if rentals else [],
    }
    return {n: spark.createDataFrame(r, FEEDS[n].schema) for n, r in rows.items()}


LINES = [(1, 1, 1, 2), (2, 1, 1, 2), (3, 2, 2, 3), (4, 3, 2, 5), (5, 4, 1, 1)]


@pytest.fixture()
def loaded(spark):
    warehouse = f"{tempfile.mkdtemp(prefix='loam-wh-')}/{uuid.uuid4().hex}"
    t = shop(spark, LINES)
    refresh(spark, t, warehouse)
    return t, warehouse


def contents(spark, warehouse):
    store = WarehouseStore(spark, warehouse)
    return {t: sorted(map(tuple, store.visible(t).collect()), key=repr) for t in WAREHOUSE_ORDER}


def added(spark, t, warehouse):
    return {r.table_name: r.rows_added for r in refresh(spark, t, warehouse).collect()
            if r.rows_added}


def keys(spark, warehouse, *emails):
    return WarehouseStore(spark, warehouse).visible("dim_customer").filter(
        W.F.col("email").isin(*emails)).select("customer_key")


def test_an_erased_customer_goes_with_all_facts_for_good(spark, loaded):
    t, warehouse = loaded
    store = WarehouseStore(spark, warehouse)
    report = {r.table_name: tuple(r)[1:] for r in C.erase(
        spark, warehouse, keys(spark, warehouse, "bo@x.org"),
        C.misnamed_categories(store)).collect()}
    assert report["dim_customer"] == (4, 1, 0, None)
    assert report["dim_category"] == (2, 1, 0, None)
    assert report["dim_product"] == (2, 0, 1, None)
    assert report["fact_sales"] == (5, 1, 0, Decimal("5.00"))
    assert report["fact_rental"] == (1, 1, 0, Decimal("8.00"))
    after = contents(spark, warehouse)
    assert {r[2]: r[3] for r in after["dim_product"]}["Mint seeds"] is None
    assert len({r[0] for r in after["dim_product"]}) == 2
    assert added(spark, t, warehouse) == {}
    assert contents(spark, warehouse) == after


def test_erasing_looks_for_facts_by_few_columns(spark, loaded, monkeypatch):
    _, warehouse = loaded
    searched, remove = {}, WarehouseStore.remove
    monkeypatch.setattr(WarehouseStore, "remove", lambda store, table, run, rows: searched.update(
        {table: set(rows.columns)}) or remove(store, table, run, rows))
    C.erase(spark, warehouse, keys(spark, warehouse, "bo@x.org"), spark.createDataFrame([], NOTHING))
    assert searched["fact_sales"] == {"load_run", "sales_id", "customer_key", "total_price"}
    assert searched["dim_customer"] == {"load_run", "customer_key", "email"}


def test_only_customers_with_old_facts_alone_are_inactive(spark, loaded):
    _, warehouse = loaded
    store = WarehouseStore(spark, warehouse)
    found = C.customers_inactive_since(store, "2020-01-01").join(
        store.visible("dim_customer"), "customer_key")
    assert [r.email for r in found.collect()] == ["ann@x.org"]


def test_nothing_changes_before_the_commit(spark, loaded, monkeypatch):
    t, warehouse = loaded
    before = contents(spark, warehouse)

    def stop(self, run):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(WarehouseStore, "commit", stop)
        for job in (lambda: C.erase(spark, warehouse, keys(spark, warehouse, "bo@x.org"),
                                    C.misnamed_categories(WarehouseStore(spark, warehouse))),
                    lambda: C.merge_customers(spark, warehouse),
                    lambda: C.compact(spark, warehouse)):
            with pytest.raises(KeyboardInterrupt):
                job()
    assert contents(spark, warehouse) == before
    assert added(spark, t, warehouse) == {}


def test_merged_customers_stay_merged(spark, loaded):
    t, warehouse = loaded
    rows = {r.email: tuple(r)[1:] for r in C.merge_customers(spark, warehouse).collect()}
    assert rows == {"ann@x.org": (3, 4, 0, Decimal("15.50")), "bo@x.org": (1, 1, 1, Decimal("13.00"))}
    assert added(spark, t, warehouse) == {}
    assert {r.email: r.rows_merged for r in C.merge_customers(spark, warehouse).collect()} == \
        {"ann@x.org": 1, "bo@x.org": 1}
    # A new purchase under a merged email belongs to the customer that stayed.
    later = shop(spark, [*LINES, (6, 4, 2, 7)])
    assert added(spark, later, warehouse) == {"fact_sales": 1}
    store = WarehouseStore(spark, warehouse)
    facts = store.visible("fact_sales").join(store.visible("dim_customer"), "customer_key")
    assert [r.email for r in facts.filter("quantity = 7").collect()] == ["ann@x.org"]


def test_an_erased_key_is_not_given_to_another_name(spark, loaded):
    """Merge two customers away, erase the one that stayed, add a new one: it gets no old facts."""
    t, warehouse = loaded
    C.merge_customers(spark, warehouse)
    C.erase(spark, warehouse, keys(spark, warehouse, "ann@x.org", "bo@x.org"),
            spark.createDataFrame([], NOTHING))
    fresh = spark.createDataFrame(
        [(9, "Cy", "Oz", "cy@x.org", "555 000 09", D(1990, 1, 1), "3 Rd", None)],
        FEEDS["shop_customers"].schema)
    t["shop_customers"] = t["shop_customers"].unionByName(fresh)
    assert added(spark, t, warehouse) == {"dim_customer": 1}


def test_compacting_keeps_rows_and_readers(spark, loaded):
    t, warehouse = loaded
    refresh(spark, shop(spark, [*LINES, (6, 3, 1, 9)]), warehouse)
    C.erase(spark, warehouse, keys(spark, warehouse, "bo@x.org"), spark.createDataFrame([], NOTHING))
    before = contents(spark, warehouse)
    reader = WarehouseStore(spark, warehouse)
    open_rows = {name: reader.visible(name) for name in WAREHOUSE_ORDER}
    report = C.compact(spark, warehouse).collect()
    assert all(r.files_after <= 1 <= r.files_before or r.files_before == 0 for r in report)
    assert contents(spark, warehouse) == before
    assert {n: sorted(map(tuple, df.collect()), key=repr) for n, df in open_rows.items()} == before
    assert WarehouseStore(spark, warehouse).superseded("dim_customer")
    assert added(spark, shop(spark, [*LINES, (6, 3, 1, 9)]), warehouse) == {}


def test_two_runs_that_rewrite_do_not_undo_each_other(spark, loaded):
    _, warehouse = loaded
    slow, run = WarehouseStore(spark, warehouse), new_run()
    slow.write_step("dim_customer", run, slow.visible("dim_customer"), replace=True)
    C.erase(spark, warehouse, keys(spark, warehouse, "bo@x.org"), spark.createDataFrame([], NOTHING))
    with pytest.raises(RuntimeError, match="changed by another run"):
        slow.commit(run)
    assert keys(spark, warehouse, "bo@x.org").isEmpty()
