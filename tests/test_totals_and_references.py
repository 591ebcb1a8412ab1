"""Order totals kept from differences, references found by value, CSV files without keys."""

from __future__ import annotations

import tempfile
from decimal import Decimal

import pytest

from loam.operators.discovery import discover_references
from loam.operators.relational import signed_differences
from loam.plans import totals as T

LINES = "order_detail_id long, order_id long, product_id long, quantity int"


def state(spark, orders, lines, prices):
    return {"shop_orders": spark.createDataFrame([(o,) for o in orders], "order_id long"),
            "shop_order_lines": spark.createDataFrame(lines, LINES),
            "shop_products": spark.createDataFrame(
                [(p, Decimal(price)) for p, price in prices.items()],
                "product_id long, price decimal(10,2)")}


@pytest.fixture
def states(spark):
    old = state(spark, [1, 2, 3, 4], [
        (1, 1, 10, 2), (2, 1, 11, 1), (3, 2, 10, 1), (4, 3, 11, 5), (5, 3, 11, 5), (6, None, 10, 1)],
        {10: "1.50", 11: "2.00"})
    # Order 1 is repriced, 2 loses its only line, 3 loses one of two equal lines, 5 is new.
    new = state(spark, [1, 2, 3, 4, 5], [
        (1, 1, 10, 2), (2, 1, 11, 1), (4, 3, 11, 5), (7, 5, 12, 3), (8, 4, 99, 1)],
        {10: "1.75", 11: "2.00", 12: "0.10"})
    return old, new


def test_totals_follow_lines_and_prices(spark, states):
    rows = {r.order_id: tuple(r)[1:] for r in T.maintain_order_totals(spark, *states).collect()}
    assert rows == {1: (Decimal("5.00"), Decimal("5.50"), True),
                    2: (Decimal("1.50"), None, True),
                    3: (Decimal("20.00"), Decimal("10.00"), True),
                    4: (None, None, False),
                    5: (None, Decimal("0.30"), True)}


def test_a_batch_counts_once_and_writes_only_what_it_touches(spark, states):
    old, new = states
    folder = tempfile.mkdtemp()
    nothing = {name: df.limit(0) for name, df in old.items()}
    assert T.apply_differences(spark, folder, "a", T.amount_differences(nothing, old))
    changes = T.amount_differences(old, new)
    # A run that stopped before its marker leaves files that don't count.
    changes.selectExpr("order_id", "lines", "amount", "9L AS place") \
        .write.parquet(f"{folder}/totals/batch=b")
    before = sorted(map(tuple, T.stored_totals(spark, folder).collect()))
    assert before == [(1, 2, Decimal("5.00")), (2, 1, Decimal("1.50")), (3, 2, Decimal("20.00"))]
    assert T.apply_differences(spark, folder, "b", changes)
    after = sorted(map(tuple, T.stored_totals(spark, folder).collect()))
    assert after == [(1, 2, Decimal("5.50")), (2, 0, Decimal("0.00")), (3, 1, Decimal("10.00")),
                     (5, 1, Decimal("0.30"))]
    assert not T.apply_differences(spark, folder, "b", changes)
    assert sorted(map(tuple, T.stored_totals(spark, folder).collect())) == after
    assert T.amount_differences(new, new).count() == 0
    untouched = state(spark, [5], [*[tuple(r) for r in new["shop_order_lines"].collect()],
                                   (9, 5, 12, 1)], {10: "1.75", 11: "2.00", 12: "0.10"})
    T.apply_differences(spark, folder, "c", T.amount_differences(new, untouched))
    assert [r.order_id for r in spark.read.parquet(f"{folder}/totals/batch=c").collect()] == [5]


def test_differences_count_copies_and_nulls(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x")], "k int, v string")
    b = spark.createDataFrame([(1, None), (2, "x"), (3, "y"), (3, "y")], "k int, v string")
    assert sorted(map(tuple, signed_differences(a, b, ["k", "v"]).collect())) == \
        [(1, None, -1), (3, "y", 2)]


def test_references_are_told_by_values(spark):
    parent = spark.createDataFrame([(i, f"n{i}") for i in range(1, 41)], "a long, name string")
    other = spark.createDataFrame([(i,) for i in range(1, 400)], "b long")
    # The last row stands twice and counts once; 39 of 40 values are found in the parent.
    child = spark.createDataFrame(
        [(i, i % 20 + 1, None, "t") for i in range(39)] + [(50, 777, 5, "t"), (50, 777, 5, "t")],
        "c long, ref long, mostly_null long, t string")
    empty = spark.createDataFrame([], "e long")
    found = discover_references({"p": parent, "o": other, "c": child, "none": empty})
    rows = {(r.column_name, r.key_table): tuple(r)[4:] for r in found.collect()}
    assert rows == {("ref", "p"): (40, 1, 20 / 40, 1), ("ref", "o"): (40, 1, 20 / 399, 2),
                    ("mostly_null", "p"): (1, 0, 1 / 40, 1), ("mostly_null", "o"): (1, 0, 1 / 399, 2)}
    assert discover_references({"p": parent, "c": child}, 0.99).count() == 1


# A made-up shop's files: no keys, line breaks inside quotes, references by place.
FILES = {
    "shop_customers": ['Ann,Lee,"not a mail",1,1980-01-01,"1 Road",',
                       'Bo,"O""Neil",bo@example.org,2,,"line\nbreak",01234',
                       'Cy,Fay,cy@example.org,3,1990-01-01,"2 Road",'],
    "shop_suppliers": ["Sun,555,sun@example.org,Road 1,Town,Land"],
    "shop_categories": ['"a ""b""\nc"', "seeds"],
    "shop_products": ["Rose,2,1,2.50,7,", "Saw,0,1,3.00,1,"],
    "shop_orders": ["3,2020-05-01", "1,2020-05-02", ",2020-05-03"],
    "shop_order_lines": ["1,1,2", "2,1,9", "3,1,1", "0,1,1", "1,2,1"],
    "shop_rentals": ["2,2020-05-01,2020-05-04"],
    "shop_rental_lines": ["1,1,2"],
}
