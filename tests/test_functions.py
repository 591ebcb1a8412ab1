"""Scalar rules on hand-built rows, including the awkward ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loam.functions.scalar import completed_years, email_is_valid, money, period_days, \
    valid_period
from loam.operators import cleansing as C
from loam.operators.relational import delete_where


# Made-up addresses, several deliberately malformed.
@pytest.mark.parametrize("email,ok", [
    ("A@B.CO", True), ("someone.else+tag@mail.example.org", True), ("a@b.c", False),
    ("a b@c.de", False), ("valid@example.com\n", False), (" pad@example.com ", False),
    ("no-at.example.com", False), ("x at example.com", False), ("UPPER@EXAMPLE.COM", True),
])
def test_email_rule(spark, email, ok):
    got = spark.createDataFrame([(email,)], "email string") \
        .select(email_is_valid("email").alias("v")).first()["v"]
    assert got is ok


def test_email_rule_ignores_case(spark):
    rows = spark.createDataFrame([("Mixed.Case@Example.Org",), ("bad@x.y",)], "email string")
    a = rows.select(email_is_valid("email")).collect()
    b = rows.select(email_is_valid(F.upper("email"))).collect()
    assert a == b


def test_null_predicate_keeps_row(spark):
    rows = spark.createDataFrame([(1, None), (2, 0), (3, -1)], "id int, stock int")
    kept = delete_where(rows, F.col("stock") < 0)
    assert sorted(r.id for r in kept.collect()) == [1, 2]


def test_cleansing_edges(spark):
    products = spark.createDataFrame(
        [(1, Decimal("0.00"), 5), (2, Decimal("1.00"), 0), (3, Decimal("1.00"), None),
         (4, Decimal("-2.00"), -1)], "product_id long, price decimal(10,2), available_quantity int")
    assert [r.product_id for r in C.clean(products, "R3").orderBy("product_id").collect()] == [2, 3]
    assert [r.product_id for r in C.clean(products, "R4").orderBy("product_id").collect()] == \
        [1, 2, 3]
    customers = spark.createDataFrame(
        [(1, dt.date(1945, 1, 1)), (2, dt.date(1944, 12, 31)), (3, None)],
        "customer_id long, birth_date date")
    assert [r.customer_id for r in C.clean(customers, "R9").orderBy("customer_id").collect()] \
        == [1, 3]


def test_period_functions(spark):
    rows = spark.createDataFrame(
        [(dt.date(2020, 1, 1), dt.date(2020, 1, 1)), (dt.date(2020, 1, 5), dt.date(2020, 1, 1)),
         (None, dt.date(2020, 1, 1)), (dt.date(2018, 2, 22), dt.date(2018, 9, 23))],
        "a date, b date")
    got = rows.select(valid_period("a", "b").alias("v"), period_days("a", "b").alias("d")).collect()
    assert [(r.v, r.d) for r in got] == [(False, 0), (False, -4), (False, None), (True, 213)]


def test_money_overflow_raises(spark):
    rows = spark.createDataFrame([(Decimal("10000000.00"), 10)], "p decimal(10,2), q int")
    with pytest.raises(Exception):
        rows.select(money("p", "q")).collect()


def test_completed_years_on_birthdays(spark):
    rows = spark.createDataFrame(
        [(dt.date(2000, 2, 29), dt.date(2025, 2, 28)), (dt.date(2000, 2, 29), dt.date(2025, 3, 1)),
         (dt.date(1990, 6, 15), dt.date(2015, 6, 15))], "b date, d date")
    assert [r.a for r in rows.select(completed_years("b", "d").alias("a")).collect()] == \
        [24, 25, 25]


def test_sql_functions(spark):
    from loam.functions.sql import register_sql_functions

    register_sql_functions(spark)
    register_sql_functions(spark)  # repeatable
    row = spark.sql("SELECT validate_rental_dates(DATE'2020-01-01', DATE'2020-01-03') AS v, "
                    "validate_rental_dates(NULL, DATE'2020-01-03') AS n, "
                    "calculate_rental_days(DATE'2020-01-05', DATE'2020-01-01') AS d").first()
    assert (row.v, row.n, row.d) == (True, False, -4)
