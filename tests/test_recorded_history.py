"""Late changes: against a history rebuilt after every arrival, on random made-up feeds."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from loam.operators.history import build_history
from loam.operators.recorded_history import known_after, recorded_history
from loam.tables import FEEDS, TRACKED

DAY0 = dt.datetime(2024, 1, 1)


def made_up_feed(spark, seed, n=60):
    """Three products of few prices, so images repeat; dates fall on few hours of few days."""
    rng = random.Random(seed)
    products = [(p, f"P{p}", None, 1, Decimal("1.00"), 5, None) for p in (1, 2, 3)]
    changes = [(c, rng.choice([1, 1, 1, 2, 9]),
                DAY0 + dt.timedelta(days=rng.randrange(5), hours=rng.randrange(4)),
                "P1", None, 1, Decimal(rng.randrange(1, 4)), 5, rng.choice([None, ""]))
               for c in range(0, 3 * n, 3)]
    changes += changes[:5]  # delivered twice
    return (spark.createDataFrame(products, FEEDS["shop_products"].schema),
            spark.createDataFrame(changes, FEEDS["shop_product_changes"].schema))


def versions(df):
    return sorted(map(tuple, df.select("product_id", *TRACKED, "start_date", "end_date").collect()),
                  key=repr)


@pytest.mark.parametrize("seed", [1, 2])
def test_known_after_any_change_is_the_history_of_the_changes_so_far(spark, seed):
    products, changes = made_up_feed(spark, seed)
    recorded = recorded_history(products, changes).cache()
    for arrival in (None, 0, 31, 90, 177, 1000):
        so_far = changes.filter(f"change_id <= {-1 if arrival is None else arrival}")
        assert versions(known_after(recorded, arrival)) == versions(build_history(products, so_far))


def test_late_change_splits_a_closed_version_and_keeps_it_on_record(spark):
    products, changes = made_up_feed(spark, 1, n=0)
    fed = spark.createDataFrame(
        [(1, 1, dt.datetime(2024, 3, 1), "P1", None, 1, Decimal("3.00"), 5, None),
         (2, 1, dt.datetime(2024, 2, 1), "P1", None, 1, Decimal("2.00"), 5, None),
         (3, 1, dt.datetime(2023, 12, 31), "P1", None, 1, Decimal("9.00"), 5, None)], changes.schema)
    rows = recorded_history(products.filter("product_id = 1"), fed).orderBy("start_date", "revision")
    assert [(str(r.price), f"{r.start_date:%y-%m}", f"{r.end_date:%Y-%m}", r.recorded_from,
             r.recorded_to, r.revision) for r in rows.collect()] == [
        ("1.00", "23-12", "9999-12", None, 1, 1), ("1.00", "23-12", "2024-03", 1, 2, 2),
        ("1.00", "23-12", "2024-02", 2, None, 3), ("2.00", "24-02", "2024-03", 2, None, 1),
        ("3.00", "24-03", "9999-12", 1, None, 1)]


def test_no_products_give_no_history(spark):
    products, changes = made_up_feed(spark, 1)
    assert recorded_history(products.limit(0), changes).isEmpty()
