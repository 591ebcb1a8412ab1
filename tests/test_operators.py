"""Operators on small made-up tables, checked against brute force or hand results."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from loam.operators import history as H
from loam.operators import identity
from loam.operators import warehouse as W
from loam.operators.integrity import foreign_key_violations
from loam.operators.keys import assign_keys
from loam.operators.pricing import header_totals, order_line_price


def test_keys_are_dense_and_independent_of_partitioning(spark):
    ids = random.Random(3).sample(range(1, 10**9), 500)
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    a = {r.id: r.k for r in assign_keys(df.repartition(7), "k", ["id"], after=41).collect()}
    b = {r.id: r.k for r in assign_keys(df.coalesce(1), "k", ["id"], after=41).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(42, 542))
    assert [a[i] for i in sorted(ids)] == list(range(42, 542))


def test_header_without_lines_keeps_null_total(spark):
    orders = spark.createDataFrame([(1,), (2,)], "order_id long")
    lines = spark.createDataFrame([(1, Decimal("2.50")), (1, Decimal("1.00")), (None, Decimal("9"))],
                                  "order_id long, price decimal(10,2)")
    got = {r.order_id: r.total_price for r in header_totals(orders, lines, "order_id").collect()}
    assert got == {1: Decimal("3.50"), 2: None}


def test_supplier_selection_follows_id_order(spark):
    # Made-up contacts: 2 repeats 1's phone; 3 repeats 2's email only, so it
    # enters (2 was skipped); 4 repeats 3's email.
    rows = [(1, "p1", "a@x.org"), (2, "p1", "b@x.org"), (3, "p3", "b@x.org"),
            (4, "p4", "b@x.org"), (5, "p5", "e@x.org")]
    suppliers = spark.createDataFrame(rows, "supplier_id long, contact_phone string, "
                                            "contact_email string")
    chosen = sorted(r.supplier_id for r in W.first_come_suppliers(suppliers).collect())
    assert chosen == [1, 3, 5]
    existing = spark.createDataFrame([("p5", "zzz@x.org")], "contact_phone string, "
                                                             "contact_email string")
    again = sorted(r.supplier_id for r in W.first_come_suppliers(suppliers, existing).collect())
    assert again == [1, 3]


def test_one_dimension_row_per_email(spark):
    # Made-up customers; two share a mailbox.
    customers = spark.createDataFrame(
        [(3, "A", "B", "same@x.org", "1", dt.date(1980, 1, 1), "a", None),
         (2, "C", "D", "same@x.org", "2", dt.date(1981, 1, 1), "b", None),
         (4, "E", "F", "other@x.org", "3", None, "c", None)],
        "customer_id long, first_name string, last_name string, email string, "
        "phone_number string, birth_date date, address string, postal_code string")
    dim = W.load_dim_customer(customers)
    assert [(r.email, r.first_name) for r in dim.collect()] == [("same@x.org", "C")]
    assert W.load_dim_customer(customers, dim).count() == 0


def _union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_identity_clusters_match_brute_force(spark):
    # Made-up contacts with padded, mixed-case emails and shared phone numbers.
    rnd = random.Random(11)
    rows = []
    for i in range(1, 301):
        email = f"  Person{rnd.randint(1, 120)}@Mail.Example \n" if rnd.random() < 0.5 \
            else f"p{i}@mail.example"
        phone = f"({rnd.randint(100, 140)}) 555-01" if rnd.random() < 0.3 else f"{i:03d}"
        rows.append((i, email, phone))
    df = spark.createDataFrame(rows, "customer_id long, email string, phone_number string")
    got = {r.customer_id: (r.cluster_id, r.cluster_size)
           for r in identity.identity_clusters(df).collect()}
    norm = {i: (e.strip().lower(), "".join(c for c in p if c.isdigit())) for i, e, p in rows}
    pairs = [(a, b) for a in norm for b in norm if a < b and (
        norm[a][0] == norm[b][0] or (len(norm[a][1]) >= 7 and norm[a][1] == norm[b][1]))]
    roots = _union_find(pairs, list(norm))
    sizes = {}
    for r in roots.values():
        sizes[r] = sizes.get(r, 0) + 1
    assert got == {i: (roots[i], sizes[roots[i]]) for i in norm}


def test_neighbours_match_a_plain_window(spark):
    rnd = random.Random(5)
    base = dt.datetime(2024, 1, 1)
    rows = [(rnd.choice([1, 1, 1, 2, 3]), base + dt.timedelta(hours=rnd.randint(0, 24 * 20)),
             i, rnd.randint(0, 3)) for i in range(400)]
    df = spark.createDataFrame(rows, "k long, ts timestamp_ntz, tie long, v int")
    got = {r.tie: (r._prev.v if r._prev else None, r._next_ts)
           for r in H.with_neighbours(df, "k", "ts", "tie", ["v"]).collect()}
    by_key = {}
    for k, ts, tie, v in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        by_key.setdefault(k, []).append((ts, tie, v))
    want = {}
    for seq in by_key.values():
        for i, (ts, tie, v) in enumerate(seq):
            want[tie] = (seq[i - 1][2] if i else None, seq[i + 1][0] if i + 1 < len(seq) else None)
    assert got == want


def _products(spark, rows):
    return spark.createDataFrame(rows, "product_id long, product_name string, category_id long, "
                                       "supplier_id long, price decimal(10,2), "
                                       "available_quantity int, description string")


def _changes(spark, rows):
    return spark.createDataFrame(rows, "change_id long, product_id long, changed_at timestamp_ntz, "
                                       "product_name string, category_id long, supplier_id long, "
                                       "price decimal(10,2), available_quantity int, "
                                       "description string")


def test_history_chain_and_no_ops(spark):
    a, b = Decimal("2.00"), Decimal("3.00")
    products = _products(spark, [(1, "Fern", 1, 1, a, 5, None), (2, "Moss", 1, 1, a, 5, "x")])

    def t(day: int) -> dt.datetime:
        return dt.datetime(2024, 1, day)

    changes = _changes(spark, [
        (10, 1, t(2), "Fern", 1, 1, b, 5, None),       # price A -> B
        (11, 1, t(3), "Fern", 1, 1, a, 5, None),       # and back to A
        (11, 1, t(3), "Fern", 1, 1, a, 5, None),       # re-delivered
        (12, 2, t(2), "Moss", 1, 1, a, 5, "x"),        # no change
        (13, 9, t(2), "Ghost", 1, 1, a, 5, None),      # unknown product
        (14, 2, t(4), "Moss", 1, 1, a, 5, None),       # description to NULL
    ])
    hist = H.build_history(products, changes).collect()
    one = sorted((r.start_date, r.price, r.current_flag) for r in hist if r.product_id == 1)
    assert [(p, c) for _, p, c in one] == [(a, False), (b, False), (a, True)]
    two = sorted((r.start_date, r.description, r.end_date) for r in hist if r.product_id == 2)
    assert [d for _, d, _ in two] == ["x", None]
    assert two[0][2] == t(4)
    assert len({r.product_history_id for r in hist}) == len(hist)


def test_backfill_resets_all_three(spark):
    dim = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1), None, False)],
        "product_id long, start_date timestamp_ntz, end_date timestamp_ntz, current_flag boolean")
    r = H.backfill(dim, "2024-06-30 00:00:00").first()
    assert (r.start_date, r.end_date.year, r.current_flag) == (dt.datetime(2024, 6, 30), 9999, True)


def test_change_before_current_version_is_refused(spark):
    products = _products(spark, [(1, "Fern", 1, 1, Decimal("2.00"), 5, None)])
    history = H.enable_history(products, "2024-03-01 00:00:00")
    late = _changes(spark, [(1, 1, dt.datetime(2024, 2, 1), "Fern", 1, 1, Decimal("9.00"), 5,
                             None)])
    try:
        H.apply_changes(history, late)
    except ValueError:
        return
    raise AssertionError("a back-dated change was applied")


def test_update_helpers(spark):
    from loam.operators.relational import lookup_scalar, update_from, update_where

    target = spark.createDataFrame([(1, 10, "a"), (2, 20, "b"), (3, None, "c")],
                                   "k long, v int, s string")
    source = spark.createDataFrame([(1, 99), (3, 7)], "k long, nv int")
    got = sorted(tuple(r) for r in update_from(target, source, ["k"],
                                               {"v": F.col("nv")}).collect())
    assert got == [(1, 99, "a"), (2, 20, "b"), (3, 7, "c")]
    swapped = update_where(target, F.col("v") > 15, {"v": F.col("v") * 2, "s": F.lit("big")})
    assert sorted(tuple(r) for r in swapped.collect()) == [(1, 10, "a"), (2, 40, "big"),
                                                            (3, None, "c")]
    one = target.select(lookup_scalar(target, F.col("s") == "b", "v").alias("x")).first().x
    none = target.select(lookup_scalar(target, F.col("s") == "zz", "v").alias("x")).first().x
    assert (one, none) == (20, None)
    try:
        target.select(lookup_scalar(target, F.col("k") > 1, "v")).collect()
    except Exception:
        return
    raise AssertionError("a lookup matching several rows did not fail")


def test_identity_clusters_follow_a_long_chain(spark):
    # Made-up records: record i shares its email with i+1 when i is even and
    # its phone with i+1 when i is odd, so all 121 form one chain.
    rows = []
    for i in range(121):
        email = f"e{i - i % 2}@x.org"
        phone = f"555-{(i - (i + 1) % 2) if i else 0:07d}"
        rows.append((1000 - i, email, phone))
    df = spark.createDataFrame(rows, "customer_id long, email string, phone_number string")
    got = {(r.cluster_id, r.cluster_size) for r in identity.identity_clusters(df).collect()}
    assert got == {(880, 121)}


def test_supplier_without_contacts_is_taken(spark):
    # Made-up suppliers, some without a phone or an email.
    rows = [(1, None, "a@x.org"), (2, None, "b@x.org"), (3, "p", None), (4, "p", "d@x.org")]
    suppliers = spark.createDataFrame(rows, "supplier_id long, contact_phone string, "
                                            "contact_email string")
    assert sorted(r.supplier_id for r in W.first_come_suppliers(suppliers).collect()) == [1, 2, 3]


def test_history_laws_on_the_sample(spark, odd):
    from loam.plans.history_jobs import product_history

    rows = product_history(spark, odd).collect()
    by_product = {}
    for r in rows:
        by_product.setdefault(r.product_id, []).append(r)
    for versions in by_product.values():
        versions.sort(key=lambda r: r.start_date)
        assert sum(1 for v in versions if v.current_flag) == 1
        assert versions[-1].current_flag and versions[-1].end_date.year == 9999
        for a, b in zip(versions, versions[1:]):
            assert a.end_date == b.start_date and a.start_date < b.start_date
            assert tuple(a)[2:8] != tuple(b)[2:8]


def test_change_detection_with_and_without_null_safety(spark):
    products = _products(spark, [(1, "Fern", 1, 1, Decimal("2.00"), 5, None)])
    changes = _changes(spark, [(7, 1, dt.datetime(2024, 2, 1), "Fern", 1, 1, Decimal("2.00"), 5,
                                "now described")])
    safe = H.detect_changes(products, changes).first()
    plain = H.detect_changes(products, changes, null_safe=False).first()
    assert (safe.changed_columns, safe.is_change) == (["description"], True)
    assert (plain.changed_columns, plain.is_change) == ([], False)


def _largest_task(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_lines_of_a_best_seller_are_priced_and_checked_in_many_tasks(spark):
    # Nine lines in ten name product 1; product 7 comes twice, one line's product is unknown.
    lines = spark.range(20_000).selectExpr(
        "id AS order_detail_id", "CAST(1 AS int) AS quantity",
        "CASE WHEN id = 0 THEN NULL WHEN id = 10 THEN 99 WHEN id % 10 = 0 THEN 2 + id % 7 ELSE 1 END"
        " AS product_id")
    products = spark.createDataFrame([(i, Decimal(i)) for i in (*range(1, 9), 7)],
                                     "product_id long, price decimal(10,2)")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        priced = order_line_price(lines, products)
        assert _largest_task(priced) < 10_000
        plain = lines.join(products, "product_id", "left").select(
            *lines.columns, (F.col("price") * F.col("quantity")).cast("decimal(10,2)").alias("price"))
        assert priced.exceptAll(plain).isEmpty() and plain.exceptAll(priced).isEmpty()
        args = (lines, "lines", "order_detail_id", "product_id")
        known = foreign_key_violations(*args, products, "product_id")
        assert [(r.row_id, r.missing_id) for r in known.collect()] == [(10, 99)]
        dangling = foreign_key_violations(*args, products.filter("product_id > 1"), "product_id")
        assert dangling.count() == 18_001 and _largest_task(dangling) < 10_000
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
