"""Ingest, refresh and resume on the small sample; sources round trips."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F
from loam.plans.source_jobs import append_batches, read_appended
from loam.plans.refresh import refresh
from loam.tables import FEEDS


def _fresh(spark):
    return f"{tempfile.mkdtemp(prefix='loam-test-')}/{uuid.uuid4().hex}"


def test_batches_append_once(spark):
    table = _fresh(spark)
    a = spark.createDataFrame([(1, "x", "m1"), (2, "y", "m1")], "id long, v string, b string")
    b = spark.createDataFrame([(3, "z", "m2"), (4, "w", "m3")], "id long, v string, b string")
    assert append_batches(a, table, "b") == ["m1"]
    assert append_batches(a, table, "b") == []
    assert append_batches(a.unionByName(b), table, "b") == ["m2", "m3"]
    assert append_batches(b.filter("b = 'm2'"), table, "b") == []
    assert sorted(r.id for r in read_appended(spark, table).collect()) == [1, 2, 3, 4]


def test_batch_cut_short_is_written_again(spark):
    table = _fresh(spark)
    rows = spark.createDataFrame([(1, "m1"), (2, "m2"), (3, "m2"), (4, "m3")], "id long, b string")
    append_batches(rows.filter("b = 'm1'"), table, "b")
    # Half of the second batch reached its folder, but the batch was never recorded.
    rows.filter("id = 2").drop("b").write.parquet(f"{table}/data/batch=m2")
    assert [r.id for r in read_appended(spark, table).collect()] == [1]
    assert append_batches(rows, table, "b") == ["m2", "m3"]
    assert sorted(r.id for r in read_appended(spark, table).collect()) == [1, 2, 3, 4]


def test_conform_fills_defaults_and_reports_nulls(spark):
    from loam.sources.catalog import conform, empty
    from loam.tables import WAREHOUSE

    spec = WAREHOUSE["dim_product"]
    assert empty(spark, spec).columns == spec.names and empty(spark, spec).count() == 0
    src = spark.createDataFrame([(5, "Fern", None, None, None, 3, None)],
                                FEEDS["shop_products"].schema).withColumn(
        "product_history_id", F.lit(50).cast("long"))
    rows, missing = conform(src, spec)
    r = rows.first()
    assert (r.product_history_id, r.current_flag, r.start_date) == (50, True, None)
    assert [(m.column_name) for m in missing.collect()] == ["price"]


def test_command_line_runs_a_job(spark, small):
    from loam.__main__ import main

    out = _fresh(spark)
    main(["reports.late_arrivals_report", small, "--out", out, "--master", "local[2]",
          "--shuffle-partitions", "4"])
    written = spark.read.parquet(out)
    assert written.columns == ["source", "row_id", "event_date", "extracted_at", "lag_days"]
    assert written.count() > 0
    with pytest.raises(Exception):
        main(["reports.late_arrivals_report", small, "--out", out, "--shuffle-partitions", "4"])
