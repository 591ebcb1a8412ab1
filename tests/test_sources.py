"""Snapshots of a database that is written to meanwhile, and tables searched by any of several columns."""

from __future__ import annotations

import tempfile
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F
from loam.sources.sliced import search, search_cost, write_sliced

# An in-memory database inside the session's own process.
DRIVER = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
TABLES = {"heads": "id", "lines": "id"}


@pytest.fixture()
def database(spark):
    url = f"jdbc:derby:memory:shop{uuid.uuid4().hex[:8]}"
    for name in TABLES:
        rows(spark, 0, 40).write.mode("append").jdbc(f"{url};create=true", name, properties=DRIVER)
    return url


def rows(spark, start: int, end: int):
    return spark.range(start, end, numPartitions=1).withColumn("n", F.col("id") * 2)


def test_any_column_finds_its_rows_in_a_small_share(spark):
    """One customer has a seventh of the rows, one product a fifth; some values are NULL."""
    rng = np.random.default_rng(2)
    data = [(k, None if k % 97 == 0 else f"c{0 if k % 7 == 0 else int(rng.integers(900))}",
             int(0 if k % 5 == 0 else rng.integers(1, 300)), int(rng.integers(2000)))
            for k in range(12_000)]
    df = spark.createDataFrame([*data, data[3]], "id long, customer string, product int, day int")
    path = f"{tempfile.mkdtemp()}/facts"
    columns = ["customer", "product", "day"]
    write_sliced(df, path, columns, "id")
    stored = spark.read.parquet(path)
    folders = stored.select(*[f"{c}_slice" for c in columns]).distinct().count()
    assert folders <= 512
    for place, column in enumerate(columns, 1):
        cost = search_cost(stored, column).first()
        assert cost.fact_count == 12_001 and cost.mean_share < 0.3 and cost.busiest_share < 0.4
        for value in (data[3][place], data[35][place], data[10][place]):
            found = search(spark, path, column, value)
            assert sorted(map(tuple, found.collect())) == sorted(
                r for r in [*data, data[3]] if r[place] == value)
        plan = search(spark, path, column, data[3][place])._jdf.queryExecution().toString()
        assert f"PartitionFilters: [isnotnull({column}_slice" in plan
    assert search(spark, path, "customer", "nobody").collect() == []


def test_a_sample_decides_the_slices(spark):
    df = spark.range(100).select("id", (F.col("id") % 10).alias("shelf"))
    path = f"{tempfile.mkdtemp()}/facts"
    write_sliced(df, path, ["shelf"], "id", slices=2, sample=df.filter("shelf < 4"))
    last = spark.read.parquet(path).groupBy("shelf_slice").agg(F.max("shelf")).collect()
    assert dict(last) == {0: 1, 1: 9}
    assert search(spark, path, "shelf", 7).count() == 10


def test_an_empty_table_has_no_cost(spark):
    df = spark.createDataFrame([], "id long, customer string, customer_slice int")
    assert search_cost(df, "customer").collect() == []
