"""Loads append to the warehouse, and a header total that does not fit is an error."""

from __future__ import annotations

import pytest

from loam.operators.pricing import header_totals


def test_total_that_does_not_fit_is_an_error(spark):
    headers = spark.createDataFrame([(1,)], "rental_id long")
    lines = spark.sql("SELECT 1L AS rental_id, CAST(60000000 AS decimal(10,2)) AS price "
                      "FROM range(2)")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception, match="does not fit"):
            header_totals(headers, lines, "rental_id").collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
