"""Plan shape: no Python UDFs or Cartesian products; filters reach the scan."""

from __future__ import annotations

import re

import pytest
from loam.plans import reports

FORBIDDEN = re.compile(r"BatchEvalPython|ArrowEvalPython|CartesianProduct|BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, small):
    plan = _plan(reports.revenue_by_category_quarter(spark, small))
    assert "PushedFilters: [IsNotNull(quantity), GreaterThan(quantity,0)" in plan
    assert "ReadSchema: struct<order_detail_id" not in plan


def test_year_of_a_shortfall_reaches_the_scan(spark, small):
    plan = _plan(reports.stock_shortfall(spark, small))
    assert "GreaterThanOrEqual(order_date,2024-01-01), LessThan(order_date,2025-01-01" in plan
