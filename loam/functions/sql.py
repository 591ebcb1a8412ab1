"""The shop's two date functions as SQL functions, for jobs written in Spark SQL.

They are SQL-bodied functions, so Catalyst inlines them like any built-in
expression; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

FUNCTIONS = {
    # True only if the rental starts strictly before it is returned; NULL gives false.
    "validate_rental_dates":
        "(start_date DATE, end_date DATE) RETURNS BOOLEAN "
        "RETURN coalesce(start_date < end_date, false)",
    # Signed whole days from start to end; NULL propagates.
    "calculate_rental_days":
        "(start_date DATE, end_date DATE) RETURNS INT RETURN datediff(end_date, start_date)",
}


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Create (or replace) the temporary SQL functions; returns their names."""
    for name, body in FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{body}")
    return list(FUNCTIONS)
