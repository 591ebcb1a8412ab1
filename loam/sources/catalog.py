"""Make a folder of feeds addressable by table name, and conform to a target schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loam.operators.integrity import not_null_violations
from loam.sources.feeds import read_table
from loam.tables import FEEDS, TableSpec


def attach(spark: SparkSession, root: str, names=None) -> dict[str, DataFrame]:
    """Register each feed as a temporary view under its own name (repeatable)."""
    tables = {}
    for name in names or FEEDS:
        tables[name] = read_table(spark, root, name)
        tables[name].createOrReplaceTempView(name)
    return tables


def empty(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """An empty table with ``spec``'s columns, for a target that does not exist yet."""
    return spark.createDataFrame([], spec.schema)


def conform(df: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """Cast ``df`` to ``spec``'s columns, filling defaults (else NULL) for absent ones.

    Returns the conformed rows, unfiltered, and the (row, column) cells that
    are NULL in a required column, so a caller can report or refuse them.
    """
    present = set(df.columns)

    def column(name: str, dtype) -> Column:
        if name in present:
            return F.col(name).cast(dtype).alias(name)
        default = spec.defaults.get(name)
        return F.lit(default).cast(dtype).alias(name)

    conformed = df.select(*[column(n, t) for n, t in spec.columns])
    row_id = df.columns[0]
    violations = not_null_violations(conformed, spec.name, row_id, spec.required)
    return conformed, violations
