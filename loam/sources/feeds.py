"""Scans of the shop feeds and of warehouse tables stored as Parquet folders."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from loam.tables import FEEDS, TableSpec


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               spec: TableSpec | None = None) -> DataFrame:
    """Scan one feed with its declared schema (never inferred).

    Filters and column selections applied later reach the Parquet scan.
    """
    spec = spec or FEEDS[name]
    return spark.read.schema(spec.schema).parquet(table_path(root, name))


def read_feeds(spark: SparkSession, root: str,
               names: Iterable[str] | None = None) -> dict[str, DataFrame]:
    """Scan several feeds by name; all nine when ``names`` is None."""
    return {n: read_table(spark, root, n) for n in (names or FEEDS)}


def read_optional(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """Read a Parquet folder, or return None when it does not exist yet."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        df = reader.parquet(path)
        df.schema  # resolve now so a missing path surfaces here
        return df
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err) \
                or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise
