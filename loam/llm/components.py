"""Connected components of a table of links, by rounds of aggregation on the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loam.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it reaches) for every node of ``links`` (a, b).

    Each round a node takes the smallest label among its neighbours and then
    its label's own label, so the rounds follow the logarithm of the longest
    chain. Nothing but the question whether a label changed reaches the
    driver. Links with a null end are ignored.
    """
    ends = links.filter("a IS NOT NULL AND b IS NOT NULL AND a <> b")
    both = cut_lineage(ends.select("a", "b").union(ends.select("b", "a")).distinct())
    state = cut_lineage(both.groupBy(F.col("a").alias("node"))
                        .agg(F.least(F.min("a"), F.min("b")).alias("root")))
    while True:
        heard = (both.join(state.withColumnRenamed("node", "b"), "b")
                 .groupBy(F.col("a").alias("node")).agg(F.min("root").alias("heard")))
        near = state.join(heard, "node").select(
            "node", F.col("root").alias("old"), F.least("root", "heard").alias("near"))
        jump = state.select(F.col("node").alias("near"), F.col("root").alias("far"))
        moved = cut_lineage(near.join(jump, "near", "left").select(
            "node", "old", F.least("near", F.coalesce("far", "near")).alias("root")))
        state = moved.select("node", "root")
        if moved.filter("root <> old").isEmpty():
            return state
