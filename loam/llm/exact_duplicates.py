"""Texts that are equal byte for byte, found by progressive refinement.

Texts of a length no other text has cannot have a copy, nor can those whose
length and first characters are unique. Only what is left after both steps is
read in full and hashed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HEAD_CHARACTERS = 64


def _text() -> F.Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def digest() -> F.Column:
    """SHA-256 of the text in UTF-8, as lowercase hex; null counts as empty."""
    return F.sha2(F.encode(_text(), "UTF-8"), 256)


def equal_texts(docs: DataFrame) -> DataFrame:
    """One row for each text that several rows of ``docs`` (doc_id, text) hold.

    text_sha256; keep_id, the largest doc_id among them (null if none has
    one); group_size, the number of rows; keep_rows, how many of them repeat
    keep_id itself. Null and empty texts are equal. Other columns are ignored.
    """
    sized = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _text().alias("text"),
                        F.octet_length(_text()).alias("size"))
    sizes = sized.groupBy("size").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("size")
    headed = (sized.withColumn("head", F.xxhash64(F.substring("text", 1, HEAD_CHARACTERS))))
    heads = (headed.select("size", "head").join(sizes, "size", "left_semi")
             .groupBy("size", "head").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
             .select("size", "head"))
    alike = headed.join(heads, ["size", "head"], "left_semi")
    # A text's copies are counted per doc_id first, which also splits a large group.
    by_id = (alike.select("doc_id", digest().alias("text_sha256"))
             .groupBy("text_sha256", "doc_id").agg(F.count(F.lit(1)).alias("n")))
    return (by_id.groupBy("text_sha256")
            .agg(F.max(F.struct("doc_id", "n")).alias("last"), F.sum("n").alias("group_size"))
            .filter("group_size > 1")
            .select("text_sha256", F.col("last.doc_id").alias("keep_id"), "group_size",
                    F.col("last.n").alias("keep_rows")))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, keep_id (of the row that stays), group_size, kept, text_sha256.

    Of equal texts the row with the largest doc_id stays. Rows that repeat
    both doc_id and text are one document delivered again: all carry the same
    result, and :func:`without_copies` returns one of them.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       digest().alias("text_sha256"))
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return rows.join(equal_texts(docs), "text_sha256", "left").select(
        "doc_id", keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256")


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, with one row left of each group of equal texts."""
    names = {"text_sha256": "_sha", "keep_id": "_keep", "keep_rows": "_again"}
    groups = equal_texts(docs).drop("group_size").withColumnsRenamed(names)
    again = not groups.filter("_again > 1").isEmpty()
    rows = (docs.withColumn("_sha", digest()).join(groups, "_sha", "left")
            .filter("_again IS NULL OR doc_id <=> _keep"))
    if again:
        rows = rows.dropDuplicates(["doc_id", "_sha"])
    return rows.select(*[F.col(f"`{c}`") for c in docs.columns])
