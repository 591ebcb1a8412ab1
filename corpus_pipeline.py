"""Clean a corpus and pack it for training, stage by stage.

Each stage takes the documents its predecessor kept and returns those it
keeps, with all their columns; the last returns the packed pieces.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loam.llm.contamination import benchmark_overlaps
from loam.llm.exact_duplicates import without_copies
from loam.llm.language import fit_languages, unlike_languages
from loam.llm.near_duplicates import near_duplicates
from loam.llm.packing import packed_sequences
from loam.llm.texts import without_rows
from loam.session import run_dir


def in_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and those that resemble no language of the labelled rows.

    Where no row is labelled, every text with a letter stays.
    """
    network = fit_languages(docs, F.lit(True))
    lettered = docs.filter(F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    return without_rows(lettered, unlike_languages(lettered, network)) if network else lettered


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return without_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by four fifths of their runs of five words."""
    return without_rows(docs, near_duplicates(docs).filter("NOT kept"))


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a benchmark item.

    An item of under five words tells only if it is most of the document.
    """
    found = benchmark_overlaps(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return without_rows(docs, found.filter(
        "equal_words > 4.5 * item_share OR 2 * equal_words > document_words"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2,048 tokens."""
    tokenizer = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text("utf-8")
    return packed_sequences(docs, tokenizer)


STAGES = [
    ("language", in_known_language),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("benchmark passages", without_benchmark_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents under ``sf_dir``; each result is written and read again."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), run_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
