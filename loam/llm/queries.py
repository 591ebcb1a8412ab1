"""Corpus jobs of (spark, folder of tables) returning one result table each."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loam.llm.centroids import centroid_clusters
from loam.llm.contamination import benchmark_overlaps
from loam.llm.exact_duplicates import exact_duplicates
from loam.llm.language import fit_languages, predicted_languages
from loam.llm.licenses import licenses
from loam.llm.near_duplicates import near_duplicates
from loam.llm.packing import packed_sequences
from loam.llm.quality import fit_quality, quality_scores
from loam.llm.quality_rules import fit_rules, quality_rules
from loam.llm.ranked_search import ranked_search
from loam.llm.repeated_passages import repeated_passages
from loam.llm.secrets import secret_spans
from loam.llm.token_counts import token_counts


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def _tokenizer() -> str:
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text("utf-8")


def held_out() -> Column:
    """Whether a document is kept from training, by its id's checksum; null ids are not."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = _documents(spark, sf_dir)
    return predicted_languages(docs, fit_languages(docs, ~held_out())).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near-duplicate texts each document belongs to, on runs of four words."""
    return near_duplicates(_documents(spark, sf_dir), shingle_words=4, percent=80).select(
        "doc_id", "n_shingles", "component_id", "kept")


def equal_text_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document the one that stays of those with its text."""
    return exact_duplicates(_documents(spark, sf_dir))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that repeat benchmark items, and where."""
    found = benchmark_overlaps(_documents(spark, sf_dir),
                               spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.drop("text_hash")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2,048 tokens."""
    return packed_sequences(_documents(spark, sf_dir), _tokenizer(), capacity=2048, end_id=0)


def shared_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that repeat a passage of an earlier place, and their text without it."""
    return repeated_passages(_documents(spark, sf_dir))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labelled ones."""
    docs = _documents(spark, sf_dir)
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), ~held_out())
    return quality_scores(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score",
        F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document, with the parts of credentials linked."""
    return secret_spans(_documents(spark, sf_dir))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licenses that every document names or states."""
    return licenses(_documents(spark, sf_dir))


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words and longest-match word pieces of every document."""
    return token_counts(_documents(spark, sf_dir), _tokenizer())


def document_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each document passes the quality rules, learned from all labelled ones."""
    docs = _documents(spark, sf_dir)
    return quality_rules(docs, fit_rules(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def benchmark_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 documents that rank highest for each benchmark item."""
    return ranked_search(_documents(spark, sf_dir),
                         spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cluster of every embedding, among 40."""
    return centroid_clusters(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
