"""Texts that strain an operator: endless white space, tiny sets, whole benchmarks in one document."""

from __future__ import annotations

import os
import zlib
from pathlib import Path

import numpy as np
import pytest
from corpus_pipeline import without_benchmark_passages
from tokenizers import Tokenizer

from loam.llm.contamination import benchmark_overlaps, needed_words
from loam.llm.near_duplicates import near_duplicates
from loam.llm.packing import packed_sequences
from loam.llm.token_counts import PieceCounter

RNG = np.random.default_rng(17)
ITEMS = "item_id long, text string"


def words(n: int, kinds: int = 10_000) -> list[str]:
    return [f"w{k}" for k in RNG.integers(0, kinds, n)]


def test_endless_white_space_is_packed(spark):
    tokenizer = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text("utf-8")
    texts = [c * 3_000_000 for c in " \t\n"] + ["a" + " " * 1_200_000 + "b c", "x" * 200_000, "a b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tool, found = Tokenizer.from_str(tokenizer), packed_sequences(docs, tokenizer).collect()
    for k, text in enumerate(texts):
        ids = np.array(tool.encode(text, add_special_tokens=False).ids + [0], "<u4")
        own = sorted((r for r in found if r.doc_id == k), key=lambda r: r.piece)
        assert sum(r.length for r in own) == len(ids)
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in own)
    full = [r.sequence_id for r in found if r.length == 2048]
    assert len(full) == len(set(full)) and not set(full) & {
        r.sequence_id for r in found if r.length < 2048}


def test_long_words_are_counted_but_not_kept():
    counter = PieceCounter([b" a", b"a", b"b"])
    assert counter["a" * 5000] == 5000 and not counter
    assert counter["ab"] == 2 and list(counter) == ["ab"]


def test_every_pair_of_tiny_sets_is_linked(spark):
    """20,000 pairs of five words and four of them, whose similarity is exactly 0.8."""
    rows = []
    for k in range(20_000):
        five = [f"{k}{c}" for c in "abcde"]
        rows += [(2 * k, " ".join(five)), (2 * k + 1, " ".join(five[:k % 5] + five[k % 5 + 1:]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    found = near_duplicates(docs, shingle_words=1)
    assert found.filter("component_id <> doc_id - doc_id % 2").count() == 0


def brute_force(docs: list, items: list, least: int) -> set:
    """Every item laid over every document in every way."""
    found = set()
    for i, text in docs:
        for n, item in items:
            own, other = (text or "").lower().split(), (item or "").lower().split()
            for shift in range(-len(other) + 1, len(own)):
                equal = [0 <= shift + k < len(own) and own[shift + k] == w
                         for k, w in enumerate(other)]
                best = max((sum(equal[a:b]) for a in range(len(equal))
                            for b in range(a + 1, len(equal) + 1)
                            if 5 * sum(equal[a:b]) >= 4 * (b - a)), default=0)
                if other and best >= needed_words(len(other), least):
                    found.add((i, n))
    return found


def test_overlaps_equal_every_alignment(spark):
    items = [(n, " ".join(words(n))) for n in (1, 2, 3, 4, 5, 8, 13, 20)] + [(90, ""), (91, None)]
    docs = [(100, None), (101, ""), (102, items[2][1]), (103, " ".join(t for _, t in items if t))]
    for k in range(60):
        text = (items[k % 8][1]).split()
        for i in RNG.choice(len(text), int(RNG.integers(0, len(text) // 4 + 1)), replace=False):
            text[i] = "changed"
        docs.append((k, " ".join(words(7) + text[int(RNG.integers(0, 2)):] + words(7))))
    table = spark.createDataFrame([*docs, docs[5]], "doc_id long, text string")
    found = benchmark_overlaps(table, spark.createDataFrame(items, ITEMS)).collect()
    assert len(found) == len({(r.doc_id, r.item_id) for r in found})
    assert {(r.doc_id, r.item_id) for r in found} == brute_force(docs, items, 13)


def test_a_document_may_hold_a_whole_benchmark(spark):
    items = [(k, " ".join(words(20))) for k in range(2000)]
    docs = spark.createDataFrame([(1, " ".join(t for _, t in items)), (2, "w1 w2")],
                                 "doc_id long, text string")
    found = benchmark_overlaps(docs, spark.createDataFrame(items, ITEMS))
    assert found.filter("doc_id = 1 AND item_share = 1").count() == 2000


@pytest.mark.parametrize("text, stays", [("yes", False), ("yes and many words more", True),
                                         ("ask me any five words now", False), (None, True)])
def test_short_items_only_take_documents_they_fill(spark, tmp_path, text, stays):
    spark.createDataFrame([(1, "yes"), (2, "any five words now please")], ITEMS).write.parquet(
        f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert without_benchmark_passages(spark, docs, str(tmp_path)).count() == int(stays)
