"""Linked parts of credentials and license notices against brute force, on made-up texts."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from loam.llm.licenses import licenses
from loam.llm.secrets import COMPLETED_BY, KINDS, ROLE, SCOPE, secret_spans, strong_spans, weak_spans

RNG = np.random.default_rng(23)
# Invented for this test; none of these opens anything.
OPAQUE = "Ab3dEf6hIj9kLm2nOp5qRs8tUv1wXy4z"
PARTS = ["user=ann", f"key {OPAQUE}", "https://example.com/a", "10.0.0.1:80", "password: hunter22",
         "0123456789abcdef01234567", "AKIA" + "A1B2C3D4E5F6G7H8"]


def expected(text: str) -> str:
    strong = strong_spans(text)
    weak = [w for w in weak_spans(text) if not any(a < w[2] and w[0] < b for a, _, b in strong)]
    found = set(strong)
    for one, two in itertools.permutations([*strong, *weak], 2):
        gap = max(one[0], two[0]) - min(one[2], two[2])
        if 0 <= gap <= SCOPE and COMPLETED_BY.get(KINDS[one[1]], 0) & ROLE[KINDS[two[1]]]:
            found.add(one)
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in sorted(found))


def test_linked_parts_equal_brute_force(spark):
    texts = [f"https://example.com/watch?v={OPAQUE}", None, "", "user=ann",
             *["." * lead + " user=ann" + " " * gap + "0123456789abcdef01234567"
               for lead in (0, 121, 199) for gap in (1, 150, 200, 201, 311)]]
    for _ in range(120):
        gaps = RNG.integers(1, 260, 5)
        texts.append(" ".join(PARTS[k] + " " + "." * g for k, g in zip(RNG.integers(0, 7, 5), gaps)))
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([*rows, rows[7]], "doc_id long, text string")
    found = secret_spans(docs).collect()
    assert len(found) == len(rows) + 1
    for r in found:
        assert r["spans"] == expected(texts[r["doc_id"]] or ""), texts[r["doc_id"]]
    assert {r["doc_id"]: r["spans"] for r in found}[0] == ""


@pytest.mark.parametrize("text, labels", [
    ("all rights, all rights", ""), ("all rights reserved", "reserved"),
    ("rights reserved, all rights", ""), ("all rights. all rights reserved", "reserved"),
    ("for any purpose with for any purpose and for any purpose or for any purpose", "")])
def test_a_notice_needs_different_places_of_its_wording(spark, text, labels):
    docs = spark.createDataFrame([(1, text), (1, text)], "doc_id long, text string")
    assert [r["labels"] for r in licenses(docs).collect()] == [labels, labels]
