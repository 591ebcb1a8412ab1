"""Quality rules, ranked search and clusters against brute force on rows made up here."""

from __future__ import annotations

import collections
import hashlib
import math
import re

import numpy as np
import pytest

from loam.llm.centroids import Centroids, centroid_clusters
from loam.llm.quality_rules import fit_rules, quality_rules
from loam.llm.ranked_search import Best, ImpactLists, ranked_search

WORD = re.compile("[^\x20\x09-\x0D]+")
TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
RNG = np.random.default_rng(3)
# Extra columns carry names that the operators use themselves.
DOCS = "doc_id long, text string, term string, query string, sums string"


def prose(n: int) -> str:
    return " ".join("".join(RNG.choice(list("abcde"), 2)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    line = "the same line again"
    return [None, "", " \n\t", "one", "Été über 12 ñ, été!", "a " * 9, "# $ % <b> | &", prose(300),
            *[prose(int(n)) for n in RNG.integers(5, 60, 40)],
            "\n".join([line, " " + line, "", line, "", prose(30), line + "\r", line]),
            prose(12) + " " + " ".join([prose(10)] * 3), "x" * 20_000, "Aa aa AA " * 2000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, "t", "q", "s") for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[7]], DOCS)


def test_rule_counts_equal_brute_force(docs, texts):
    found = quality_rules(docs, None).collect()
    assert len(found) == len(texts) + 1
    for row in found:
        text = texts[row["doc_id"]] or ""
        words = WORD.findall(text)
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        often = collections.Counter(windows)
        again = {k + i for k, w in enumerate(windows) if often[w] > 1 for i in range(8)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        failed = len(words) < 20 or 100 * len(again) > 30 * len(words)
        assert tuple(row)[1:9] == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(again), failed, None, "bad" if failed else "good")
        assert row["kept"] is not failed


def test_rules_learn_labels_and_are_calibrated(spark):
    """Good and bad texts differ in their letters; a tenth of the labels are wrong on purpose."""
    rows, labels = [], []
    for k in range(1200):
        good = k % 4 > 0
        rows.append((k, " ".join("".join(RNG.choice(list("abcd" if good else "wxyz"), 3))
                                 for _ in range(40)) if k else None))
        if k < 800:
            labels.append((k, int(good if k % 10 else not good)))
    docs = spark.createDataFrame([*rows, rows[5], (None, "abc")], "doc_id long, text string")
    table = spark.createDataFrame([*labels, (5, 0), (None, 1), (9999, 1), (7, None)],
                                  "doc_id long, quality int")
    found = {r["doc_id"]: r for r in quality_rules(docs, fit_rules(docs, table)).collect()}
    unseen = range(800, 1200)
    assert np.mean([found[k]["kept"] == (k % 4 > 0) for k in unseen]) > 0.97
    assert abs(np.mean([found[k]["good_share"] for k in unseen])
               - np.mean([label for _, label in labels])) < 0.07


def test_rules_without_both_labels_have_no_model(spark, docs):
    assert fit_rules(docs, spark.createDataFrame([(1, 1)], "doc_id long, quality int")) is None
    assert fit_rules(docs, spark.createDataFrame([], "doc_id long, quality int")) is None


def ranked(texts: list, item: str | None, top: int) -> list[tuple]:
    low = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})

    def terms(text):
        return collections.Counter(TERM.findall((text or "").translate(low)))

    held = [(i, terms(t)) for i, t in texts if terms(t)]
    n, size = len(held), sum(sum(c.values()) for _, c in held)
    out = []
    for i, c in held:
        m, score = 75 + 25 * sum(c.values()) * n // size, 0
        for w, times in terms(item).items():
            if w in c:
                df = sum(w in other for _, other in held)
                score += times * math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) \
                    * (10 ** 9 * c[w] // (1000 * c[w] + 12 * m))
        if score > 0:
            out.append((-score, i))
    return [(k, i, -s) for k, (s, i) in enumerate(sorted(out)[:top], 1)]


@pytest.mark.parametrize("query_bytes", [8 << 20, 300])
def test_search_equals_brute_force(spark, docs, texts, query_bytes):
    items = [(1, texts[8] + " " + texts[9]), (2, "aa ab aa"), (3, None), (4, "nowhere"),
             (5, "ÉTÉ 12"), (6, texts[7]), (7, ""), (8, "aa AA a")]
    table = spark.createDataFrame(items, "item_id long, text string")
    found = collections.defaultdict(list)
    for r in ranked_search(docs, table, top=5, query_bytes=query_bytes).collect():
        found[r["item_id"]].append((r["rank"], r["doc_id"], r["score"]))
    rows = [*enumerate(texts), (7, texts[7])]
    for i, text in items:
        assert sorted(found[i]) == ranked(rows, text, 5), i


def test_search_of_empty_tables(spark, docs):
    none = spark.createDataFrame([], "item_id long, text string")
    one = spark.createDataFrame([(1, "aa")], "item_id long, text string")
    assert ranked_search(docs, none).collect() == []
    assert ranked_search(docs.limit(0), one).collect() == []


def test_search_stops_before_the_end_of_the_lists():
    """One document far above the others: the places behind it are never read."""
    ids = np.arange(5000)
    impact = np.ones(5000, np.int64)
    impact[4321] = 1000
    lists = ImpactLists(ids, np.arange(5001), np.zeros(5000, np.int64), impact, 1)
    best = Best(1)
    assert lists.search(np.array([0]), np.array([3]), best) < 100
    assert (best.ids[0], best.scores[0]) == (4321, 3000)


def clusters_of(rows: list, k: int) -> dict:
    kept = [(i, np.floor(256 * np.array(v, float)).astype(np.int64)) for i, v in rows
            if v is not None and len(v) == 64 and None not in v and np.isfinite(v).all()]
    first = sorted((hashlib.sha256(f"2:{i}".encode()).hexdigest(), tuple(v)) for i, v in kept)[:k]
    x, at = np.stack([v for _, v in kept]), np.array([v for _, v in first])
    for left in range(5, -1, -1):
        gaps = ((x[:, None] - at[None]) ** 2).sum(2)
        near = gaps.argmin(1)
        for c in set(near.tolist()) if left else ():
            at[c] = x[near == c].sum(0) // (near == c).sum()
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in at]
    least = gaps.min(1)
    return collections.Counter(
        (i, int(c), int(d), int(least[near == c].sum()), int(least.sum()), names[c])
        for (i, _), c, d in zip(kept, near, least))


@pytest.mark.parametrize("count", [400, 12, 1])
def test_clusters_equal_plain_k_means(spark, count):
    """Few distinct vectors, so that there are ties, equal centroids and empty clusters."""
    kinds = [RNG.normal(size=64).round(1).tolist() for _ in range(60)]
    rows = [(k, kinds[int(RNG.integers(60)) if k % 3 else 0]) for k in range(count)]
    odd = [(9001, None), (9002, []), (9003, [0.5] * 63), (9004, [None] + [0.5] * 63),
           (9005, [float("nan")] + [0.5] * 63), (9006, [float("inf")] * 64), rows[0]]
    table = spark.createDataFrame([(*r, "x", 1) for r in [*rows, *odd]],
                                  "vec_id long, embedding array<float>, vector string, cluster int")
    exact = [(i, v and [None if c is None else float(np.float32(c)) for c in v])
             for i, v in [*rows, *odd]]
    found = collections.Counter(tuple(r) for r in centroid_clusters(table).collect())
    assert found == clusters_of(exact, 40)


def test_clusters_of_an_empty_table(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert centroid_clusters(none).collect() == []


def test_search_from_any_two_centroids_finds_the_nearest():
    at = RNG.integers(-50, 50, (30, 64))
    at[7] = at[3]
    x = np.concatenate([RNG.integers(-50, 50, (500, 64)), at])
    one, two = RNG.permuted(np.tile(np.arange(30), (530, 1)), axis=1)[:, :2].T
    gaps = ((x[:, None] - at[None]) ** 2).sum(2)
    order = np.argsort(gaps, axis=1, kind="stable")
    near, next_, d1, d2 = Centroids(at, np.zeros(30)).nearest(x, one, two)
    assert (near == order[:, 0]).all() and (next_ == order[:, 1]).all()
    assert (d1 == np.sort(gaps, 1)[:, 0]).all() and (d2 == np.sort(gaps, 1)[:, 1]).all()
