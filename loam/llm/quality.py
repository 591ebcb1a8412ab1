"""Text quality by a linear support vector machine over naive Bayes features.

Features tell whether a text holds an n-gram: three bytes in a row, or a word
followed by itself. Each is scaled by the log-ratio of its frequency in good
and bad texts, and the scaled vectors go to a linear hinge-loss model fitted by
dual coordinate descent. Both are learned from a bounded number of labelled
texts, so the texts stay where they are read; every text is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loam.llm.texts import hashed_words, mapped, text_buffer
from loam.session import cut_lineage

FEATURES = 1 << 17
SMOOTHING = 1.0


def text_features(column: pa.Array) -> Iterator[np.ndarray]:
    """The distinct n-grams of each text, as numbers below FEATURES."""
    data, at = text_buffer(column)
    words, _, _, word_at = hashed_words(column)
    seen = np.zeros(FEATURES, np.int64)
    for a, b, v, w in zip(at[:-1], at[1:], word_at[:-1], word_at[1:]):
        part = data[a:b].astype(np.uint32)
        grams = part[:-2] << 16 | part[1:-1] << 8 | part[2:] if b - a > 2 else part[:0]
        found = (grams * np.uint32(2654435761)) >> np.uint32(15)
        own = words[v:w]
        twice = np.uint32(np.count_nonzero(own[1:] == own[:-1]))
        if twice:  # how often a word follows itself, by powers of two
            found = np.append(found, np.arange(int(twice).bit_length(), dtype=np.uint32))
        # Only the last place of a number still finds itself.
        order = np.arange(len(found))
        seen[found] = order
        yield found[seen[found] == order]


@dataclass
class QualityModel:
    """A weight for each n-gram, already scaled by its ratio, a bias, and the score's slope."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float

    def margin(self, features: np.ndarray) -> float:
        scale = np.sqrt((self.ratios[features] ** 2).sum())
        return float(self.weights[features].sum() / scale + self.bias) if scale else self.bias


def log_ratios(good: np.ndarray, bad: np.ndarray) -> np.ndarray:
    """Log of each n-gram's share among good texts over that among bad ones."""
    p, q = good + SMOOTHING, bad + SMOOTHING
    return np.log(p / p.sum()) - np.log(q / q.sum())


def descend(rows: list[np.ndarray], signs: np.ndarray, ratios: np.ndarray, cost: float = 1.0,
            epochs: int = 20, seed: int = 5) -> tuple[np.ndarray, float]:
    """Dual coordinate descent for the hinge loss; each row has unit length, plus a bias of 1."""
    rng, weights, bias = np.random.default_rng(seed), np.zeros(len(ratios)), 0.0
    scaled = [ratios[r] / max(np.sqrt((ratios[r] ** 2).sum()), 1e-12) for r in rows]
    alpha = np.zeros(len(rows))
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            x, y = scaled[i], signs[i]
            slope = y * (weights[rows[i]] @ x + bias) - 1
            new = min(max(alpha[i] - slope / (x @ x + 1), 0), cost)
            if new != alpha[i]:
                step = (new - alpha[i]) * y
                weights[rows[i]] += step * x
                bias += step
                alpha[i] = new
    return weights * ratios, bias


def _counted(share: float):
    """Counts of n-grams by label over all rows, and the n-grams of a share of the rows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, names = np.zeros((2, FEATURES), np.int64), ["feature", "bad", "good", "label", "row"]
        kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
        for batch in batches:
            labels, picks = batch["quality"].to_pylist(), batch["pick"].to_pylist()
            rows = []
            for label, pick, found in zip(labels, picks, text_features(batch["text"])):
                totals[label, found] += 1
                if pick < share:
                    rows.append((label, np.sort(found).astype("<u4").tobytes()))
            if rows:
                none = [None] * len(rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip([none, none, none, *zip(*rows)], kinds)], names)
        held = np.flatnonzero(totals.any(axis=0))
        none = [None] * len(held)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in
             zip([held.astype(np.int32), totals[0, held], totals[1, held], none, none], kinds)], names)
    return count


def fit_quality(docs: DataFrame, labels: DataFrame, usable: Column, documents: int = 20_000,
                fitted: int = 4000) -> QualityModel | None:
    """Learn from the rows of ``docs`` (doc_id, text) where ``usable`` holds and ``labels`` has a quality.

    N-grams are counted in at most ``documents`` labelled texts (20,000 unless
    given), chosen by a hash of the doc_id, and the linear model is fitted on
    about ``fitted`` of them. A doc_id labelled both good and bad counts as
    bad. None without labelled rows.
    """
    known = (labels.filter(usable & F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
             .orderBy(F.xxhash64("doc_id", F.lit(5)), "doc_id").limit(documents))
    known = cut_lineage(known)
    total = known.count()
    if not total:
        return None
    pick = F.pmod(F.xxhash64("text", F.lit(5)), F.lit(1 << 30)) / (1 << 30)
    read = docs.filter(usable).select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit(""))
                                      .alias("text"))
    rows = read.join(F.broadcast(known), "doc_id").select("text", "quality", pick.alias("pick"))
    found = cut_lineage(mapped(rows, _counted(fitted / total),
                               "feature int, bad long, good long, label int, row binary"))
    # At most FEATURES rows, and the chosen sample.
    counts = found.filter("row IS NULL").groupBy("feature").agg(
        F.sum("bad").alias("bad"), F.sum("good").alias("good")).toPandas()
    sample = found.filter("row IS NOT NULL").select("label", "row").toPandas() \
        .sort_values(["label", "row"], ignore_index=True)
    if sample.empty:
        return None
    good, bad = np.zeros(FEATURES), np.zeros(FEATURES)
    good[counts["feature"]], bad[counts["feature"]] = counts["good"], counts["bad"]
    ratios = log_ratios(good, bad)
    vectors = [np.frombuffer(r, "<u4") for r in sample["row"]]
    weights, bias = descend(vectors, np.where(sample["label"] == 1, 1.0, -1.0), ratios)
    return QualityModel(ratios.astype(np.float32), weights.astype(np.float32), bias, 3.0)


def quality_scores(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id and score, higher for texts more likely good.

    The whole text counts; null and empty texts get the score of a text
    without n-grams, and without a model every score is 0.5.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margins = np.zeros(batch.num_rows) if model is None else np.array(
                [model.slope * model.margin(f) for f in text_features(batch["text"])])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(1 / (1 + np.exp(-margins)), pa.float64())],
                ["doc_id", "score"])

    read = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string"))
    return mapped(read, score, "doc_id long, score double")
