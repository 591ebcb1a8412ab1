"""Quality rules: plain counts with fixed limits, then a calibrated n-gram classifier.

A text fails at once if it is very short or mostly repeats itself. The others
are judged by logistic regression on how often hashed byte and word n-grams
occur in them. It is trained on labelled texts; other labelled texts calibrate
its scores, so that a score of 0.3 means that three in ten such texts are good.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loam.llm.texts import AS_WRITTEN, SPACE, hashed_words, mapped, mixed, runs, text_buffer
from loam.session import cut_lineage

LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
WINDOW = 8
# A text is bad below the first share of good texts, and doubtful below the second.
LEAST_GOOD, SURELY_GOOD = 0.5, 0.8
FEATURES = 1 << 17
SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _per_text(marks: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many marks each text has, for texts that start (and the last ends) at ``at``."""
    return np.diff(np.append(0, np.cumsum(marks, dtype=np.int64))[at])


def repeated_words(words: np.ndarray, word_at: np.ndarray) -> np.ndarray:
    """Per text: words inside a window of eight words that the text has twice or more."""
    found = runs(words, tuple(range(WINDOW)))
    text = np.repeat(np.arange(len(word_at) - 1), np.diff(word_at))
    places = np.flatnonzero(text[:len(found)] == text[WINDOW - 1:])
    _, group, size = np.unique(mixed(found[places] + text[places].astype(np.uint64)),
                               return_inverse=True, return_counts=True)
    first = places[size[group] > 1]
    edge = np.zeros(len(words) + 1, np.int64)
    edge[first] += 1
    np.subtract.at(edge, first + WINDOW, 1)
    return _per_text(np.cumsum(edge[:-1]) > 0, word_at)


def repeated_lines(text: str | None) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\v\f\r")]
    return len(lines) - len(set(lines))


def rule_counts(column: pa.Array) -> dict[str, np.ndarray]:
    """The counts that the rules use, for each text of a batch; null has none."""
    data, at = text_buffer(column)
    words, _, _, word_at = hashed_words(column, AS_WRITTEN)
    inside = ~SPACE[data] & (data & 0xC0 != 0x80)  # a character's first byte
    return {"n_words": np.diff(word_at), "word_chars": _per_text(inside, at),
            "n_symbols": _per_text(SYMBOL[data], at),
            "n_dup_lines": np.array([repeated_lines(t.as_py()) for t in column], np.int64),
            "n_repeat_words": repeated_words(words, word_at)}


def _places(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - 17)).astype(np.int64)


def ngrams(column: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Numbers below FEATURES for every n-gram of a batch, and where each text's start.

    One pair for runs of four bytes, one for words, one for pairs of words. A
    pair may reach over the end of a text, so each text leaves out its last ones.
    """
    data, at = text_buffer(column)
    part = data.astype(np.uint32)
    four = part[:-3] << 24 | part[1:-2] << 16 | part[2:-1] << 8 | part[3:] if len(part) > 3 \
        else part[:0]
    words, _, _, word_at = hashed_words(column)
    return [((four * np.uint32(2654435761) >> np.uint32(15)).astype(np.int64), at),
            (_places(words), word_at), (_places(runs(words, (0, 1))), word_at)]


LENGTHS = (4, 1, 2)


@dataclass
class RuleModel:
    """A weight for each n-gram, and the line that turns a text's sum into log-odds."""

    weights: np.ndarray
    slope: float
    shift: float

    def probabilities(self, column: pa.Array) -> np.ndarray:
        """The share of good texts among labelled ones that score like each of these."""
        total = np.zeros(len(column))
        for (found, at), size in zip(ngrams(column), LENGTHS):
            sums = np.append(0.0, np.cumsum(self.weights[found], dtype=np.float64))
            first = np.minimum(at[:-1], len(found))
            last = np.maximum(at[1:] - size + 1, first)
            total += (sums[last] - sums[first]) / np.sqrt(np.maximum(last - first, 1))
        return _share(self.slope * total + self.shift)


def _share(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def text_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The distinct n-grams of each text, and each one's count over the root of all."""
    kinds = ngrams(column)
    for k in range(len(column)):
        total = np.zeros(FEATURES)
        for (found, at), size in zip(kinds, LENGTHS):
            own = found[at[k]:max(at[k + 1] - size + 1, at[k])]
            np.add.at(total, own, 1 / np.sqrt(max(len(own), 1)))
        held = np.flatnonzero(total)
        yield held.astype("<u4"), total[held].astype("<f4")


def descend(vectors: list, signs: np.ndarray, epochs: int = 8, rate: float = 0.1,
            decay: float = 1e-5, seed: int = 11) -> np.ndarray:
    """Logistic regression by stochastic gradients, with a step of its own for each n-gram."""
    rng, weights, squares = np.random.default_rng(seed), np.zeros(FEATURES), np.full(FEATURES, 1e-4)
    share = {s: len(signs) / (2 * max(1, np.count_nonzero(signs == s))) for s in (-1, 1)}
    for _ in range(epochs):
        for i in rng.permutation(len(vectors)):
            at, x = vectors[i]
            slope = -signs[i] * share[signs[i]] * _share(-signs[i] * (weights[at] @ x)) * x \
                + decay * weights[at]
            squares[at] += slope ** 2
            weights[at] -= rate * slope / np.sqrt(squares[at])
    return weights


def calibrated(scores: np.ndarray, good: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn scores into log-odds of being good, by Newton's method.

    Aims are kept off 0 and 1 by one made-up text of each kind, so that scores
    which part the labels without error still give finite odds.
    """
    n = {k: weight[good == k].sum() for k in (True, False)}
    aim = np.where(good, (n[True] + 1) / (n[True] + 2), 1 / (n[False] + 2))
    x = np.stack([scores, np.ones(len(scores))], 1)
    line = np.array([0.0, np.log((n[True] + 1) / (n[False] + 1))])
    for _ in range(50):
        p = _share(x @ line)
        slope = x.T @ (weight * (p - aim)) + 1e-6 * line
        bend = (x * (weight * np.maximum(p * (1 - p), 1e-9))[:, None]).T @ x + 1e-6 * np.eye(2)
        step = np.linalg.solve(bend, slope)
        line = line - step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
    return float(line[0]), float(line[1])


def fit_rules(docs: DataFrame, labels: DataFrame, per_label: int = 2000) -> RuleModel | None:
    """Learn from at most ``per_label`` good and as many bad texts, chosen by a hash of doc_id.

    Every fourth of them calibrates the scores and is not trained on; there a
    text counts for as many as the sample left out, so the odds are those of
    the labelled rows. A doc_id labelled both good and bad counts as bad. None
    unless both kinds are labelled.
    """
    known = (labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality")))
    totals = dict(known.groupBy("quality").count().collect())
    if len(totals) < 2:
        return None
    order = F.xxhash64("doc_id", F.lit(11))
    chosen = [known.filter(F.col("quality") == k).orderBy(order, "doc_id").limit(per_label)
              for k in (0, 1)]
    chosen = cut_lineage(chosen[0].union(chosen[1]))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(a.tobytes(), v.tobytes()) for a, v in text_vectors(batch["text"])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["quality"], *[pa.array(c, pa.binary()) for c in
                                                      (zip(*rows) if rows else ([], []))]],
                ["doc_id", "quality", "places", "amounts"])

    read = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string"))
    rows = mapped(read.join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", "text"),
                  vectors, "doc_id long, quality int, places binary, amounts binary")
    # At most 2 * per_label ids; of rows that share one, the smallest stays.
    sample = rows.groupBy("doc_id", "quality").agg(
        F.min(F.struct("places", "amounts")).alias("v")).select("doc_id", "quality", "v.*") \
        .toPandas().sort_values("doc_id", ignore_index=True)
    good = sample["quality"].to_numpy() == 1
    if not good.any() or good.all():
        return None
    found = [(np.frombuffer(a, "<u4"), np.frombuffer(v, "<f4").astype(float))
             for a, v in zip(sample["places"], sample["amounts"])]
    held = np.zeros(len(found), bool)
    for k in (True, False):
        held[np.flatnonzero(good == k)[::4]] = True
    weights = descend([v for v, h in zip(found, held) if not h], np.where(good, 1, -1)[~held])
    scores = np.array([weights[a] @ v for (a, v), h in zip(found, held) if h])
    weight = np.array([totals[int(g)] / np.count_nonzero(good[held] == g) for g in good[held]])
    return RuleModel(weights.astype(np.float32),
                     *calibrated(scores, good[held], weight * held.sum() / weight.sum()))


def quality_rules(docs: DataFrame, model: RuleModel | None) -> DataFrame:
    """Judge every row of ``docs`` (doc_id, text) by the rules and the classifier.

    Returns doc_id, the counts n_words, word_chars, n_symbols, n_dup_lines and
    n_repeat_words, base_failed (fewer than 20 words, or over 30% of them in
    repeated windows of eight), good_share (the calibrated score), verdict
    ('good', 'doubtful' or 'bad') and kept (false for base_failed and 'bad').
    Null and empty texts have no words and fail. Repeated rows are each judged.
    Without a model good_share is null and only the counts decide.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch["text"]
            counts = rule_counts(text)
            n, again = counts["n_words"], counts["n_repeat_words"]
            failed = (n < LEAST_WORDS) | (100 * again > MOST_REPEATED_PERCENT * n)
            share = np.full(len(text), np.nan) if model is None else model.probabilities(text)
            verdict = np.where(failed | (share < LEAST_GOOD), "bad",
                               np.where(share < SURELY_GOOD, "doubtful", "good"))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *[pa.array(counts[c], pa.int64()) for c in COUNTS],
                 pa.array(failed), pa.array(share, pa.float64(), from_pandas=True),
                 pa.array(verdict.tolist(), pa.string()), pa.array(verdict != "bad")],
                ["doc_id", *COUNTS, "base_failed", "good_share", "verdict", "kept"])

    read = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string"))
    return mapped(read, judge, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS)
                  + ", base_failed boolean, good_share double, verdict string, kept boolean")
