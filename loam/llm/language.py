"""Language of a text by a convolutional network over its bytes.

Filters of two to four bytes slide over one-hot bytes; each filter keeps its
largest response within a fixed-length window, and a softmax layer over these
maxima gives the window's language. A text's windows cover all of it, and their
log-probabilities are averaged.

A filter over one-hot bytes is a table lookup per byte, so a trained network
is applied by adding rows of small tables, and its gradient touches only the
bytes at which a filter peaked.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loam.llm.texts import BLOCK, mapped, text_buffer

WIDTHS = (2, 3, 4)
FILTERS = 16
WINDOW = 256
OVERLAP = max(WIDTHS) - 1
UNDETERMINED = "und"
RUN_SLOTS = 1 << 24
ODD_RUNS = 3
LIKELIEST = 3
LETTERS = np.where(np.arange(256) >= 128, np.arange(256), 0).astype(np.uint8)
LETTERS[97:123] = LETTERS[65:91] = np.arange(97, 123)


@dataclass
class LetterRuns:
    """Runs of three letters seen in each language, and the least share a text of it has of them."""

    seen: np.ndarray
    least: np.ndarray

    def resembles(self, data: np.ndarray, at: np.ndarray, languages: np.ndarray) -> np.ndarray:
        """Whether each text has the runs of one of its ``languages`` (a row of numbers a text).

        One odd letter, which spoils three runs, is let pass in a text of any length.
        """
        known, total = known_runs(np.unpackbits(self.seen).view(bool), data, at, languages)
        return (known + ODD_RUNS >= self.least[languages] * total[:, None]).any(axis=1)


def letter_runs(data: np.ndarray, at: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every letter with its neighbours as one number, and its text's number, block by block.

    Letters are a-z in either case and all bytes beyond ASCII; others count as blanks.
    """
    fresh = np.zeros(len(data) + 1, bool)
    fresh[at] = True
    for a in range(0, len(data), BLOCK):
        b = min(len(data), a + BLOCK)
        near = LETTERS[data[max(0, a - 1):b + 1]].astype(np.int64)
        near = np.concatenate([[0] * (a == 0), near, [0] * (b == len(data))]).astype(np.int64)
        place = np.flatnonzero(near[1:-1])
        before = np.where(fresh[a + place], 0, near[place])
        after = np.where(fresh[a + place + 1], 0, near[place + 2])
        yield before << 16 | near[place + 1] << 8 | after, np.searchsorted(at, a + place, "right") - 1


def run_slots(runs: np.ndarray, languages: np.ndarray) -> np.ndarray:
    """Where a language's runs are marked; all languages share one table of fixed size."""
    return runs * (languages * 0x9E3778 + 1) & (RUN_SLOTS - 1)


def known_runs(seen: np.ndarray, data: np.ndarray, at: np.ndarray,
               languages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's runs that are marked for each of its languages, and all its runs."""
    n = len(at) - 1
    known, total = np.zeros(languages.shape), np.zeros(n)
    for runs, owner in letter_runs(data, at):
        total += np.bincount(owner, minlength=n)
        for k, column in enumerate(languages.T):
            known[:, k] += np.bincount(owner, seen[run_slots(runs, column[owner])], n)
    return known, total


def fit_letter_runs(windows: np.ndarray, labels: np.ndarray, texts: np.ndarray,
                    languages: int) -> LetterRuns:
    """Mark the runs of the labelled windows; a fifth of the texts tells what share others have.

    The least share is two thirds of what all but one in twenty of the texts
    left out have, or half where no text of a language was left out.
    """
    def marked(some: np.ndarray) -> np.ndarray:
        seen = np.zeros(RUN_SLOTS, bool)
        for runs, owner in letter_runs(windows[some].reshape(-1), np.arange(some.sum() + 1) * WINDOW):
            seen[run_slots(runs, labels[some][owner])] = True
        return seen

    out = texts // (1 << 30) % 5 == 0
    known, total = known_runs(marked(~out), windows[out].reshape(-1),
                              np.arange(out.sum() + 1) * WINDOW, labels[out][:, None])
    shares, least = known[:, 0] / np.maximum(total, 1), np.full(languages, 0.5)
    for k in np.unique(labels[out]):
        least[k] = np.quantile(shares[(labels[out] == k)], 0.05) * 2 / 3
    return LetterRuns(np.packbits(marked(np.ones(len(texts), bool))), least)


@dataclass
class ByteNetwork:
    """Filter tables (width, 256, filters), filter biases, and the softmax layer."""

    languages: list[str]
    tables: list[np.ndarray]
    biases: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    letters: LetterRuns | None = None

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's largest response in each window, and where it is."""
        peaks, places = [], []
        for width, table in zip(WIDTHS, self.tables):
            n = windows.shape[1] - width + 1
            total = table[0][windows[:, :n]]
            for k in range(1, width):
                total += table[k][windows[:, k:k + n]]
            place = total.argmax(axis=1)
            places.append(place)
            peaks.append(np.take_along_axis(total, place[:, None], axis=1)[:, 0])
        return np.concatenate(peaks, axis=1) + self.biases, np.concatenate(places, axis=1)

    def peaks(self, windows: np.ndarray) -> np.ndarray:
        """The largest responses alone, with the first two bytes of a filter looked up as one."""
        pairs = windows[:, :-1].astype(np.intp) * 256 + windows[:, 1:]
        found = []
        for width, table, joined in zip(WIDTHS, self.tables, self._pairs()):
            n = windows.shape[1] - width + 1
            total = joined.take(pairs[:, :n], axis=0, mode="clip")
            for k in range(2, width):
                total += table[k].take(windows[:, k:k + n], axis=0, mode="clip")
            found.append(total.max(axis=1))
        return np.concatenate(found, axis=1) + self.biases

    def _pairs(self) -> list[np.ndarray]:
        if not hasattr(self, "_joined"):
            self._joined = [(t[0][:, None] + t[1][None]).reshape(65536, -1) for t in self.tables]
        return self._joined

    def log_probabilities(self, peaks: np.ndarray) -> np.ndarray:
        scores = np.maximum(peaks, 0) @ self.weights + self.bias
        scores -= scores.max(axis=1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def window_starts(at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the windows that cover each text start, where their text ends, and each text's number.

    Neighbours overlap so that no filter misses a place, and the last window
    reaches back from the text's end.
    """
    step, sizes = WINDOW - OVERLAP, np.diff(at)
    counts = np.where(sizes > 0, np.maximum(1, -(-(sizes - OVERLAP) // step)), 0)
    owner = np.repeat(np.arange(len(sizes)), counts)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = at[owner] + np.clip(nth * step, 0, np.maximum(0, sizes[owner] - WINDOW))
    return start, at[owner + 1], counts


def window_bytes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """One row of bytes for each window; a short text is padded with zeros."""
    places = start[:, None] + np.arange(WINDOW)
    return np.where(places < end[:, None], data[np.minimum(places, len(data) - 1)], 0)


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = 6,
          rate: float = 0.01, batch: int = 64, seed: int = 7) -> ByteNetwork:
    """Fit the network to labelled windows by Adam on the cross entropy."""
    rng, n = np.random.default_rng(seed), len(WIDTHS) * FILTERS
    net = ByteNetwork(
        languages, [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
        np.zeros(n, np.float32), rng.normal(0, 0.1, (n, len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32))
    values = [*net.tables, net.biases, net.weights, net.bias]
    first, second, steps = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for k in range(0, len(order), batch):
            some = order[k:k + batch]
            x, steps = windows[some], steps + 1
            peaks, places = net.responses(x)
            wrong = np.exp(net.log_probabilities(peaks))
            wrong[np.arange(len(some)), labels[some]] -= 1
            wrong /= len(some)
            back = (wrong @ net.weights.T) * (peaks > 0)
            slopes = []
            for i, width in enumerate(WIDTHS):
                own = slice(i * FILTERS, (i + 1) * FILTERS)
                slope = np.zeros_like(net.tables[i])
                for j in range(width):
                    seen = np.take_along_axis(x, places[:, own] + j, axis=1)
                    np.add.at(slope[j], (seen, np.arange(FILTERS)[None]), back[:, own])
                slopes.append(slope)
            slopes += [back.sum(axis=0), np.maximum(peaks, 0).T @ wrong, wrong.sum(axis=0)]
            for v, m, s, g in zip(values, first, second, slopes):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                v -= rate * (m / (1 - 0.9**steps)) / (np.sqrt(s / (1 - 0.999**steps)) + 1e-8)
    return net


def training_windows(docs: DataFrame, usable: Column, texts: int,
                     windows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str]]:
    """Up to ``windows`` evenly spread windows of each of up to ``texts`` distinct texts a language.

    Of each language those texts come that are first by a hash, so copies count
    once, every text has the same chance and a repeated run takes the same
    ones. Returns the windows, their language's number, their text's hash and
    the languages. At most about twice ``texts`` a language reach the driver.
    """
    labelled = docs.filter(usable).filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")) \
        .select("lang", "text", F.xxhash64("text", F.lit(3)).alias("hash"))
    counts = labelled.groupBy("lang").agg(F.approx_count_distinct("hash").alias("n")).collect()
    if not counts:
        none = np.zeros(0, np.int64)
        return np.zeros((0, WINDOW), np.uint8), none, none, []
    # Twice the share that is needed on average, so that a language hardly ever falls short.
    limits = [F.lit(v) for r in counts
              for v in (r["lang"], int(min(1.0, 2 * texts / max(1, r["n"])) * (1 << 30)))]
    chosen = labelled.filter(F.pmod("hash", F.lit(1 << 30)) < F.create_map(*limits)[F.col("lang")])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            data, at = text_buffer(batch["text"])
            start, end, counts = window_starts(at)
            last, rows = np.cumsum(counts), []
            for lang, text, a, b in zip(batch["lang"].to_pylist(), batch["hash"].to_pylist(),
                                        last - counts, last):
                if (lang, text) not in seen:
                    seen.add((lang, text))
                    some = np.unique(np.linspace(a, b - 1, windows).astype(int))
                    rows.append((lang, text, window_bytes(data, start[some], end[some]).tobytes()))
            langs, hashes, data = zip(*rows) if rows else ([],) * 3
            yield pa.RecordBatch.from_arrays(
                [pa.array(langs, pa.string()), pa.array(hashes, pa.int64()),
                 pa.array(data, pa.binary())], ["lang", "hash", "windows"])

    rows = mapped(chosen, cut, "lang string, hash long, windows binary").dropDuplicates(
        ["lang", "hash"]).toPandas()
    rows["order"] = rows["hash"] % (1 << 30)
    rows = rows.sort_values(["lang", "order", "hash"]).groupby("lang").head(texts)
    languages = sorted(rows["lang"].unique())
    sizes = rows["windows"].str.len().to_numpy(np.int64) // WINDOW
    x = np.frombuffer(b"".join(rows["windows"]), np.uint8).reshape(-1, WINDOW)
    return (x, np.repeat(np.searchsorted(languages, rows["lang"].to_numpy(str)), sizes),
            np.repeat(rows["hash"].to_numpy(np.int64), sizes), languages)


def fit_languages(docs: DataFrame, usable: Column, texts: int = 750,
                  windows: int = 6) -> ByteNetwork | None:
    """Train on the rows of ``docs`` (text, lang) where ``usable`` holds and lang is not null.

    The network is fitted on up to ``texts`` distinct texts of each language
    (750 unless given) with up to ``windows`` windows each, however rare the
    language is among the rows. None if no row is usable.
    """
    docs = docs.select(F.col("text").cast("string"), F.col("lang").cast("string"), "doc_id")
    x, y, hashes, languages = training_windows(docs, usable, texts, windows)
    if not languages:
        return None
    network = train(x, y, languages)
    network.letters = fit_letter_runs(x, y, hashes, len(languages))
    return network


def predicted_languages(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """``docs`` (doc_id, text, other columns are dropped) with lang_pred and its probability, score.

    The whole text counts. Null texts and those without a letter are
    ``und`` with score 0, as is everything if there is no network.
    """
    read = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string"),
                       F.xxhash64("text").alias("text_hash"),
                       F.coalesce(F.col("text").cast("string").rlike(r"\p{L}"), F.lit(False))
                       .alias("letters"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            langs, scores = np.full(n, UNDETERMINED, object), np.zeros(n)
            data, at = text_buffer(batch["text"])
            if network is not None and len(data):
                total = _summed(network, data, at)
                shares = np.exp(total - total.max(axis=1, keepdims=True))
                shares /= shares.sum(axis=1, keepdims=True)
                known = batch["letters"].to_numpy(zero_copy_only=False)
                langs[known] = np.array(network.languages, object)[shares.argmax(axis=1)][known]
                scores[known] = shares.max(axis=1)[known]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], pa.array(langs, pa.string()),
                 pa.array(scores, pa.float64())], ["doc_id", "text_hash", "lang_pred", "score"])

    return mapped(read, predict, "doc_id long, text_hash long, lang_pred string, score double")


def unlike_languages(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """The rows of ``docs`` (doc_id, text) whose text resembles no language of the network.

    The network always prefers some language, also for a text in none of them,
    so the text must also have the runs of letters of one of the likeliest.
    Texts without letters are not judged. Columns: doc_id and text_hash.
    """
    read = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string"),
                       F.xxhash64("text").alias("text_hash"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = text_buffer(batch["text"])
            if len(data):
                likeliest = np.argsort(-_summed(network, data, at), axis=1)[:, :LIKELIEST]
                unlike = ~network.letters.resembles(data, at, likeliest)
                yield batch.select(["doc_id", "text_hash"]).filter(pa.array(unlike))

    return mapped(read, judge, "doc_id long, text_hash long")


def _summed(network: ByteNetwork, data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Mean log-probabilities over each text's windows, a few windows at a time."""
    start, end, counts = window_starts(at)
    scores = np.concatenate([
        network.log_probabilities(network.peaks(window_bytes(data, start[k:k + 32], end[k:k + 32])))
        for k in range(0, len(start), 32)])
    owner = np.repeat(np.arange(len(counts)), counts)
    total = [np.bincount(owner, column, len(counts)) for column in scores.T]
    return np.stack(total, axis=1) / np.maximum(counts, 1)[:, None]
