"""The best documents for every text of a query table, by the Best Position Algorithm.

A document's terms meet those of the queries where the document is read, and
only these terms' counts are kept. A block of documents then gets one list per
term, highest impact first. A search reads all lists of its terms in step. Each
new document is looked up in the other lists at once, which also tells its
places there. A list's best position is the end of the places seen without a
gap, so an unseen document can't have more from that list than its next place
holds. The search stops once these impacts sum to less than the last score that
still counts; at an equal sum it goes on, as ties go by doc_id. A task carries
its best documents from block to block, so later blocks stop sooner.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loam.llm.texts import LOWER, hashed_words, mapped
from loam.session import cut_lineage

# Terms are runs of ASCII letters, digits and any character beyond ASCII.
BETWEEN_TERMS = np.ones(256, bool)
BETWEEN_TERMS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
QUERY_BYTES = 8 << 20
BLOCK_POSTINGS = 1 << 20
FIRST_STEP = 32
COUNTED = "doc_id long, terms binary, times binary, length long, term int, documents long"


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, as many as its length says."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


@dataclass
class Queries:
    """A block of queries: their distinct terms' hashes, and each query's terms and repeats."""

    ids: list
    numbers: list[int]
    hashes: np.ndarray
    terms: list[np.ndarray]
    repeats: list[np.ndarray]

    @classmethod
    def of(cls, rows: list[tuple[int, int | None, str | None]]) -> Queries:
        numbers, ids, texts = (list(c) for c in zip(*rows))
        words, _, _, at = hashed_words(pa.array(texts, pa.large_string()), LOWER, BETWEEN_TERMS)
        hashes, place = np.unique(words, return_inverse=True)
        own = [np.unique(place[a:b], return_counts=True) for a, b in zip(at[:-1], at[1:])]
        return cls(ids, numbers, hashes, [t for t, _ in own], [n for _, n in own])


def query_blocks(items: DataFrame, most_bytes: int) -> Iterator[Queries]:
    """The queries in blocks of bounded size; never all of them are on the driver at once."""
    rows, held = [], 0
    for number, row in enumerate(items.select(F.col("item_id").cast("long"), "text")
                                 .toLocalIterator()):
        size = len(row["text"] or "") + 100
        if rows and held + size > most_bytes:
            yield Queries.of(rows)
            rows, held = [], 0
        rows.append((number, row["item_id"], row["text"]))
        held += size
    if rows:
        yield Queries.of(rows)


def term_counts(docs: DataFrame, hashes: np.ndarray) -> DataFrame:
    """How often each document holds each query term, and in how many documents a term is.

    Rows with a doc_id are documents with a query term: the terms' numbers, how
    often each occurs, and the document's length in terms. The others are
    partial sums of one task: a term and its documents, or, with term -1, all
    documents that hold a term and their length.
    """
    maybe = np.zeros(1 << 20, bool)
    maybe[hashes >> np.uint64(44)] = True

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found_in, documents, length = np.zeros(len(hashes), np.int64), 0, 0
        kinds = [pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int32(), pa.int64()]
        names = ["doc_id", "terms", "times", "length", "term", "documents"]

        def rows(*columns) -> pa.RecordBatch:
            n = max(len(c) for c in columns if c is not None)
            return pa.RecordBatch.from_arrays(
                [pa.nulls(n, k) if c is None else pa.array(c, k) for c, k in zip(columns, kinds)],
                names)

        for batch in batches:
            words, _, _, at = hashed_words(batch["text"], LOWER, BETWEEN_TERMS)
            n = np.diff(at)
            documents, length = documents + np.count_nonzero(n), length + int(n.sum())
            near = np.flatnonzero(maybe[words >> np.uint64(44)])
            place = np.searchsorted(hashes, words[near])
            place[place == len(hashes)] = 0
            hit = hashes[place] == words[near] if len(hashes) else np.zeros(0, bool)
            text = np.searchsorted(at, near[hit], side="right") - 1
            pairs, times = np.unique(text * len(hashes) + place[hit], return_counts=True)
            text, term = np.divmod(pairs, max(1, len(hashes)))
            found_in += np.bincount(term, minlength=len(hashes))
            held, first = np.unique(text, return_index=True)
            if len(held):
                term, times = term.astype("<i4"), times.astype("<i4")
                cuts = list(zip(first, np.append(first[1:], len(text))))
                yield rows(batch["doc_id"].take(pa.array(held)),
                           [term[a:b].tobytes() for a, b in cuts],
                           [times[a:b].tobytes() for a, b in cuts], n[held], None, None)
        held = np.flatnonzero(found_in)
        yield rows(None, None, None, np.append(np.zeros(len(held), np.int64), length),
                   np.append(held, -1), np.append(found_in[held], documents))

    read = docs.filter("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"),
                                                    F.col("text").cast("string"))
    return mapped(read, count, COUNTED)


@dataclass
class Best:
    """The highest-scoring documents of one query so far, ties by ascending doc_id."""

    size: int
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    scores: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        fit = scores >= max(1, self.least())
        if fit.any():
            ids, scores = np.append(self.ids, ids[fit]), np.append(self.scores, scores[fit])
            order = np.lexsort((ids, -scores))[:self.size]
            self.ids, self.scores = ids[order], scores[order]

    def least(self) -> int:
        """The score a further document has to reach."""
        return int(self.scores[-1]) if len(self.scores) == self.size else 0


class ImpactLists:
    """One list per term over a block of documents, highest impact first.

    ``entry_at`` says where each document's entries start; ``term`` and
    ``impact`` have one value an entry.
    """

    def __init__(self, ids: np.ndarray, entry_at: np.ndarray, term: np.ndarray,
                 impact: np.ndarray, terms: int) -> None:
        self.ids, self.entry_at, self.term, self.impact = ids, entry_at, term, impact
        order = np.lexsort((-impact, term))
        self.row = np.repeat(np.arange(len(ids)), np.diff(entry_at))[order]
        self.height = impact[order]
        self.place = np.empty(len(order), np.int64)
        self.place[order] = np.arange(len(order))
        self.list_at = np.searchsorted(term[order], np.arange(terms + 1))
        self.unseen = np.ones(len(order), bool)
        self.weight = np.zeros(terms, np.int64)

    def search(self, terms: np.ndarray, weights: np.ndarray, best: Best) -> int:
        """Add this block's best documents for the weighted terms; how many were looked at."""
        terms, weights = terms[weights > 0], weights[weights > 0]
        at, end = self.list_at[terms].copy(), self.list_at[terms + 1]
        known, step = np.zeros(len(self.ids), bool), FIRST_STEP
        self.weight[terms] = weights
        touched = []
        while True:
            left = at < end
            terms, weights, at, end = terms[left], weights[left], at[left], end[left]
            most = int(weights @ self.height[at])
            if most <= 0 or most < best.least():
                break
            read = self.row[spread(at, np.minimum(step, end - at))]
            new = np.unique(read[~known[read]])
            known[new] = True
            size = self.entry_at[new + 1] - self.entry_at[new]
            entries = spread(self.entry_at[new], size)
            parts = self.weight[self.term[entries]] * self.impact[entries]
            if len(new):
                best.add(self.ids[new], np.add.reduceat(parts, np.cumsum(size) - size))
                places = self.place[entries[parts > 0]]
                self.unseen[places] = False
                touched.append(places)
            for i, (a, b) in enumerate(zip(at, end)):
                gap = int(self.unseen[a:b].argmax())
                at[i] = a + gap if self.unseen[a + gap] else b
            step *= 2
        for places in touched:
            self.unseen[places] = True
        self.weight[:] = 0
        return int(np.count_nonzero(known))


def _blocks(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple]:
    """Documents of several batches together, until they have ``most`` entries."""
    held, size = [], 0
    for batch in batches:
        terms, times = (np.frombuffer(b"".join(batch[c].to_pylist()), "<i4").astype(np.int64)
                        for c in ("terms", "times"))
        entries = np.array([len(t) // 4 for t in batch["terms"].to_pylist()], np.int64)
        held.append((batch["doc_id"].to_numpy(), batch["length"].to_numpy(), entries, terms, times))
        size += len(terms)
        if size >= most:
            yield tuple(np.concatenate(c) for c in zip(*held))
            held, size = [], 0
    if size:
        yield tuple(np.concatenate(c) for c in zip(*held))


def _search_block(docs: DataFrame, queries: Queries, top: int) -> DataFrame:
    counted = cut_lineage(term_counts(docs, queries.hashes))
    sums = counted.filter("term IS NOT NULL").groupBy("term").agg(
        F.sum("documents"), F.sum("length")).collect()  # a row per query term
    holding = {term: n for term, n, _ in sums}
    documents = holding.pop(-1, 0)
    length = next((total for term, _, total in sums if term == -1), 0)
    weight = np.zeros(len(queries.hashes), np.int64)
    for term, n in holding.items():
        weight[term] = floor(1000 * log((2 * documents + 2) / (2 * n + 1)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(top) for _ in queries.ids]
        for ids, n, entries, term, times in _blocks(batches, BLOCK_POSTINGS):
            norm = np.repeat(75 + 25 * n * documents // length, entries)
            impact = 1_000_000_000 * times // (1000 * times + 12 * norm)
            lists = ImpactLists(ids, np.append(0, np.cumsum(entries)), term, impact, len(weight))
            for found, terms, repeats in zip(best, queries.terms, queries.repeats):
                lists.search(terms, weight[terms] * repeats, found)
        for number, item, found in zip(queries.numbers, queries.ids, best):
            if len(found.ids):
                n = len(found.ids)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number] * n, pa.int64()), pa.array([item] * n, pa.int64()),
                     pa.array(found.ids), pa.array(found.scores)],
                    ["query", "item_id", "doc_id", "score"])

    rows = counted.filter("doc_id IS NOT NULL").select("doc_id", "terms", "times", "length")
    return cut_lineage(mapped(rows, search, "query long, item_id long, doc_id long, score long"))


def ranked_search(docs: DataFrame, items: DataFrame, top: int = 20,
                  query_bytes: int = QUERY_BYTES) -> DataFrame:
    """The ``top`` rows of ``docs`` (doc_id, text) that score highest for each row of ``items``.

    ``items`` has item_id and text. A term is a longest run of ASCII letters,
    digits and characters beyond ASCII, A-Z counting as a-z. A score is the sum,
    over the item's terms and their repeats, of the term's weight (higher for
    rarer terms) times its saturated, length-adjusted frequency in the document,
    in whole numbers. Returns item_id, rank (from 1), doc_id and score; only
    scores above 0, and equal scores by ascending doc_id.

    Null and empty texts hold no terms: they are never found and, as items, find
    nothing. Rows without a doc_id are left out. Repeated rows of either table
    each count and are each ranked. Items are searched in blocks of at most
    ``query_bytes`` characters (one longer item makes a block of its own), each
    against all documents.
    """
    found = [_search_block(docs, block, top) for block in query_blocks(items, query_bytes)]
    if not found:
        return docs.sparkSession.createDataFrame(
            [], "item_id long, rank int, doc_id long, score long")
    rows = reduce(DataFrame.union, found)
    order = [F.desc("score"), F.asc("doc_id")]
    # Two steps, so that no task ranks what every task found for an item.
    part = Window.partitionBy("query", F.pmod(F.xxhash64("doc_id"), F.lit(32))).orderBy(*order)
    whole = Window.partitionBy("query").orderBy(*order)
    return (rows.withColumn("rank", F.row_number().over(part)).filter(F.col("rank") <= top)
            .withColumn("rank", F.row_number().over(whole)).filter(F.col("rank") <= top)
            .select("item_id", "rank", "doc_id", "score"))
