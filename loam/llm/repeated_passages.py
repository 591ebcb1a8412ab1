"""Passages that several documents share, found as runs of sentences and cut from all but the first.

Every run of a few consecutive sentences is hashed and grouped over the whole
corpus. Of a run that stands in several places the first one stays, by doc_id
and place; sentences that any other place covers are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loam.llm.texts import hashed_words, mapped, mixed, span_hashes, text_buffer
from loam.session import cut_lineage

SENTENCES, WORDS = 3, 20
UNBROKEN = 12
NO_ID = 2**63 - 1
STOPS = np.isin(np.arange(256), [ord(c) for c in ".!?"])
LINE_END = 10


class Sentences:
    """The sentences of all texts of a batch, as word numbers, and the runs that start at each.

    A sentence ends with a word that ends in a full stop, question or
    exclamation mark, or at a line's end. Where ``UNBROKEN`` words pass without
    one, as in tables and lists, so does every sixth word on average, chosen by
    its hash, and a word that follows itself; the same passage is thus cut
    alike wherever it stands.
    """

    def __init__(self, column: pa.Array):
        self.data, self.at = text_buffer(column)
        self.words, self.starts, self.ends, self.word_at = hashed_words(column)
        n = len(self.words)
        if not n:
            self.bounds, self.first = np.zeros(1, np.int64), np.zeros(len(self.at), np.int64)
            return
        lines = np.cumsum(self.data == LINE_END)
        stop = STOPS[self.data[self.ends - 1]]
        stop[:-1] |= lines[self.starts[1:]] > lines[self.ends[:-1] - 1]
        # Before looking back for silence, or a text would be cut by what precedes it in the batch.
        stop[self.word_at[1:][self.word_at[1:] > 0] - 1] = True
        known = np.concatenate([[0], np.cumsum(stop)])
        place = np.arange(n)
        quiet = (known[1:] == known[np.maximum(place - UNBROKEN, 0)]) & (place >= UNBROKEN)
        again = np.append(False, self.words[1:] == self.words[:-1])
        stop |= quiet & ((self.words % np.uint64(6) == 0) | again)
        self.bounds = np.concatenate([[0], np.flatnonzero(stop) + 1])
        self.first = np.searchsorted(self.bounds, self.word_at)

    def run_ends(self) -> np.ndarray:
        """For each sentence the end of the shortest run from it on that is long enough, or 0.

        A run has SENTENCES sentences and WORDS words at least, all of one text.
        """
        start = np.arange(len(self.bounds) - 1)
        end = np.maximum(start + SENTENCES,
                         np.searchsorted(self.bounds, self.bounds[:-1] + WORDS))
        return np.where(end <= self.first[np.searchsorted(self.first, start, "right")], end, 0) \
            if len(start) else start

    def runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, first sentence within it, and hash of every run."""
        ends = self.run_ends()
        start = np.flatnonzero(ends)
        if not len(start):
            return start, start, start.astype(np.uint64)
        place = np.arange(len(self.words)) - np.repeat(self.bounds[:-1], np.diff(self.bounds))
        weighted = self.words * (mixed(place.astype(np.uint64)) | np.uint64(1))
        owner = np.searchsorted(self.first, start, "right") - 1
        hashes = span_hashes(mixed(np.add.reduceat(weighted, self.bounds[:-1])), start, ends[start])
        return owner, start - self.first[owner], hashes


def _run_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        owner, at, hashes = Sentences(batch["text"]).runs()
        owner = pa.array(owner)
        yield pa.RecordBatch.from_arrays(
            [pa.array(hashes.view(np.int64)), batch["doc_id"].take(owner),
             batch["text_hash"].take(owner), pa.array(at.astype(np.int32))],
            ["run", "doc_id", "text_hash", "at"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        split, rows = Sentences(batch["text"]), []
        ends = split.run_ends()
        for k, at in enumerate(batch["at"].to_pylist()):
            first, last = split.first[k], split.first[k + 1]
            gone = np.zeros(last - first, bool)
            for a in at:
                gone[a:ends[first + a] - first] = True
            # A sentence reaches to the start of the next, so white space goes with it.
            edges = np.append(split.starts[split.bounds[first:last]], split.at[k + 1])
            edges[0] = split.at[k]
            change = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(int)))
            spans = edges[change].reshape(-1, 2)
            text, kept, removed, end = split.data, [], [], split.at[k]
            for a, b in spans:
                kept.append(text[end:a].tobytes())
                removed.append(text[a:b].tobytes().decode("utf-8", "replace"))
                end = b
            kept.append(text[end:split.at[k + 1]].tobytes())
            rows.append((int(gone.sum()), removed, b"".join(kept).decode("utf-8", "replace")))
        counts, removed, kept = zip(*rows)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["first_ids"], pa.array(counts, pa.int64()),
             pa.array(removed, pa.list_(pa.string())), pa.array(kept, pa.string())],
            ["doc_id", "first_ids", "n_sentences", "removed", "text"])


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Documents (doc_id, text) that repeat a passage of another place, without the passage.

    Per document that loses sentences: doc_id; first_ids, the documents where
    its passages stand first (its own id if it repeats itself); n_sentences
    removed; removed, the passages; and text, what is left. Documents without
    a repeated passage have no row. Null and empty texts hold none. Rows that
    repeat both doc_id and text count as one document and are returned once;
    rows without a doc_id come last in order. Other columns are ignored.
    """
    read = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string"),
                       F.xxhash64("text").alias("text_hash"))
    found = mapped(read, _run_rows, "run long, doc_id long, text_hash long, at int")
    # Rows without a doc_id come last.
    place = F.struct(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), "text_hash", "at")
    first = (found.groupBy("run").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
             .filter("n > 1").drop("n"))
    again = found.join(first, "run").filter(place != F.col("first"))
    # What a document loses is bounded by its own length.
    lost = cut_lineage(again.groupBy("doc_id", "text_hash").agg(
        F.collect_list("at").alias("at"),
        F.array_sort(F.collect_set(F.nullif("first.id", F.lit(NO_ID)))).alias("first_ids")))
    row = F.xxhash64("doc_id", "text_hash").alias("row")
    texts = read.select(row, "text_hash", "text")
    affected = texts.join(lost.select(row, "*"), ["row", "text_hash"]).select(
        "doc_id", "text_hash", "text", "at", "first_ids")
    return mapped(affected, _cut, "doc_id long, first_ids array<long>, n_sentences long, "
                                  "removed array<string>, text string")
