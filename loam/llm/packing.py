"""Packing tokenised documents into sequences of fixed length, best-two-fit.

How documents share sequences depends on their lengths alone, and there are at
most as many lengths as a sequence has places. So the cluster counts pieces by
length, the driver plans over this small histogram, and the plan says where
the k-th piece of each length goes; the cluster numbers the pieces within each
length and looks their places up. Every piece takes part in one common plan,
however many partitions there are.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loam.llm.texts import mapped
from loam.session import cut_lineage

PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
SPLITS = 64
CACHED_WORDS = 400_000
LONGEST_CACHED = 64  # characters; with the number of words this bounds the cache's bytes
# Beyond so much white space in a row tiktoken runs out of stack.
MOST_SPACE = 100_000
_SPACE = re.compile(r"\s+")
# A space between white space, or after it at the end, belongs to a longer token.
_INNER_SPACE = re.compile(r"\s (?:\s|$)")


def byte_letters() -> dict[str, int]:
    """The printable letter by which byte-level vocabularies write each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class WordTokens(dict):
    """Token ids, as bytes, of words with the space before them; filled as words are met."""

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.spec, spec = tokenizer_json, json.loads(tokenizer_json)
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", []) if t["special"]}
        letters = byte_letters()
        ranks = {bytes(letters[c] for c in piece): rank
                 for piece, rank in spec["model"]["vocab"].items() if piece not in special}
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks,
                                          special_tokens=special)

    def encoded(self, text: str) -> bytes:
        if len(text) > MOST_SPACE and max(map(len, _SPACE.findall(text)), default=0) > MOST_SPACE:
            ids = Tokenizer.from_str(self.spec).encode(text, add_special_tokens=False).ids
        else:
            ids = self.encoding.encode(text, allowed_special="all", disallowed_special=())
        return np.array(ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(word) > LONGEST_CACHED:
            return self.encoded(" " + word)
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = ids = self.encoded(" " + word)
        return ids

    def ids(self, text: str) -> bytes:
        """The text's ids as unsigned little-endian 32-bit integers.

        No token spans the start of a word's leading space, so words are
        looked up one by one, unless spaces stand among other white space.
        """
        if _INNER_SPACE.search(text):
            return self.encoded(text)
        first, *words = text.split(" ")
        return self.encoded(first) + b"".join([self[word] for word in words])


@lru_cache(maxsize=2)
def word_tokens(tokenizer_json: str) -> WordTokens:
    """One table per worker process and tokenizer."""
    return WordTokens(tokenizer_json)


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int, end_id: int) -> DataFrame:
    """doc_id, piece, start, length, ids_crc32 of every piece of at most ``capacity`` tokens."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, end = word_tokens(tokenizer_json), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = tokens.ids(text.as_py() or "") + end
                total = len(ids) // 4
                start, stop, piece = 0, (total - 1) % capacity + 1, 0
                while start < total:
                    rows.append((doc_id, piece, start, stop - start,
                                 zlib.crc32(ids[4 * start:4 * stop])))
                    start, stop, piece = stop, stop + capacity, piece + 1
            columns = list(zip(*rows)) or [[]] * 5
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    read = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string"))
    return mapped(read, cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def sequence_plan(counts: np.ndarray) -> Iterator[tuple[list[int], int]]:
    """(lengths in a sequence, number of such sequences) until every counted piece is placed.

    ``counts[n]`` pieces have length n; the longest length possible fills a
    sequence. A sequence takes the longest piece left, then always the longest
    that fits. Then its smallest piece makes way for two that together fill
    its place and the gap better, as long as that helps. The same choice holds
    until one of its lengths runs out, so equal sequences are planned at once.
    """
    left, capacity = counts.astype(np.int64).copy(), len(counts) - 1
    places = np.arange(capacity + 1)

    def below(free: np.ndarray) -> np.ndarray:
        return np.maximum.accumulate(np.where(free > 0, places[:len(free)], 0))

    while left.any():
        free, held, gap = left.copy(), [], capacity
        while longest := int(below(free[:gap + 1])[-1]):
            held.append(longest)
            free[longest] -= 1
            gap -= longest
        while gap and len(held) > 1:
            least = min(held)
            room = gap + least
            fits = below(free[:room + 1])
            one = np.flatnonzero(free[:room])
            two = fits[room - one]
            spent = (two == one) & (free[one] < 2)
            two[spent] = fits[one[spent] - 1]
            both = np.where(two > 0, one + two, 0)
            if not len(both) or both.max() <= least:
                break
            best = int(both.argmax())
            held.remove(least)
            free[least] += 1
            for length in (int(one[best]), int(two[best])):
                held.append(length)
                free[length] -= 1
            gap = room - int(both[best])
        used = np.bincount(held, minlength=capacity + 1)
        times = int((left[used > 0] // used[used > 0]).min())
        left -= used * times
        yield sorted(held, reverse=True), times


def slots(counts: np.ndarray) -> dict[str, np.ndarray]:
    """The plan as runs: pieces of one length, from which rank on, go to which sequences and place."""
    taken, rows, sequence = np.zeros(len(counts), np.int64), [], 0
    for held, times in sequence_plan(counts):
        offset = 0
        for length in held:
            rows.append((length, taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return dict(zip(("length", "rank", "sequence", "offset"), table.T))


def packed_sequences(docs: DataFrame, tokenizer_json: str, capacity: int = 2048,
                     end_id: int = 0) -> DataFrame:
    """Place every document of ``docs`` (doc_id, text) in sequences of ``capacity`` tokens.

    ``tokenizer_json`` is the content of a byte-level BPE tokenizer file;
    ``end_id`` follows each document. Only longer documents are cut, with the
    short piece first. Per piece: doc_id, piece, start (tokens of the document
    before it), length, ids_crc32, sequence_id and offset in the sequence.
    Null texts are empty and take one place. Rows that repeat are packed each.
    """
    split = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(SPLITS)).cast("int")
    every = cut_lineage(token_pieces(docs, tokenizer_json, capacity, end_id)
                        .withColumn("split", split))
    # Full pieces fill a sequence alone, so they need no plan; theirs have negative numbers.
    full = every.filter(F.col("length") == capacity).select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (-1 - F.monotonically_increasing_id()).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"))
    pieces = every.filter(F.col("length") < capacity)
    counted = pieces.groupBy("length", "split").count().toPandas()  # capacity * SPLITS rows at most
    counts = np.zeros((capacity + 1, SPLITS), np.int64)
    counts[counted["length"], counted["split"]] = counted["count"]
    before, plan = np.cumsum(counts, axis=1) - counts, slots(counts.sum(axis=1))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = np.searchsorted(plan["length"], np.arange(capacity + 2))
        for batch in batches:
            length, split = batch["length"].to_numpy(), batch["split"].to_numpy()
            rank = before[length, split] + batch["nth"].to_numpy() - 1
            run = np.zeros(len(rank), np.int64)
            for n in np.unique(length):
                here, own = length == n, slice(first[n], first[n + 1])
                run[here] = first[n] + np.searchsorted(plan["rank"][own], rank[here], "right") - 1
            found = [pa.array(plan["sequence"][run] + rank - plan["rank"][run], pa.int64()),
                     pa.array(plan["offset"][run], pa.int64())]
            kept = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([batch[c] for c in kept] + found,
                                             [*kept, "sequence_id", "offset"])

    order = Window.partitionBy("length", "split").orderBy("doc_id", "piece", "ids_crc32")
    return full.unionByName(mapped(
        pieces.withColumn("nth", F.row_number().over(order)), place,
        "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, "
        "offset long"))
