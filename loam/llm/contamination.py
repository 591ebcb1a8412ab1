"""Benchmark items that documents repeat, found with spaced seeds.

A seed is a mask over consecutive words: the words under a 1 are hashed
together, those under a 0 may differ. Documents and items that agree under a
mask anywhere are joined, and along each alignment that a hit suggests the
words are compared one by one, so a passage is found even if some of its words
were replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loam.llm.texts import hashed_words, mapped, runs
from loam.session import cut_lineage

# By the equal words a passage needs at least: masks of which one fits between the
# replaced words of every such passage, wherever one in five of its words is replaced.
MASKS = {
    12: ("1110111", "11010010011", "1111000101"),
    8: ("11111", "111011", "11001011"),
    4: ("1111", "10111", "11011", "11101"),
    3: ("111",),
    2: ("11",),
    1: ("1",),
}
LONGEST_MASK = max(len(mask) for masks in MASKS.values() for mask in masks)
FILTER_BITS = 1 << 24
MISMATCH_COST = 3


def needed_words(item_words: int, min_words: int) -> int:
    """Equal words that tell a passage of an item of ``item_words`` words."""
    return min(min_words, -(-item_words * 4 // 5))


def masks_for(needed: int) -> tuple[str, ...]:
    """The masks that find every passage of ``needed`` equal words."""
    return next((masks for least, masks in MASKS.items() if needed >= least), ())


def _seed_hashes(words: np.ndarray, mask: str) -> np.ndarray:
    kind = np.uint64(int(mask, 2) << 40)
    return runs(words, tuple(k for k, c in enumerate(mask) if c == "1")) ^ kind \
        if len(words) >= len(mask) else words[:0]


def _item_rows(min_words: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, _, _, at = hashed_words(batch["text"])
            rows = []
            for item, a, b in zip(batch["item_id"].to_pylist(), at[:-1], at[1:]):
                own = words[a:b]
                masks = masks_for(needed_words(len(own), min_words))
                seeds = [_seed_hashes(own, m) for m in masks]
                rows.append((item, own.tobytes(), np.concatenate([own[:0], *seeds]).view(np.int64),
                             np.concatenate([np.arange(len(s)) for s in [own[:0], *seeds]])))
            items, full, seeds, places = zip(*rows) if rows else ([],) * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(items, pa.int64()), pa.array(full, pa.binary()),
                 pa.array(seeds, pa.list_(pa.int64())), pa.array(places, pa.list_(pa.int64()))],
                ["item_id", "item_words", "seeds", "places"])
    return cut


def _probes(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return seeds & np.uint64(FILTER_BITS - 1), (seeds >> np.uint64(32)) & np.uint64(FILTER_BITS - 1)


def seed_filter(seeds: DataFrame) -> np.ndarray:
    """A bitmap of fixed size in which every seed sets two bits; a full one only filters less."""
    last = F.lit(FILTER_BITS - 1)
    bits = seeds.select(F.explode(F.array(
        F.col("seed").bitwiseAND(last), F.shiftrightunsigned("seed", 32).bitwiseAND(last)))
        .alias("bit"))
    words = bits.groupBy(F.shiftright("bit", 6).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"),
                                 F.col("bit").bitwiseAND(F.lit(63)).cast("int"))).alias("set"))
    found, bitmap = words.toPandas(), np.zeros(FILTER_BITS // 64, np.int64)
    bitmap[found["word"].to_numpy(np.int64)] = found["set"].to_numpy(np.int64)
    return np.unpackbits(bitmap.view(np.uint8), bitorder="little").view(bool)


def _hits(bitmap: np.ndarray, margin: int, masks: list[str]):
    """Documents with words that may belong to an item: the places, and the words around them."""
    packed_bits = np.packbits(bitmap)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.unpackbits(packed_bits).view(bool)
        for batch in batches:
            words, _, _, at = hashed_words(batch["text"])
            seeds, places = [], []
            for mask in masks:
                own = _seed_hashes(words, mask)
                one, two = _probes(own)
                place = np.flatnonzero(known[one] & known[two])
                inside = at[np.searchsorted(at, place, "right")] >= place + len(mask)
                places.append(place[inside])
                seeds.append(own[place[inside]])
            place, seed = np.concatenate(places), np.concatenate(seeds).view(np.int64)
            order = np.argsort(place, kind="stable")
            place, seed = place[order], seed[order]
            cuts = np.searchsorted(place, at)
            docs = np.flatnonzero(cuts[1:] > cuts[:-1])
            rows = []
            for d in docs:
                own = slice(cuts[d], cuts[d + 1])
                first = max(at[d], place[own][0] - margin)
                last = min(at[d + 1], place[own][-1] + margin)
                rows.append((seed[own], place[own] - at[d], first - at[d],
                             words[first:last].tobytes(), at[d + 1] - at[d]))
            seeds, places, firsts, near, sizes = zip(*rows) if rows else ([],) * 5
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(docs)), batch["text_hash"].take(pa.array(docs)),
                 pa.array(seeds, pa.list_(pa.int64())), pa.array(places, pa.list_(pa.int64())),
                 pa.array(firsts, pa.int64()), pa.array(near, pa.binary()),
                 pa.array(sizes, pa.int64())],
                ["doc_id", "text_hash", "seeds", "places", "first", "words", "document_words"])
    return scan


def overlap(document: np.ndarray, item: np.ndarray, shift: int,
            needed: int) -> tuple[int, int, int]:
    """Best stretch of ``item`` laid over ``document`` from word ``shift`` on.

    Equal words count 1 and others ``-MISMATCH_COST``, which keeps chance
    matches beside a passage out of it. Where that leaves fewer than ``needed``
    equal words, it is the stretch with the most equal words of those in which
    four fifths are equal. Returns the equal words of the stretch, its first
    word and its end in the document.
    """
    a, b = max(0, shift), min(len(document), shift + len(item))
    equal = document[a:b] == item[a - shift:b - shift]
    if not equal.any():
        return 0, a, a
    total = np.concatenate([[0], np.cumsum(np.where(equal, 1, -MISMATCH_COST))])
    low = np.minimum.accumulate(total)
    end = int((total - low).argmax())
    start = int(total[:end + 1].argmin())
    if equal[start:end].sum() < needed:
        start, end = _widest(equal)
    return int(equal[start:end].sum()), a + start, a + end


def _widest(equal: np.ndarray) -> tuple[int, int]:
    """The stretch with the most equal words of those in which four fifths are equal."""
    total = np.concatenate([[0], np.cumsum(np.where(equal, 1, -4))])
    count = np.concatenate([[0], np.cumsum(equal)])
    # For each end the first start from which the total does not fall.
    starts = np.searchsorted(-np.minimum.accumulate(total), -total)
    end = int((count - count[starts]).argmax())
    start = int(starts[end])
    return start + int(equal[start:end].argmax()), end


def _verified(min_words: int):
    """The best stretch of each item in each document, from all alignments of a document at once."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                near, best = np.frombuffer(r["words"], np.uint64), {}
                for line in r["lines"]:
                    item = np.frombuffer(line["item_words"], np.uint64)
                    same, start, end = overlap(near, item, line["shift"] - r["first"],
                                               needed_words(len(item), min_words))
                    if same >= needed_words(len(item), min_words):
                        found = (same, -start, end, same / len(item))
                        best[line["item_id"]] = max(found, best.get(line["item_id"], found))
                rows += [(r["doc_id"], r["text_hash"], item, r["first"] - start, r["first"] + end,
                          same, share, r["document_words"])
                         for item, (same, start, end, share) in best.items()]
            columns = list(zip(*rows)) or [[]] * 8
            kinds = [pa.int64()] * 6 + [pa.float64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)],
                ["doc_id", "text_hash", "item_id", "first_word", "end_word", "equal_words",
                 "item_share", "document_words"])
    return verify


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, min_words: int = 13) -> DataFrame:
    """Where documents (doc_id, text) repeat items of ``benchmark`` (item_id, text).

    One row for each document and item that share a stretch of ``min_words``
    equal words, about one in five of its words replaced at most; of a shorter
    item, four fifths of its words. Columns: doc_id, text_hash (tells rows
    apart that repeat a doc_id), item_id, first_word, end_word, equal_words,
    item_share (the part of the item found) and document_words (the document's
    length). No such stretch is missed, whichever of its words are replaced.
    Words are split at white space and compared in lower case. Items of one to
    four words are found word for word, which says little about a document that
    holds much else. Items without words and null and empty texts have no
    overlap; rows that repeat are reported once.
    """
    items = cut_lineage(mapped(
        benchmark.select(F.col("item_id").cast("long").alias("item_id"),
                         F.lower(F.col("text").cast("string")).alias("text")), _item_rows(min_words),
        "item_id long, item_words binary, seeds array<long>, places array<long>"))
    seeds = items.select("item_id", F.explode(F.arrays_zip("seeds", "places")).alias("s")).select(
        "item_id", F.col("s.seeds").alias("seed"), F.col("s.places").alias("place"))
    size = F.octet_length("item_words") / 8
    sizes = items.filter(F.size("seeds") > 0).agg(F.min(size), F.max(size)).first()
    shortest, longest = (int(n or 0) for n in sizes)
    least, most = (needed_words(n, min_words) for n in (shortest, longest))
    masks = sorted({m for n in range(least, most + 1) for m in masks_for(n)})
    read = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.lower(F.col("text").cast("string")).alias("text"),
                       F.xxhash64("text").alias("text_hash"))
    hits = cut_lineage(mapped(
        read, _hits(seed_filter(seeds), longest + LONGEST_MASK, masks),
        "doc_id long, text_hash long, seeds array<long>, places array<long>, first long, "
        "words binary, document_words long").withColumn("row", F.xxhash64("doc_id", "text_hash"))
        .dropDuplicates(["row", "doc_id", "text_hash"]))
    places = hits.select("row", F.explode(F.arrays_zip("seeds", "places")).alias("s")).select(
        "row", F.col("s.seeds").alias("seed"), F.col("s.places").alias("at"))
    lines = (places.join(seeds, "seed")
             .select("row", "item_id", (F.col("at") - F.col("place")).alias("shift")).distinct())
    # A document's words are shuffled once, however many alignments it has.
    compared = (lines.join(items.select("item_id", "item_words").dropDuplicates(), "item_id")
                .groupBy("row").agg(F.collect_list(F.struct("item_id", "item_words", "shift"))
                                    .alias("lines"))
                .join(hits.drop("seeds", "places"), "row"))
    return mapped(compared, _verified(min_words),
                  "doc_id long, text_hash long, item_id long, first_word long, end_word long, "
                  "equal_words long, item_share double, document_words long")
