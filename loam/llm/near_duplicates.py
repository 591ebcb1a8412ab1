"""Near-duplicate texts by b-bit MinHash, with every link confirmed on the full shingle sets.

1. One pass over the texts makes each document's set of word shingles, 128
   minima of it, the low two bits of each minimum packed into 32 bytes, and a
   hash of each band of five minima. Equal sets become one node, so a group of
   copies costs one row from here on.
2. Nodes that share a band are compared by counting equal bit pairs, corrected
   for pairs that agree by chance. This yields candidate clusters.
3. In a candidate cluster the real sets are compared, walking from each linked
   text to those not reached yet, so that texts already linked are not paired
   again. Nothing but one link per text leaves a task.
4. Connected components give each document its group.

Large buckets and clusters are cut into blocks, and each pair of blocks is one
piece of work; no partner or candidate is left out. Five minima in 25 bands
miss a pair of similarity 0.8 once in 20,000, and more similar ones less often.
Small sets also share a band for each of their first shingles, in an order all
texts have in common, and so are never missed.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loam.llm.components import components
from loam.llm.texts import group_bounds, groups, hashed_words, mapped, mixed, runs
from loam.session import cut_lineage

MINIMA, BAND = 128, 5
BANDS = MINIMA // BAND
# Sets of up to so many shingles meet by their first shingles too, which misses no pair.
SMALL_SET = 25
BLOCK_ROWS, BLOCK_SHINGLES = 4096, 2_000_000
_RNG = np.random.default_rng(128)
_FACTOR = _RNG.integers(0, 2**32, (MINIMA, 1), dtype=np.uint32) | np.uint32(1)
_TERM = _RNG.integers(0, 2**32, (MINIMA, 1), dtype=np.uint32)
_BAND_FACTOR = _RNG.integers(0, 2**64, BAND, dtype=np.uint64) | np.uint64(1)
_EVEN_BITS = np.uint64(0x5555555555555555)


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """Each text's distinct runs of ``size`` words as sorted hashes; a shorter text is one run."""
    words, _, _, at = hashed_words(column)
    sets = []
    for a, b in zip(at[:-1], at[1:]):
        width = min(size, b - a)
        sets.append(np.unique(runs(words[a:b], tuple(range(width)))) if width else words[:0])
    return sets


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(MINIMA, 2**32 - 1, np.uint32)
    for k in range(0, len(x), 2048):
        np.minimum(least, (x[k:k + 2048] * _FACTOR + _TERM).min(axis=1), out=least)
    return least


def packed(least: np.ndarray) -> bytes:
    """The low two bits of every minimum, 32 to a 64-bit word.

    Minima are mixed first: all factors are odd, so the low bits of a minimum
    alone would tell two shingles apart under all hash functions or under none.
    """
    x = (least ^ least >> np.uint32(16)) * np.uint32(0x7FEB352D)
    x = (x ^ x >> np.uint32(15)) * np.uint32(0x846CA68B)
    pairs = ((x ^ x >> np.uint32(16)) & 3).astype(np.uint64).reshape(-1, 32)
    return np.bitwise_or.reduce(pairs << np.arange(0, 64, 2, dtype=np.uint64), axis=1).tobytes()


def estimated(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity of one packed signature to others: share of equal pairs, less chance agreement."""
    apart = one ^ others
    unequal = np.bitwise_count((apart | apart >> np.uint64(1)) & _EVEN_BITS).sum(axis=-1)
    return 1 - unequal / MINIMA / 0.75


def first_shingles(shingles: np.ndarray, percent: int) -> np.ndarray:
    """So many of a sorted set that any two sets with ``percent`` in common share one of theirs."""
    return shingles[:len(shingles) - -(-len(shingles) * percent // 100) + 1]


def _signed(size: int, percent: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch["text"], size)
            nodes, marks, bands = [], [], []
            for s in sets:
                if not len(s):
                    nodes.append(None), marks.append(None), bands.append(None)
                    continue
                least = minima(s)
                nodes.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest())
                marks.append(packed(least))
                rows = least[:BANDS * BAND].astype(np.uint64).reshape(BANDS, BAND)
                own = mixed((rows * _BAND_FACTOR).sum(axis=1) + np.arange(BANDS, dtype=np.uint64))
                if len(s) <= SMALL_SET:
                    own = np.concatenate([own, first_shingles(s, percent)])
                bands.append(own.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(nodes, pa.binary()), pa.array(marks, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "text_hash", "n_shingles", "node", "bits", "bands"])
    return sign


def _reach(bits: np.ndarray, least: float, linked=None) -> list[tuple[int, int]]:
    """(text, first text of its component) for every text linked to an earlier one.

    Walks from each text to those not reached yet. ``linked(i, others)`` tells
    which of the others, similar by estimate, really are linked to i.
    """
    left, found = np.arange(len(bits)), []
    while len(left) > 1:
        root, left = left[0], left[1:]
        walk = [root]
        while walk and len(left):
            i = walk.pop()
            near = estimated(bits[i], bits[left]) >= least
            if linked is not None and near.any():
                near[near] = linked(i, left[near])
            walk += left[near].tolist()
            found += [(j, int(root)) for j in left[near].tolist()]
            left = left[~near]
    return found


def _link_batch(nodes: list, found: list[tuple[int, int]], start: int) -> tuple[list, list]:
    return [nodes[start + i] for i, _ in found], [nodes[start + root] for _, root in found]


def _links(keys: list[str], least: float, percent: int | None):
    """Links within each group; by estimate alone, or if ``percent`` is given by the full sets."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, keys):
            bounds, nodes = group_bounds(table, keys), table["node"].to_pylist()
            bits = np.frombuffer(b"".join(table["bits"].to_pylist()), np.uint64).reshape(-1, 4)
            sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()] \
                if percent else []
            a, b = [], []
            for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                def confirmed(i: int, others: np.ndarray) -> np.ndarray:
                    own, result = sets[start + i], np.zeros(len(others), bool)
                    sizes = np.array([len(sets[start + j]) for j in others])
                    fits = np.flatnonzero(np.minimum(sizes, len(own)) * 100
                                          >= percent * np.maximum(sizes, len(own)))
                    for k in range(0, len(fits), 256):
                        some = fits[k:k + 256]
                        all_of = np.concatenate([sets[start + others[j]] for j in some])
                        place = np.minimum(np.searchsorted(own, all_of), len(own) - 1)
                        ends = np.concatenate([[0], np.cumsum(sizes[some])[:-1]])
                        shared = np.add.reduceat((own[place] == all_of).astype(np.int64), ends)
                        result[some] = shared * 100 >= percent * (len(own) + sizes[some] - shared)
                    return result

                found = _reach(bits[start:end], least, confirmed if percent else None)
                more = _link_batch(nodes, found, start)
                a += more[0]
                b += more[1]
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.binary()), pa.array(b, pa.binary())],
                                             ["a", "b"])
    return link


def _in_blocks(rows: DataFrame, key: str, blocks: Column) -> DataFrame:
    """Every row once for each pair of blocks that its own block belongs to, dealt and sorted so."""
    other = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    return (rows.withColumn("_blocks", blocks.cast("int"))
            .withColumn("_own", F.pmod(F.xxhash64("node"), F.col("_blocks")).cast("int"))
            .withColumn("_other", other)
            .withColumn("pair", F.least("_own", "_other") * F.lit(1 << 20).cast("long")
                        + F.greatest("_own", "_other"))
            .drop("_blocks", "_own", "_other")
            .repartition(key, "pair").sortWithinPartitions(key, "pair"))


def with_fewer_links(links: DataFrame) -> DataFrame:
    """Links (a, b) that connect the same texts, about one for each text.

    A text gets one link per bucket, to whichever text comes first there. It
    keeps the smallest of these, which the others are linked to instead.
    """
    least = F.array_min("roots")
    return (links.groupBy("a").agg(F.collect_set("b").alias("roots"))
            .select(F.explode(F.concat(F.array("a"), "roots")).alias("a"), least.alias("b"))
            .filter("a <> b").distinct())


def _row() -> Column:
    """Orders rows by doc_id, those without one last."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): n_shingles, component_id, kept, text_hash.

    Two documents are linked when 100 * shared >= ``percent`` * united shingles;
    component_id is the smallest doc_id reachable over links, the own one
    included, and ``kept`` is true for that row alone. A text shorter than a
    shingle is one shingle. Null, empty and blank texts have none and are
    linked with nothing. Rows without a doc_id join groups but never name them
    while another row can. Rows that repeat a doc_id are told apart by
    text_hash; equal rows get equal results. Other columns are ignored.
    """
    least = percent / 100 - 0.25  # 6 standard deviations of the estimate
    read = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string"),
                       F.xxhash64("text").alias("text_hash"))
    signed = cut_lineage(mapped(
        read, _signed(shingle_words, percent), "doc_id long, text_hash long, n_shingles long, node binary, "
                                      "bits binary, bands array<long>"))
    with_words = signed.filter("node IS NOT NULL")
    nodes = cut_lineage(with_words.groupBy("node").agg(
        F.min(_row()).alias("first"), F.min("n_shingles").alias("n_shingles"),
        F.min("bits").alias("bits"), F.min("bands").alias("bands")))

    banded = nodes.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    rows = banded.join(shared, "band").join(nodes.select("node", "bits"), "node")
    likely = mapped(_in_blocks(rows, "band", F.ceil(F.col("n") / BLOCK_ROWS)),
                    _links(["band", "pair"], least, None), "a binary, b binary")
    clusters = components(with_fewer_links(likely))

    members = cut_lineage(clusters.join(nodes.drop("bands"), "node"))
    sizes = members.groupBy("root").agg(
        F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_ROWS,
                          F.sum("n_shingles") / BLOCK_SHINGLES)).alias("n"))
    wanted = members.select(F.coalesce("first.doc_id", F.lit(-1)).alias("_id"),
                            F.col("first.text_hash").alias("text_hash"))
    again = (read.withColumn("_id", F.coalesce("doc_id", F.lit(-1)))
             .join(wanted, ["_id", "text_hash"], "left_semi").select("text"))

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.tobytes() for s in shingle_sets(batch["text"], shingle_words)]
            names = [hashlib.blake2b(s, digest_size=16).digest() for s in sets]
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.binary()), pa.array(sets, pa.binary())], ["node", "shingles"])

    full = mapped(again, full_sets, "node binary, shingles binary").dropDuplicates(["node"])
    rows = members.join(sizes, "root").select("node", "root", "bits", "n").join(full, "node")
    linked = mapped(_in_blocks(rows, "root", F.col("n")),
                    _links(["root", "pair"], least, percent), "a binary, b binary")

    grouped = components(linked).join(nodes.select("node", "first"), "node")
    named = grouped.join(grouped.groupBy("root").agg(F.min("first").alias("linked")), "root")
    named = nodes.join(named.select("node", "linked"), "node", "left").select(
        "node", F.coalesce("linked", "first").alias("stays"))
    # Rows without words get keys of their own, so that they don't meet in one task.
    alone = F.encode(F.concat(F.lit("row "), F.coalesce("doc_id", "text_hash").cast("string")),
                     "UTF-8")
    stays = F.coalesce("stays", _row())
    return (signed.withColumn("node", F.coalesce("node", alone)).join(named, "node", "left")
            .select("doc_id", "n_shingles", stays["doc_id"].alias("component_id"),
                    (stays == _row()).alias("kept"), "text_hash"))
