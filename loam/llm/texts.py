"""Words of a batch of texts as positions and 64-bit hashes, computed on whole Arrow buffers.

The operators that compare word sequences need every word of every text, not
a Python string per word. Here a batch's UTF-8 buffer is cut at ASCII white
space with array operations and each word is hashed where it lies, so the cost
per byte is a few nanoseconds and the memory is a small multiple of the batch.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PACKAGE_ROOT = str(Path(__file__).resolve().parents[2])
BATCH_BYTES = 16 << 20
BLOCK = 1 << 20
_RNG = np.random.default_rng(20)
_BYTE_VALUE = _RNG.integers(0, 2**64, 256, dtype=np.uint64)
_STEP = _RNG.integers(0, 2**64, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
AS_WRITTEN = np.arange(256, dtype=np.uint8)
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[str, np.ndarray] = {}


def bound_batches(spark: SparkSession) -> None:
    """Limit the bytes of text Spark hands to Python at once, so long texts cannot pile up.

    Batches are limited by rows alone otherwise. A smaller limit set by the
    session's owner stays.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    now = spark.conf.get(key, None)
    digits = "".join(c for c in now or "" if c.isdigit())
    if not digits or int(digits) > BATCH_BYTES:
        spark.conf.set(key, str(BATCH_BYTES))


def mapped(df: DataFrame, function, schema: str) -> DataFrame:
    """``df.mapInArrow`` with bounded batches, by workers that can import this package.

    Workers on this machine find the package where the driver did. Those of a
    cluster need it installed or sent along with ``--py-files``.
    """
    bound_batches(df.sparkSession)
    places = df.sparkSession.sparkContext.environment
    if PACKAGE_ROOT not in places.get("PYTHONPATH", "").split(os.pathsep):
        places["PYTHONPATH"] = os.pathsep.join(filter(None, [places.get("PYTHONPATH"),
                                                             PACKAGE_ROOT]))
    return df.mapInArrow(function, schema)


def without_rows(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, but for those that ``gone`` names.

    ``gone`` has doc_id and text_hash (xxhash64 of the text), so neither a null
    nor a repeated doc_id takes other rows along.
    """
    row = F.xxhash64(F.col("doc_id").cast("long"), F.col("_text"))
    keys = gone.select("doc_id", F.col("text_hash").alias("_text")).select(
        row.alias("_row"), "_text").distinct()
    return (docs.withColumn("_text", F.xxhash64("text")).withColumn("_row", row)
            .join(keys, ["_row", "_text"], "left_anti")
            .select(*[F.col(f"`{c}`") for c in docs.columns]))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < n:
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash of the values from each start to its end, in order; spans may overlap."""
    up, down = _power_table(len(values))
    total = np.append(np.uint64(0), np.cumsum(values * up[:len(values)]))
    return mixed((total[ends] - total[starts]) * down[starts])


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a string column, and where each one starts (one more at the end)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    large = pa.types.is_large_string(column.type)
    at = np.frombuffer(column.buffers()[1], np.int64 if large else np.int32)
    at = at[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    if data is None or not len(at) or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def hashed_words(column: pa.Array, letters: np.ndarray = LOWER, gaps: np.ndarray = SPACE
                 ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each word, its first and end byte in the batch, and where each text's words start.

    Words are runs without ASCII white space; A-Z count as a-z, other letters
    as they are. ``letters`` says what each byte counts as, and ``gaps`` which
    bytes part words. The last array has one entry more than there are texts.
    """
    data, at = text_buffer(column)
    if not len(data):
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none, none, np.zeros(len(at), np.int64)
    inside = ~gaps[data]
    fresh = np.zeros(len(data) + 1, bool)
    fresh[at] = True
    first = inside.copy()
    first[1:] &= ~inside[:-1] | fresh[1:-1]
    last = inside
    last[:-1] &= ~inside[1:] | fresh[1:-1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = np.empty(len(starts), np.uint64)
    a = 0
    while a < len(starts):
        b = max(a + 1, int(np.searchsorted(starts, starts[a] + BLOCK)))
        lo, hi = starts[a], ends[b - 1]
        hashes[a:b] = span_hashes(_BYTE_VALUE[letters[data[lo:hi]]], starts[a:b] - lo, ends[a:b] - lo)
        a = b
    return hashes, starts, ends, np.searchsorted(starts, at)


def runs(words: np.ndarray, offsets: tuple[int, ...]) -> np.ndarray:
    """At each place i, one hash of the words at i + each offset, in this order."""
    n = len(words) - max(offsets)
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k, step in enumerate(offsets):
        total += words[step:step + n] * _STEP[k % 64] + np.uint64(k)
    return mixed(total)


def batches_of(batches: Iterator[pa.RecordBatch], function) -> Iterator[pa.RecordBatch]:
    """Apply ``function`` to every batch that has rows."""
    for batch in batches:
        if batch.num_rows:
            yield function(batch)


def groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables of consecutive whole groups, for rows sorted by ``keys``; groups are not cut.

    Only the group still open at the end of a batch is held back.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = batch.num_rows - 1
        fresh = np.zeros(batch.num_rows, bool)
        for key in keys:
            values = batch[key].to_numpy(zero_copy_only=False)
            fresh[1:] |= values[1:] != values[:-1]
            if held and values[0] != held[-1][key][-1].as_py():
                fresh[0] = True
        cuts = np.flatnonzero(fresh)
        if len(cuts):
            whole = [*held, batch.slice(0, cuts[-1])]
            if sum(b.num_rows for b in whole):
                yield pa.Table.from_batches(whole)
            held = [batch.slice(cuts[-1], last + 1 - cuts[-1])]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def group_bounds(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Where each group of a table from :func:`groups` starts, and its end."""
    fresh = np.ones(table.num_rows, bool)
    fresh[1:] = False
    for key in keys:
        values = table[key].to_numpy()
        fresh[1:] |= values[1:] != values[:-1]
    return np.append(np.flatnonzero(fresh), table.num_rows)
