"""Exact k-means in whole numbers that measures few distances.

Each vector carries its nearest and second-nearest centroid and bounds on the
distances to them. While the bounds show that the nearest has not changed, no
other centroid is looked at. Otherwise the search starts from the closer of
the two and walks that centroid's neighbours outwards, as far as a centroid
could still beat the second-nearest found so far. Bounds are floating-point
numbers with a margin; whatever they let through is compared in integers, so
the clusters are those of the plain method, ties included.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loam.llm.texts import mapped
from loam.session import cut_lineage

WIDTH = 64
SCALE = 256
# Beyond this a squared distance would not fit 64 bits.
MOST = float(1 << 19)
MARGIN = 1e-9
STATE = {"vec_id": pa.int64(), "vector": pa.binary(), "cluster": pa.int32(), "second": pa.int32(),
         "upper": pa.float64(), "lower": pa.float64(), "distance": pa.int64(),
         "sums": pa.list_(pa.int64())}
SCHEMA = ("vec_id long, vector binary, cluster int, second int, upper double, lower double, "
          "distance long, sums array<long>")


def squared(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    gap = x - y
    return np.einsum("ij,ij->i", gap, gap)


@dataclass
class Centroids:
    """Centroids of one round, their distances among each other, and how far each has moved."""

    at: np.ndarray
    moved: np.ndarray

    def __post_init__(self) -> None:
        k = len(self.at)
        gaps = np.sqrt(np.array([squared(self.at, c) for c in self.at], float).reshape(k, k))
        self.order = np.argsort(gaps, axis=1, kind="stable")
        # The centroid itself comes first, also where another equals it.
        for i, row in enumerate(self.order):
            self.order[i] = np.concatenate([[i], row[row != i]])
        self.gaps = np.take_along_axis(gaps, self.order, 1)
        self.half = self.gaps[:, 1] / 2 if k > 1 else np.zeros(k)
        # The farthest that any centroid but this one has moved.
        self.others = np.array([np.delete(self.moved, i).max(initial=0) for i in range(k)])

    def nearest(self, x: np.ndarray, one: np.ndarray, two: np.ndarray
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Nearest and second-nearest centroid of each vector and their squared distances.

        ``one`` and ``two`` are where to look first. Of equal distances the
        smaller number counts as nearer.
        """
        d1, d2 = squared(x, self.at[one]), squared(x, self.at[two])
        swap = (d2 < d1) | ((d2 == d1) & (two < one))
        one, two = np.where(swap, two, one), np.where(swap, one, two)
        d1, d2 = np.where(swap, d2, d1), np.where(swap, d1, d2)
        start, reach, open_ = one.copy(), np.sqrt(d1), np.arange(len(x))
        for step in range(1, len(self.at)):
            ball = (reach[open_] + np.sqrt(d2[open_])) * (1 + MARGIN) + MARGIN
            open_ = open_[self.gaps[start[open_], step] <= ball]
            if not len(open_):
                break
            new = self.order[start[open_], step]
            d = squared(x[open_], self.at[new])
            first = (d < d1[open_]) | ((d == d1[open_]) & (new < one[open_]))
            next_ = ~first & ((d < d2[open_]) | ((d == d2[open_]) & (new < two[open_])))
            a, b = open_[first], open_[next_]
            two[a], d2[a] = one[a], d1[a]
            one[a], d1[a] = new[first], d[first]
            two[b], d2[b] = new[next_], d[next_]
        return one, two, d1, d2


def _table(columns: dict) -> pa.RecordBatch:
    n = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[c], kind) if c in columns else pa.nulls(n, kind)
         for c, kind in STATE.items()], list(STATE))


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """The vectors that can be clustered, as whole numbers.

    Left out are null vectors, those without exactly 64 components, and those
    with a null, non-finite or huge component (2**19 or more either way).
    """
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch["embedding"].flatten().to_numpy(zero_copy_only=False).reshape(-1, WIDTH)
            x = np.floor(x * float(SCALE)).astype("<i4")
            zero = np.zeros(len(x))
            yield _table({"vec_id": batch["vec_id"], "vector": [v.tobytes() for v in x],
                          "cluster": zero.astype(np.int32), "second": zero.astype(np.int32),
                          "upper": np.full(len(x), np.inf), "lower": zero})

    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"),
                             F.col("embedding").cast("array<double>").alias("embedding"))
    fit = F.forall("embedding", lambda v: F.coalesce(F.abs(v) < MOST, F.lit(False)))
    return mapped(rows.filter((F.size("embedding") == WIDTH) & fit), convert, SCHEMA)


def _vectors(column) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<i4").reshape(-1, WIDTH).astype(np.int64)


def assigned(state: DataFrame, centroids: Centroids) -> DataFrame:
    """Every vector with its cluster, and per partition and cluster one row of sums.

    ``sums`` holds the 64 sums of components and the number of vectors.
    """
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = centroids
        sums = np.zeros((len(c.at), WIDTH + 1), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _vectors(batch["vector"])
            one, two = (batch[n].to_numpy().astype(np.int64) for n in ("cluster", "second"))
            upper = batch["upper"].to_numpy() + c.moved[one]
            lower = batch["lower"].to_numpy() - c.others[one]
            distance = squared(x, c.at[one])
            sure = np.maximum(lower, c.half[one]) * (1 - MARGIN) - MARGIN
            open_ = np.flatnonzero(upper >= sure)
            upper[open_] = np.sqrt(distance[open_])
            open_ = open_[upper[open_] >= sure[open_]]
            if len(open_):
                one[open_], two[open_], d1, d2 = c.nearest(x[open_], one[open_], two[open_])
                distance[open_], upper[open_], lower[open_] = d1, np.sqrt(d1), np.sqrt(d2)
            order = np.argsort(one, kind="stable")
            held, first, count = np.unique(one[order], return_index=True, return_counts=True)
            sums[held, :WIDTH] += np.add.reduceat(x[order], first, axis=0)
            sums[held, WIDTH] += count
            yield _table({"vec_id": batch["vec_id"], "vector": batch["vector"],
                          "cluster": one.astype(np.int32), "second": two.astype(np.int32),
                          "upper": upper, "lower": lower, "distance": distance})
        held = np.flatnonzero(sums[:, WIDTH])
        yield _table({"cluster": held.astype(np.int32), "sums": sums[held].tolist()})

    return mapped(state, assign, SCHEMA)


def centroid_clusters(embeddings: DataFrame, clusters: int = 40, rounds: int = 5,
                      seed: int = 2) -> DataFrame:
    """Cluster the rows of ``embeddings`` (vec_id, embedding) by k-means in whole numbers.

    Components become floor(256 * x). The first centroids are the vectors whose
    ids have the smallest sha256 (of "seed:vec_id"); with fewer vectors there
    are fewer clusters, and an empty table gives no rows. Vectors that
    :func:`whole_vectors` leaves out get no row. Repeated rows count as often
    as they occur; a null id never starts a cluster. Returns vec_id, cluster,
    distance (squared), cluster_inertia, inertia and centroid_sha256.

    Only the centroids and their sums, a few thousand numbers, reach the driver.
    """
    spark = embeddings.sparkSession
    named = embeddings.filter("vec_id IS NOT NULL").select("vec_id", "embedding")
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("long").cast("string")), 256)
    first = (whole_vectors(named).select(key.alias("key"), "vector")
             .orderBy("key", "vector").limit(clusters).collect())
    if not first:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, "
                                     "cluster_inertia long, inertia long, centroid_sha256 string")
    at = np.stack([np.frombuffer(r["vector"], "<i4").astype(np.int64) for r in first])
    moved = np.zeros(len(at))
    state = whole_vectors(embeddings)
    for left in range(rounds, -1, -1):
        found = cut_lineage(assigned(state, Centroids(at, moved)))
        state = found.filter("sums IS NULL")
        if left:
            sums = found.filter("sums IS NOT NULL").groupBy("cluster").agg(
                *[F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(WIDTH + 1)]).collect()
            new = at.copy()
            for row in sums:
                new[row["cluster"]] = [row[i + 1] // row[WIDTH + 1] for i in range(WIDTH)]
            moved = np.sqrt(squared(new, at)) * (1 + MARGIN)
            at = new
    inertia = dict(state.groupBy("cluster").agg(F.sum("distance")).collect())
    total = sum(inertia.values())
    facts = spark.createDataFrame(
        [(c, i, total, hashlib.sha256(",".join(map(str, at[c])).encode()).hexdigest())
         for c, i in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return state.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
