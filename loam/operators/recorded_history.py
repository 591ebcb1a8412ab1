"""Product history on two time axes: when a version held, and while it was believed.

Changes arrive by ``change_id`` and may be dated before changes that came
earlier. Each arrival therefore gives a new history: a late change splits a
version that was already closed. Here every version carries the span of
arrivals ``[recorded_from, recorded_to)`` during which the history held it
with the same start, end and values, so the history as it was known after any
arrival can still be read.

An arrival only touches the versions around its date, so the work grows with
the changes, not with the histories. What stands next to what is found by
going through a product's points (images, then version starts) in order of
arrival while keeping those alive in order of time. That runs per product and
day; the first and last point of each day are then linked across days. A task
thus holds one product's points of one day, or of its days' ends, never all
changes of a product that has a third of them.
"""

from __future__ import annotations

from bisect import bisect_left

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loam.functions.scalar import HISTORY_START, OPEN_END, instant
from loam.operators.history import dedupe_feed
from loam.session import cut_lineage
from loam.tables import TRACKED

# Arrivals before the first and after the last change.
EVER, NEVER = -(2 ** 63), 2 ** 63 - 1

# A point of a product's time line: when, which end of its day (1: the last), the change it
# comes from and a digest of its tracked values.
POINT = ("ts", "side", "ref", "look")
PAIR = pa.schema([("product_id", pa.int64()),
                  *[(f"{prefix}{name}", kind) for prefix in ("", "next_")
                    for name, kind in zip(POINT, (pa.timestamp("us"), pa.int32(), pa.int64(),
                                                  pa.string()))],
                  ("known_from", pa.int64()), ("known_to", pa.int64())])
PAIR_SQL = ("product_id long, ts timestamp_ntz, side int, ref long, look string, "
            "next_ts timestamp_ntz, next_side int, next_ref long, next_look string, "
            "known_from long, known_to long")


class _Line:
    """One group's living points in time order, between two open ends."""

    def __init__(self, product: int):
        self.product = product
        self.keys = [()]  # sorts before every point
        self.points = {(): (None,) * len(POINT)}
        self.since = {(): EVER}

    def _pair(self, at: int, until: int) -> list[tuple]:
        """The point at a place and the next one, if they were neighbours for any time."""
        left = self.keys[at]
        right = self.keys[at + 1] if at + 1 < len(self.keys) else ()
        if self.since[left] >= until or left == right:
            return []
        return [(self.product, *self.points[left], *self.points[right], self.since[left], until)]

    def change(self, arrival: int, alive: bool, point: tuple) -> list[tuple]:
        """Add or take away a point; returns the neighbours this parts."""
        key = point[:2]
        at = bisect_left(self.keys, key)
        parted = self._pair(at - 1, arrival)
        if alive:
            self.keys.insert(at, key)
            self.points[key], self.since[key] = point, arrival
        else:
            parted += self._pair(at, arrival)
            del self.keys[at], self.points[key], self.since[key]
        self.since[self.keys[at - 1]] = arrival
        return parted

    def rest(self) -> list[tuple]:
        return [pair for at in range(len(self.keys)) for pair in self._pair(at, NEVER)]


def _neighbours_in_groups(batches):
    """Neighbouring points of each group; rows come sorted by group, then arrival."""
    group, line = None, None

    def as_batch(pairs):
        columns = zip(*pairs) if pairs else [()] * len(PAIR)
        return pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(columns, PAIR)], schema=PAIR)

    for batch in batches:
        pairs = []
        for product, day, arrival, alive, *point in zip(*[c.to_pylist() for c in batch.columns]):
            if (product, day) != group:
                pairs += line.rest() if line else []
                group, line = (product, day), _Line(product)
            pairs += line.change(arrival, alive, tuple(point))
        yield as_batch(pairs)
    if line:
        yield as_batch(line.rest())


def _pairs(points: DataFrame, day) -> DataFrame:
    """Neighbours within each product and ``day``, with the arrivals between which they are."""
    came = points.select("product_id", day.alias("day"), F.col("known_from").alias("arrival"),
                         F.lit(True).alias("alive"), *POINT)
    went = (points.filter(F.col("known_to") < NEVER)
            .select("product_id", day.alias("day"), F.col("known_to").alias("arrival"),
                    F.lit(False).alias("alive"), *POINT))
    # At one arrival, points go before others take their place.
    return (came.unionByName(went).repartition("product_id", "day")
            .sortWithinPartitions("product_id", "day", "arrival", "alive")
            .mapInArrow(_neighbours_in_groups, PAIR_SQL))


def followed_by(points: DataFrame) -> DataFrame:
    """Each point with the next one of its product, for every span of arrivals.

    ``points`` has product_id, ts, ref, look and the span [known_from, known_to)
    in which it is alive; of points at one instant only one is alive at a time.
    The next point is NULL where none follows.
    """
    day = F.to_date("ts")
    near = cut_lineage(_pairs(points.withColumn("side", F.lit(0)), day))
    inside = near.filter("ts IS NOT NULL AND next_ts IS NOT NULL")
    # A day's last point is followed by none until a later day has a point.
    after = (Window.partitionBy("product_id").orderBy("day")
             .rowsBetween(1, Window.unboundedFollowing))
    days = (points.groupBy("product_id", day.alias("day")).agg(F.min("known_from").alias("_first"))
            .select("product_id", "day",
                    F.coalesce(F.min("_first").over(after), F.lit(NEVER)).alias("_later")))
    last = near.filter("next_ts IS NULL").withColumn("day", day).join(days, ["product_id", "day"])
    ends = (last.filter("known_to > _later").withColumn("side", F.lit(1))
            .select("product_id", *POINT, "known_from", "known_to")
            .unionByName(near.filter("ts IS NULL").select(
                "product_id", *[F.col(f"next_{c}").alias(c) for c in POINT],
                "known_from", "known_to")))
    across = _pairs(ends, F.lit(None).cast("date")).filter("side = 1")
    return (inside.unionByName(last.filter("known_to <= _later").select(*inside.columns))
            .unionByName(across).drop("side", "next_side"))


def _images(products: DataFrame, changes: DataFrame, as_of: str) -> DataFrame:
    """Every image of a known product: its first version and each change after ``as_of``."""
    known = products.select("product_id").distinct()
    later = (dedupe_feed(changes.filter(F.col("changed_at") > instant(as_of)))
             .join(known, "product_id", "left_semi"))
    return (products.select("product_id", instant(as_of).alias("ts"), F.lit(EVER).alias("ref"),
                            *TRACKED)
            .unionByName(later.select("product_id", F.col("changed_at").alias("ts"),
                                      F.col("change_id").alias("ref"), *TRACKED)))


def recorded_history(products: DataFrame, changes: DataFrame,
                     as_of: str = HISTORY_START) -> DataFrame:
    """Every version the history ever held, with the changes that brought and replaced it.

    The catalogue gives each product's version from ``as_of``; changes dated
    then or earlier, or naming no product, are ignored, and a change delivered
    twice counts once. ``recorded_from`` is NULL for what was known before any
    change, ``recorded_to`` for what still is. ``revision`` numbers the rows of
    a product that start at one instant.
    """
    images = _images(products, changes, as_of)
    # Of images at one instant, a later arrival replaces the earlier one.
    same_instant = Window.partitionBy("product_id", "ts").orderBy("ref")
    points = images.select(
        "product_id", "ts", "ref", F.sha2(F.to_json(F.struct(*TRACKED)), 256).alias("look"),
        F.col("ref").alias("known_from"),
        F.coalesce(F.lead("ref").over(same_instant), F.lit(NEVER)).alias("known_to"))
    starts = (points.filter(F.col("ref") == EVER)
              .unionByName(followed_by(points).filter("look <> next_look").select(
                  "product_id", *[F.col(f"next_{c}").alias(c) for c in ("ts", "ref", "look")],
                  "known_from", "known_to")))
    versions = followed_by(starts).withColumn("end_date", F.coalesce("next_ts", instant(OPEN_END)))
    # A version that stays as it is while its neighbours change is one row.
    same = ["product_id", "ts", "end_date", "look"]
    by_arrival = Window.partitionBy(*same).orderBy("known_from")
    resumed = F.coalesce(F.lag("known_to").over(by_arrival) != F.col("known_from"), F.lit(False))
    spans = (versions.withColumn("_resumed", resumed.cast("int"))
             .withColumn("_span", F.sum("_resumed").over(by_arrival))
             .groupBy(*same, "_span")
             .agg(F.min("ref").alias("ref"), F.min("known_from").alias("known_from"),
                  F.max("known_to").alias("known_to")))
    revision = F.row_number().over(Window.partitionBy("product_id", "ts").orderBy("known_from"))
    return (spans.withColumn("revision", revision)
            .join(images.drop("ts"), ["product_id", "ref"])
            .select("product_id", *TRACKED, F.col("ts").alias("start_date"), "end_date",
                    F.nullif("known_from", F.lit(EVER)).alias("recorded_from"),
                    F.nullif("known_to", F.lit(NEVER)).alias("recorded_to"), "revision"))


def known_after(recorded: DataFrame, change_id: int | None = None) -> DataFrame:
    """The history as it was known after ``change_id`` arrived; before any change if None."""
    arrived = F.lit(EVER if change_id is None else change_id)
    return recorded.filter((F.coalesce("recorded_from", F.lit(EVER)) <= arrived)
                           & (arrived < F.coalesce("recorded_to", F.lit(NEVER))))
