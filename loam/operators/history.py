"""Type 2 history for the product dimension, applied in batches of changes.

A version is a row of the six tracked columns valid over [start_date,
end_date); exactly one version per product is current and ends at the open
end. A batch of full product images (the change feed) is applied by putting
the current version and the counting changes of each product in time order,
keeping each image that differs from the one before it, and ending each kept
version where the next one starts.

Ordering within a product never uses a single window over the product: a
product that receives a third of all changes would then be one task. Rows are
windowed per (product, day) and the day boundaries are stitched with a small
per-(product, day) summary, whose window holds at most one row per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loam.functions.scalar import HISTORY_START, OPEN_END, instant, is_true
from loam.operators.keys import assign_keys, max_key
from loam.session import cut_lineage
from loam.tables import TRACKED

HISTORY_COLS = ("product_history_id", "product_id", *TRACKED, "start_date", "end_date",
                "current_flag")


def _day(ts: str) -> Column:
    """Calendar day number of a timestamp without zone (no session time zone involved)."""
    return F.datediff(F.to_date(F.col(ts)), F.lit("1970-01-01").cast("date"))


def with_neighbours(df: DataFrame, key: str, ts: str, tie: str,
                    payload: tuple[str, ...] | list[str]) -> DataFrame:
    """Add ``_prev`` (payload struct of the previous row of the same key, by
    (ts, tie)) and ``_next_ts`` (ts of the next row), NULL at the ends."""
    rows = (df.withColumn("_b", _day(ts))
            .withColumn("_p", F.struct(*payload))
            .withColumn("_o", F.struct(F.col(ts).alias("t"), F.col(tie).alias("k"))))
    within = Window.partitionBy(key, "_b").orderBy(ts, tie)
    rows = (rows.withColumn("_prev", F.lag("_p").over(within))
            .withColumn("_next_ts", F.lead(ts).over(within)))
    summary = rows.groupBy(key, "_b").agg(F.max_by("_p", "_o").alias("_last_p"),
                                          F.min("_o").alias("_first_o"))
    across = Window.partitionBy(key).orderBy("_b")
    summary = summary.select(key, "_b",
                             F.lag("_last_p").over(across).alias("_bprev"),
                             F.lead(F.col("_first_o.t")).over(across).alias("_bnext"))
    return (rows.join(summary, [key, "_b"])
            .withColumn("_prev", F.coalesce("_prev", "_bprev"))
            .withColumn("_next_ts", F.coalesce("_next_ts", "_bnext"))
            .drop("_b", "_p", "_o", "_bprev", "_bnext"))


def differs(prev: str = "_prev", cols=TRACKED) -> Column:
    """Some tracked column differs from the previous image (NULL-safe, exact text)."""
    out = F.lit(False)
    for c in cols:
        out = out | ~F.col(c).eqNullSafe(F.col(f"{prev}.{c}"))
    return out


def changed_columns(old: str, new: str, cols=TRACKED, null_safe: bool = True) -> Column:
    """Names of tracked columns whose values differ, in tracked order.

    With ``null_safe`` a value and NULL differ; without it a comparison
    involving NULL never counts as a change (plain SQL ``<>``).
    """
    def differ(c):
        a, b = F.col(f"{old}.{c}"), F.col(f"{new}.{c}")
        return ~a.eqNullSafe(b) if null_safe else F.coalesce(a != b, F.lit(False))
    return F.filter(F.array(*[F.when(differ(c), F.lit(c)) for c in cols]),
                    lambda x: x.isNotNull())


def enable_history(dim: DataFrame, as_of: str = HISTORY_START) -> DataFrame:
    """Add history key, interval and current flag where missing.

    Rows that already carry them keep theirs, so running it on its own
    output changes nothing.
    """
    cols = set(dim.columns)
    out = dim
    if "start_date" not in cols:
        out = out.withColumn("start_date", instant(as_of))
    if "end_date" not in cols:
        out = out.withColumn("end_date", instant(OPEN_END))
    if "current_flag" not in cols:
        out = out.withColumn("current_flag", F.lit(True))
    if "product_history_id" not in cols:
        out = assign_keys(out, "product_history_id", ["product_id", "start_date"])
    return out.select(*HISTORY_COLS)


def backfill(dim: DataFrame, as_of: str) -> DataFrame:
    """Rows missing any of start, end or flag get all three reset to a fresh open version."""
    incomplete = (F.col("start_date").isNull() | F.col("end_date").isNull()
                  | F.col("current_flag").isNull())
    return dim.withColumns({
        "start_date": F.when(incomplete, instant(as_of)).otherwise(F.col("start_date")),
        "end_date": F.when(incomplete, instant(OPEN_END)).otherwise(F.col("end_date")),
        "current_flag": F.when(incomplete, F.lit(True)).otherwise(F.col("current_flag")),
    })


def dedupe_feed(changes: DataFrame) -> DataFrame:
    """One row per change_id (a re-delivered message carries the same row)."""
    return changes.dropDuplicates(["change_id"])


def counting_changes(changes: DataFrame, known: DataFrame) -> DataFrame:
    """Deduplicated changes to known products; of images sharing a product and
    instant only the highest change_id counts."""
    unique = dedupe_feed(changes).join(known.select("product_id").distinct(), "product_id",
                                       "left_semi")
    pick = F.max_by(F.struct("change_id", *TRACKED), "change_id")
    return (unique.groupBy("product_id", "changed_at").agg(pick.alias("_r"))
            .select("product_id", "changed_at", "_r.*"))


def detect_changes(products: DataFrame, changes: DataFrame,
                   null_safe: bool = True) -> DataFrame:
    """change_id, product_id, changed_columns, is_change against each product's row."""
    base = products.select("product_id", F.struct(*TRACKED).alias("_old"))
    feed = dedupe_feed(changes).select("change_id", "product_id",
                                       F.struct(*TRACKED).alias("_new"))
    return (feed.join(base, "product_id")
            .select("change_id", "product_id",
                    changed_columns("_old", "_new", null_safe=null_safe)
                    .alias("changed_columns"))
            .withColumn("is_change", F.size("changed_columns") > 0))


def apply_changes(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply a batch of product images to a history table; returns the new table.

    Closed versions are kept as they are. For each product the current
    version and its counting changes are ordered by time; an image that
    differs from the one before it opens a version, and each kept version
    ends where the next starts. A change dated at or before the start of the
    current version would reopen closed history and is refused.
    """
    current = history.filter(is_true(F.col("current_flag")))
    closed = history.filter(~is_true(F.col("current_flag")))
    counted = counting_changes(changes, current)
    late = counted.join(current.select("product_id", "start_date"), "product_id") \
        .filter(F.col("changed_at") <= F.col("start_date"))
    if not late.isEmpty():
        raise ValueError("changes dated at or before the current version would reopen "
                         "closed history")
    seq = (current.select("product_id", *TRACKED, F.col("start_date").alias("ts"),
                          F.lit(-1).cast("long").alias("tie"), "product_history_id")
           .unionByName(counted.select("product_id", *TRACKED, F.col("changed_at").alias("ts"),
                                       F.col("change_id").alias("tie"),
                                       F.lit(None).cast("long").alias("product_history_id"))))
    first = with_neighbours(seq, "product_id", "ts", "tie", TRACKED)
    kept = first.filter(F.col("_prev").isNull() | differs()).drop("_prev", "_next_ts")
    # Both the kept and the newly opened versions read this; materialise once.
    ended = cut_lineage(with_neighbours(kept, "product_id", "ts", "tie", ["tie"]).select(
        "product_history_id", "product_id", *TRACKED, F.col("ts").alias("start_date"),
        F.coalesce(F.col("_next_ts"), instant(OPEN_END)).alias("end_date"),
        F.col("_next_ts").isNull().alias("current_flag")))
    existing = ended.filter(F.col("product_history_id").isNotNull())
    opened = assign_keys(ended.filter(F.col("product_history_id").isNull())
                         .drop("product_history_id"),
                         "product_history_id", ["product_id", "start_date"],
                         after=max_key(history, "product_history_id"))
    return (closed.select(*HISTORY_COLS).unionByName(existing.select(*HISTORY_COLS))
            .unionByName(opened.select(*HISTORY_COLS)))


def build_history(products: DataFrame, changes: DataFrame,
                  as_of: str = HISTORY_START) -> DataFrame:
    """Initial versions of the catalogue from ``as_of``, then the change feed applied."""
    return apply_changes(enable_history(products, as_of), changes)


def snapshot_at(history: DataFrame, at: str) -> DataFrame:
    """Each product's version valid at instant ``at``."""
    t = instant(at)
    return history.filter((F.col("start_date") <= t) & (t < F.col("end_date")))


def at_midnight(days: DataFrame, history: DataFrame, column: str, name: str) -> DataFrame:
    """Add to each row of ``days`` (distinct product_id and date, other columns kept) the
    ``column`` of the version in force when that day began; NULL before the first version.

    Of versions opened before the same midnight only the last can be in force
    there, so a product's window holds at most two rows per calendar day,
    however often the product changed.
    """
    day = F.to_date("start_date")
    from_day = F.when(F.col("start_date") == day.cast("timestamp_ntz"), day) \
        .otherwise(F.date_add(day, 1))
    opened = (history.groupBy("product_id", from_day.alias("date"))
              .agg(F.max_by(F.struct(F.col(column).alias("v")), "start_date").alias("_v")))
    rows = (opened.withColumn("_asked", F.lit(False))
            .unionByName(days.withColumn("_asked", F.lit(True)), allowMissingColumns=True))
    so_far = (Window.partitionBy("product_id").orderBy("date", "_asked")
              .rowsBetween(Window.unboundedPreceding, 0))
    return (rows.withColumn("_v", F.last("_v", ignorenulls=True).over(so_far))
            .filter("_asked").select(*days.columns, F.col("_v.v").alias(name)))


def with_version_numbers(history: DataFrame) -> DataFrame:
    """Number each product's versions from 1 by start, as column ``version``.

    Versions are numbered inside their day and shifted by the versions of
    earlier days, so a product with very many versions is not one task.
    """
    dated = history.withColumn("_b", _day("start_date"))
    days = dated.groupBy("product_id", "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("product_id").orderBy("_b").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = days.select("product_id", "_b",
                          F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("product_id", "_b").orderBy("start_date")
    return (dated.withColumn("_r", F.row_number().over(within))
            .join(offsets, ["product_id", "_b"])
            .withColumn("version", (F.col("_before") + F.col("_r")).cast("int"))
            .drop("_b", "_r", "_before"))


def price_timeline(history: DataFrame) -> DataFrame:
    """Maximal intervals of one price per product (consecutive equal prices merge)."""
    versions = history.select("product_id", "price", F.col("start_date").alias("ts"),
                              F.col("product_history_id").alias("tie"), "end_date")
    marked = with_neighbours(versions, "product_id", "ts", "tie", ["price"])
    starts = marked.filter(F.col("_prev").isNull()
                           | ~F.col("price").eqNullSafe(F.col("_prev.price")))
    ends = with_neighbours(starts.drop("_prev", "_next_ts"), "product_id", "ts", "tie", ["tie"])
    return ends.select("product_id", "price", F.col("ts").alias("valid_from"),
                       F.coalesce(F.col("_next_ts"), instant(OPEN_END)).alias("valid_to"))


def edit_current(history: DataFrame, cond: Column, assignments: dict[str, Column],
                 effective_at: str) -> DataFrame:
    """Edit the current versions matching ``cond`` as of ``effective_at``.

    The edited images go through :func:`apply_changes`, so the old version
    is closed with its own values and the edited one opens.
    """
    target = history.filter(is_true(F.col("current_flag")) & is_true(cond))
    # Each edited product is its own message, so it carries its own id.
    images = target.select(
        F.col("product_id").alias("change_id"), "product_id",
        instant(effective_at).alias("changed_at"),
        *[assignments.get(c, F.col(c)).cast(history.schema[c].dataType).alias(c)
          for c in TRACKED])
    return apply_changes(history, images)
