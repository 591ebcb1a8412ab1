"""A warehouse folder: tables that runs append to, change and compact, all or nothing.

Layout::

    <warehouse>/<table>/load_run=<run id>/part-*.parquet   rows a run wrote
    <warehouse>/_removed/<table>/load_run=<run id>/        rows of earlier runs it took away
    <warehouse>/_settled/<table>/load_run=<run id>/        names it settled for good
    <warehouse>/_journal/run=<run id>/step=<step>/         one row: rows written
    <warehouse>/_journal/run=<run id>/step=_committed/     the run's commit marker

A reader sees the rows of committed runs without those that committed runs took
away. A running job additionally sees the steps it has finished itself, so
facts can use the dimension keys it just added. Each step writes its files (an
overwrite of its own folder, so a step cut short by a failure is simply written
again), checks them, and only then records the step in the journal. Restarting
a run with the same id skips recorded steps; a run that never commits stays
invisible.

Files are never changed. A row goes by naming it (its run and surrogate key) in
``_removed``, and changes by going and being written again under its old key. A
step may also stand for everything certain runs wrote: its journal row names
them, and readers leave them out. Their files stay until nobody reads them any
more; :meth:`WarehouseStore.superseded` lists them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loam.operators import integrity as I
from loam.sources.feeds import read_optional
from loam.tables import WAREHOUSE

COMMIT_STEP = "_committed"
JOURNAL = "rows long, replaces array<string>, run string, step string"
REMOVED = "old_run string, key long, load_run string"
SETTLED = "name_hash string, key long, load_run string"


def new_run() -> str:
    # A letter prefix keeps partition discovery from reading an id as a number.
    return f"run-{uuid.uuid4().hex}"


def name_hash(name: str) -> Column:
    return F.sha2(name, 256).alias("name_hash")


@dataclass
class WarehouseStore:
    spark: SparkSession
    root: str
    _rows: list | None = None

    def _read_journal(self) -> list[tuple[str, str, int, list[str]]]:
        j = read_optional(self.spark, f"{self.root}/_journal", JOURNAL)
        return [] if j is None else [
            (r["run"], r["step"], r["rows"], r["replaces"] or []) for r in j.collect()]

    def journal_rows(self) -> list[tuple[str, str, int, list[str]]]:
        """(run, step, rows, replaced runs) of every recorded step; one row per step, so small.

        Read once per store; steps this store records are added as it goes.
        """
        if self._rows is None:
            self._rows = self._read_journal()
        return self._rows

    def committed_runs(self) -> set[str]:
        return {run for run, step, *_ in self.journal_rows() if step == COMMIT_STEP}

    def steps_done(self, run: str) -> dict[str, int]:
        return {step: rows for r, step, rows, _ in self.journal_rows() if r == run}

    def _runs_with(self, step: str, run: str | None) -> set[str]:
        """Committed runs that recorded ``step``, and this run if it did."""
        return {r for r, s, *_ in self.journal_rows()
                if s == step and (r == run or r in self.committed_runs())}

    def visible_runs(self, table: str, run: str | None = None) -> set[str]:
        """Committed runs, and this run if its step is recorded, without replaced ones."""
        runs = self._runs_with(table, run)
        replaced = {old for r, step, _, replaces in self.journal_rows()
                    if r in runs and step == table for old in replaces}
        return runs - replaced

    def _files(self, table: str, runs: set[str]) -> DataFrame:
        schema = T.StructType([*WAREHOUSE[table].schema, T.StructField("load_run", T.StringType())])
        return (self.spark.read.schema(schema).parquet(f"{self.root}/{table}")
                .filter(F.col("load_run").isin(sorted(runs))))

    def files(self, table: str) -> tuple[int, int]:
        """How many files readers open for the table, and their bytes."""
        runs = self.visible_runs(table)
        if not runs:
            return 0, 0
        n, size = (self._files(table, runs).select("_metadata.file_path", "_metadata.file_size")
                   .distinct().agg(F.count(F.lit(1)), F.sum("file_size")).first())
        return n, size or 0

    def stored(self, table: str, run: str | None = None) -> DataFrame | None:
        """The table's visible rows with ``load_run``, the run that wrote each."""
        runs = self.visible_runs(table, run)
        if not runs:
            return None
        rows = self._files(table, runs)
        takers = self._runs_with(f"{table}-removed", run)
        if not takers:
            return rows
        gone = (self.spark.read.schema(REMOVED).parquet(f"{self.root}/_removed/{table}")
                .filter(F.col("load_run").isin(sorted(takers))
                        & F.col("old_run").isin(sorted(runs)))
                .select(F.col("old_run").alias("load_run"),
                        F.col("key").alias(WAREHOUSE[table].key)))
        return rows.join(gone, ["load_run", WAREHOUSE[table].key], "left_anti").select(*rows.columns)

    def visible(self, table: str, run: str | None = None) -> DataFrame | None:
        """The table's rows as the visible runs left them."""
        rows = self.stored(table, run)
        return None if rows is None else rows.select(*WAREHOUSE[table].names)

    def write_step(self, table: str, run: str, rows: DataFrame, replace: bool = False,
                   files: int | None = None) -> int:
        """Write a step's rows as the run's partition, check them, then record the step.

        Rows that fail the checks are never recorded, so they don't enter the
        table. With ``replace`` the rows stand for all that the visible runs
        hold. ``files`` deals them out to as many files by their key.
        """
        spec = WAREHOUSE[table]
        replaces = sorted(self.visible_runs(table, run) - {run}) if replace else []
        if files:
            rows = rows.repartition(files, spec.key)
        path = f"{self.root}/{table}/load_run={run}"
        rows.select(*spec.names).write.mode("overwrite").parquet(path, compression="zstd")
        n = _check(table, self.spark.read.schema(spec.schema).parquet(path), self, run)
        self._record(run, table, n, replaces)
        return n

    def remove(self, table: str, run: str, rows: DataFrame) -> int:
        """Take away ``rows``, some of those :meth:`stored` gives, once the run commits."""
        path = f"{self.root}/_removed/{table}/load_run={run}"
        (rows.select(F.col("load_run").alias("old_run"), F.col(WAREHOUSE[table].key).alias("key"))
         .write.mode("overwrite").parquet(path))
        n = self.spark.read.schema("key long").parquet(path).count()
        if n:
            self._record(run, f"{table}-removed", n)
        return n

    def settle(self, table: str, run: str, names: DataFrame) -> None:
        """Keep loads from adding these names again, once the run commits.

        ``names`` has name_hash (see :func:`name_hash`) and key: the key of the
        row that the name stands for from now on, NULL if for none. Only the
        hash is stored, so an erased person leaves no readable name here.
        """
        (names.select("name_hash", F.col("key").cast("long").alias("key"))
         .write.mode("overwrite").parquet(f"{self.root}/_settled/{table}/load_run={run}"))
        self._record(run, f"{table}-settled", 0)

    def settled(self, table: str, run: str | None = None) -> DataFrame | None:
        """name_hash and key of every settled name, None if there is none."""
        runs = self._runs_with(f"{table}-settled", run)
        if not runs:
            return None
        return (self.spark.read.schema(SETTLED).parquet(f"{self.root}/_settled/{table}")
                .filter(F.col("load_run").isin(sorted(runs))).select("name_hash", "key"))

    def _record(self, run: str, step: str, rows: int, replaces: list[str] | None = None) -> None:
        known = self.journal_rows()
        names = F.array(*[F.lit(r) for r in replaces or []]).cast("array<string>")
        (self.spark.range(1, numPartitions=1)
         .select(F.lit(rows).cast("long").alias("rows"), names.alias("replaces"))
         .write.mode("overwrite")
         .parquet(f"{self.root}/_journal/run={run}/step={step}"))
        known.append((run, step, rows, replaces or []))

    def commit(self, run: str) -> None:
        """Make the run's steps visible.

        A run that took away, changed or replaced rows is refused if another
        run has done so since this store read the journal: it would bring back
        or lose rows.
        """
        def rewriting(rows: list) -> set[str]:
            done = {r for r, s, *_ in rows if s == COMMIT_STEP}
            return {r for r, s, _, old in rows if (old or s.endswith("-removed")) and r in done | {run}}

        known = rewriting(self.journal_rows())
        if run in known and rewriting(self._read_journal()) - known:
            raise RuntimeError(f"{self.root} was changed by another run meanwhile; run this again")
        self._record(run, COMMIT_STEP, 0)

    def superseded(self, table: str) -> list[str]:
        """Folders of committed runs that no new reader opens any more."""
        old = self._runs_with(table, None) - self.visible_runs(table)
        return [f"{self.root}/{table}/load_run={run}" for run in sorted(old)]


def _check(table: str, written: DataFrame, store: WarehouseStore, run: str) -> int:
    """Not-null, uniqueness and references of a step's rows, before they become visible.

    All checks and the row count run as one job; returns the row count.
    """
    spec = WAREHOUSE[table]
    found = [written.groupBy().count().select(F.lit("rows").alias("kind"), "count"),
             I.not_null_violations(written, table, spec.key, spec.required).groupBy().count()
             .select(F.lit("NULL in a required column").alias("kind"), "count"),
             *[written.filter(F.col(c).isNotNull()).groupBy(c).count().filter("count > 1")
               .groupBy().count().select(F.lit(f"repeated {c}").alias("kind"), "count")
               for c in (spec.key, *spec.unique)]]
    for ref in spec.references:
        parent = store.visible(ref.parent, run)
        if parent is not None:
            # One row per key, so a best seller is combined before anything is shuffled.
            named = written.select(ref.column).filter(F.col(ref.column).isNotNull()).distinct()
            known = parent.select(F.col(ref.parent_key).alias(ref.column))
            found.append(named.join(known, ref.column, "left_anti").groupBy().count()
                         .select(F.lit(f"{ref.column} names no {ref.parent} row").alias("kind"),
                                 "count"))
    counts = dict(reduce(DataFrame.unionByName, found).collect())
    problems = [kind for kind, n in counts.items() if kind != "rows" and n]
    if problems:
        raise ValueError(f"{table}: " + "; ".join(problems))
    return counts["rows"]
