"""Corrections of a stored warehouse: erase, merge, resync and compact, each one committed run.

A warehouse is otherwise only appended to. These jobs take rows away or change
them without rewriting the files they are in, and settle the names of what
they took, so that a later refresh from unchanged feeds does not bring it back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loam.operators.identity import identity_clusters
from loam.operators.keys import max_key
from loam.operators.warehouse import date_map
from loam.plans.refresh import append_tables
from loam.plans.store import WarehouseStore, name_hash, new_run
from loam.session import cut_lineage, run_dir
from loam.tables import WAREHOUSE, WAREHOUSE_ORDER

FACTS = ("fact_sales", "fact_rental")
FILE_BYTES = 128 << 20

# What tells a warehouse row from others, whatever its surrogate keys: those come second.
IDENTITY = {"dim_customer": ("email", ("customer_key",)),
            "dim_supplier": ("contact_email", ("supplier_key",)),
            "dim_category": ("category_name", ("category_key",)),
            "dim_product": ("product_name", ("product_history_id", "product_id")),
            "dim_date": ("date", ("date_key",)),
            "fact_sales": ("order_detail_id", ("sales_id",)),
            "fact_rental": ("rental_detail_id", ("rental_fact_id",))}


def customers_inactive_since(store: WarehouseStore, day: str) -> DataFrame:
    """customer_key of customers with facts, all of them before ``day``."""
    dates = date_map(store.visible("dim_date"))
    last = [store.visible(fact).join(dates, "date_key").groupBy("customer_key")
            .agg(F.max("date").alias("last")) for fact in FACTS]
    return (last[0].unionByName(last[1]).groupBy("customer_key").agg(F.max("last").alias("last"))
            .filter(F.col("last") < F.lit(day).cast("date")).select("customer_key"))


def misnamed_categories(store: WarehouseStore) -> DataFrame:
    """category_key of categories whose name has outer white space or capital letters."""
    plain = F.lower(F.regexp_replace("category_name", r"^\s+|\s+$", ""))
    return store.visible("dim_category").filter(F.col("category_name") != plain) \
        .select("category_key")


def erase(spark: SparkSession, warehouse: str, customers: DataFrame,
          categories: DataFrame) -> DataFrame:
    """Delete customers (by customer_key) with all their facts, and categories (by category_key).

    Products of a deleted category stay, without a category. Everything happens
    in one committed run, and later refreshes don't add the deleted names
    again. Returns per table the rows before, deleted and changed, and the
    money of deleted facts.
    """
    store, run = WarehouseStore(spark, warehouse), new_run()
    before = {table: store.visible(table).count() for table in WAREHOUSE_ORDER}
    report = {table: [before[table], 0, 0, None] for table in WAREHOUSE_ORDER}
    for table, keys, name in (("dim_customer", customers, "email"),
                              ("dim_category", categories, "category_name")):
        gone = cut_lineage(store.stored(table).select("load_run", WAREHOUSE[table].key, name)
                           .join(keys.distinct(), WAREHOUSE[table].key, "left_semi"))
        report[table][1] = store.remove(table, run, gone)
        if report[table][1]:
            store.settle(table, run, gone.select(name_hash(name), F.lit(None).alias("key")))
        if table == "dim_customer":
            for fact in FACTS:
                facts = store.stored(fact).select("load_run", WAREHOUSE[fact].key,
                                                  "customer_key", "total_price")
                lost = cut_lineage(facts.join(gone.select("customer_key"), "customer_key",
                                              "left_semi"))
                report[fact][1] = store.remove(fact, run, lost)
                report[fact][3] = lost.agg(F.coalesce(
                    F.sum("total_price"), F.lit(0)).cast("decimal(38,2)")).first()[0]
        else:
            held = store.stored("dim_product").join(
                gone.select(F.col("category_key").alias("category_id")), "category_id", "left_semi")
            report["dim_product"][2] = _rewrite(
                store, "dim_product", run, held,
                {"category_id": F.lit(None).cast("long")})
    if store.steps_done(run):
        store.commit(run)
    return spark.createDataFrame(
        [(table, *report[table]) for table in WAREHOUSE_ORDER],
        "table_name string, rows_before long, rows_deleted long, rows_changed long, "
        "amount_deleted decimal(38,2)")


def _rewrite(store: WarehouseStore, table: str, run: str, rows: DataFrame, new: dict) -> int:
    """Change columns of stored rows, which keep their keys; returns how many there are."""
    rows = cut_lineage(rows)
    if rows.isEmpty():
        return 0
    store.write_step(table, run, rows.withColumns(new))
    return store.remove(table, run, rows)


def merge_customers(spark: SparkSession, warehouse: str) -> DataFrame:
    """Merge customers that share an email (trimmed, in any case) or phone number, transitively.

    Of each group the row loaded first stays as it is, and takes over the
    facts of the others, which go. Later refreshes give purchases made under
    their emails to it. Returns per customer that stays the rows merged into
    it (itself included), its facts and their money.
    """
    store, run = WarehouseStore(spark, warehouse), new_run()
    groups = cut_lineage(identity_clusters(store.visible("dim_customer"), "customer_key"))
    moves = groups.filter("customer_key <> cluster_id").select("customer_key", "cluster_id")
    gone = cut_lineage(store.stored("dim_customer").join(moves, "customer_key"))
    if store.remove("dim_customer", run, gone):
        for fact in FACTS:
            _rewrite(store, fact, run, store.stored(fact).join(moves, "customer_key"),
                     {"customer_key": F.col("cluster_id")})
        names = gone.select(name_hash("email"), F.col("cluster_id").alias("key"))
        earlier = store.settled("dim_customer")
        if earlier is not None:  # names merged into a row that now goes itself
            names = names.unionByName(
                earlier.join(moves.withColumnRenamed("customer_key", "key"), "key")
                .select("name_hash", F.col("cluster_id").alias("key")))
        store.settle("dim_customer", run, names)
        store.commit(run)
    held = [store.visible(fact).groupBy("customer_key").agg(
        F.count(F.lit(1)).alias(name), F.sum("total_price").cast("decimal(38,2)").alias(f"_{name}"))
        for fact, name in zip(FACTS, ("sales_facts", "rental_facts"))]
    return (store.visible("dim_customer").select("customer_key", "email")
            .join(groups.select("customer_key", "cluster_size"), "customer_key")
            .join(held[0], "customer_key", "left").join(held[1], "customer_key", "left")
            .na.fill(0, ["sales_facts", "rental_facts", "_sales_facts", "_rental_facts"])
            .select("email", F.col("cluster_size").alias("rows_merged"), "sales_facts",
                    "rental_facts", (F.col("_sales_facts") + F.col("_rental_facts"))
                    .cast("decimal(38,2)").alias("amount")))


def resync(spark: SparkSession, t: dict[str, DataFrame], warehouse: str) -> DataFrame:
    """Bring the warehouse in line with the operational tables ``t``, whatever it was loaded from.

    Afterwards it holds what a refresh from ``t`` builds in an empty warehouse,
    which this job does aside to compare with. Rows keep their surrogate keys
    as long as their email, name, date or line remains, so only rows that
    differ are taken away or written. Of several versions of a product the
    first stays, with today's values. A warehouse in which customers or
    categories were erased or merged is refused: a rebuild would undo that.

    Returns per table the rows before and after, and those deleted and added; a
    changed row is one of each.
    """
    store, run = WarehouseStore(spark, warehouse), new_run()
    if any(store.settled(table) is not None for table in ("dim_customer", "dim_category")):
        raise ValueError(f"{warehouse} had rows erased or merged, which a resync would undo")
    aside, keyed = run_dir(spark, "resync"), WarehouseStore(spark, run_dir(spark, "resync-keyed"))
    dimensions = [table for table in WAREHOUSE_ORDER if table not in FACTS]
    rebuilt, moved, report = append_tables(spark, t, aside, dimensions), {}, []
    for table in WAREHOUSE_ORDER:
        if table == FACTS[0]:  # facts come with the dimension keys they shall have
            keyed.commit(run)
            rebuilt |= append_tables(spark, t, keyed.root, list(FACTS))
        spec, stored, rows = WAREHOUSE[table], store.stored(table), rebuilt[table]
        for ref in spec.references if table in dimensions else ():
            keys = moved[ref.parent].select(F.col(f"_from_{ref.parent_key}").alias(ref.column),
                                            F.col(ref.parent_key).alias("_to"))
            rows = rows.join(keys, ref.column, "left").withColumn(ref.column, F.col("_to")).drop("_to")
        rows = cut_lineage(_with_stored_keys(table, rows, stored))
        if table in dimensions:
            keyed.write_step(table, run, rows)
            moved[table] = rows
        kept = rows.filter("_same").select(spec.key)
        gone = cut_lineage(stored.select("load_run", spec.key).join(kept, spec.key, "left_anti"))
        fresh = rows.filter("NOT _same")
        before, added = stored.count(), fresh.count()
        if added:
            store.write_step(table, run, fresh)
        deleted = store.remove(table, run, gone)
        report.append((table, before, deleted, added, before - deleted + added))
    if store.steps_done(run):
        store.commit(run)
    return spark.createDataFrame(report, "table_name string, rows_before long, "
                                 "rows_deleted long, rows_added long, rows_after long")


def _with_stored_keys(table: str, rows: DataFrame, stored: DataFrame) -> DataFrame:
    """``rows`` under the keys that ``stored`` has for them, or new ones above those.

    ``_same`` tells whether the stored row equals the new one. The keys a row
    came with stay beside them, named ``_from_`` and the key.
    """
    name, keys = IDENTITY[table]
    columns = WAREHOUSE[table].names
    held = stored.groupBy(name).agg(F.min_by(F.struct(*columns), keys[0]).alias("_held"))
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_held.{c}"))
                                   for c in columns if c not in keys], F.col("_held").isNotNull())
    now = {k: F.coalesce(f"_held.{k}", F.col(k) + max_key(stored, k)) for k in keys}
    return rows.join(held, name, "left").select(
        *[now[c].alias(c) if c in keys else F.col(c) for c in columns], same.alias("_same"),
        *[F.col(k).alias(f"_from_{k}") for k in keys])


def compact(spark: SparkSession, warehouse: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Rewrite each table of many small files into files of about ``file_bytes``.

    Rows keep all their values. Whoever reads sees the old files until the run
    commits and may go on with them afterwards; ``WarehouseStore.superseded``
    lists the folders to delete once nobody does. A table already in as few
    files, with no row taken away, is left alone. Returns per table its rows
    and money, and the files readers open before and after.
    """
    store, run = WarehouseStore(spark, warehouse), new_run()
    before = {table: store.files(table) for table in WAREHOUSE_ORDER}
    for table, (files, size) in before.items():
        wanted = 1 + size // file_bytes
        if files > wanted:
            store.write_step(table, run, store.visible(table), replace=True, files=wanted)
    if store.steps_done(run):
        store.commit(run)
    rows = []
    for table in WAREHOUSE_ORDER:
        money = F.sum("total_price") if table in FACTS else F.lit(None)
        count, amount = store.visible(table).agg(
            F.count(F.lit(1)), money.cast("decimal(38,2)")).first()
        rows.append((table, count, amount, before[table][0], store.files(table)[0]))
    return spark.createDataFrame(rows, "table_name string, row_count long, "
                                 "amount decimal(38,2), files_before long, files_after long")
