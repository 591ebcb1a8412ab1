"""Warehouse refresh: dimensions, then facts, appended run by run to a stored warehouse."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loam.functions.scalar import HISTORY_START
from loam.operators import warehouse as W
from loam.operators.history import apply_changes
from loam.operators.keys import max_key
from loam.operators.relational import new_rows
from loam.plans.store import COMMIT_STEP, WarehouseStore, name_hash, new_run
from loam.session import cut_lineage, run_dir
from loam.sources.jdbc import snapshot_remote
from loam.tables import FEEDS, OPERATIONAL, WAREHOUSE, WAREHOUSE_ORDER

# Steps of one group need nothing from each other, so they are loaded side by side.
STEP_GROUPS = (("dim_customer", "dim_supplier", "dim_category", "dim_date"), ("dim_product",),
               ("fact_sales", "fact_rental"))


def _unsettled(rows: DataFrame, name: str, settled: DataFrame | None) -> DataFrame:
    """Source rows whose name no earlier run has erased or merged into another."""
    if settled is None:
        return rows
    return (rows.withColumn("_hash", name_hash(name))
            .join(settled.select(F.col("name_hash").alias("_hash")), "_hash", "left_anti")
            .drop("_hash"))


def _customers_by_email(customers: DataFrame, store: WarehouseStore, run: str) -> DataFrame:
    """email -> customer_key, also for emails of customers that were merged into another."""
    known = store.visible("dim_customer", run).select("email", "customer_key")
    settled = store.settled("dim_customer", run)
    if settled is None:
        return known
    merged = (customers.select("email", name_hash("email")).distinct()
              .join(settled.select("name_hash", F.col("key").alias("customer_key")), "name_hash")
              .join(known.select("customer_key"), "customer_key", "left_semi")
              .select("email", "customer_key").distinct())
    return known.unionByName(merged)


def _step_rows(step: str, t: dict[str, DataFrame], store: WarehouseStore, run: str,
               as_of: str) -> DataFrame:
    existing = store.visible(step, run)

    def dim(name: str) -> DataFrame | None:
        return store.visible(name, run)

    if step == "dim_customer":
        settled = store.settled(step, run)
        # A merged customer's names point at a key, which must not be given away again.
        return W.load_dim_customer(
            _unsettled(t["shop_customers"], "email", settled), existing,
            after=F.greatest(max_key(existing, "customer_key"), max_key(settled, "key")))
    if step == "dim_supplier":
        return W.load_dim_supplier(t["shop_suppliers"], existing)
    if step == "dim_category":
        return W.load_dim_category(
            _unsettled(t["shop_categories"], "category_name", store.settled(step, run)), existing)
    if step == "dim_product":
        return W.load_dim_product(t["shop_products"], t["shop_categories"], t["shop_suppliers"],
                                  dim("dim_category"), dim("dim_supplier"), existing, as_of)
    if step == "dim_date":
        return W.load_dim_date(t["shop_orders"], t["shop_rentals"], existing)
    loadable = W.loadable_products(t["shop_products"], t["shop_categories"], t["shop_suppliers"],
                                   dim("dim_category"), dim("dim_supplier"))
    if step == "fact_sales":
        candidates = W.fact_lines_sales(t["shop_order_lines"], t["shop_orders"],
                                        t["shop_customers"], t["shop_products"],
                                        _customers_by_email(t["shop_customers"], store, run),
                                        dim("dim_product"), dim("dim_date"),
                                        loadable)
        return W.load_fact_sales(candidates, existing, W.header_dates(
            t["shop_orders"], "order_date", dim("dim_date")))
    if step == "fact_rental":
        candidates = W.fact_lines_rental(t["shop_rental_lines"], t["shop_rentals"],
                                         t["shop_customers"], t["shop_products"],
                                         _customers_by_email(t["shop_customers"], store, run),
                                         dim("dim_product"), dim("dim_date"),
                                         loadable)
        return W.load_fact_rental(candidates, existing, W.header_dates(
            t["shop_rentals"], "rental_date", dim("dim_date")))
    raise ValueError(step)


def _write_steps(store: WarehouseStore, t: dict[str, DataFrame], run: str, steps: Iterable[str],
                 as_of: str) -> None:
    """Write the steps that the run has not recorded yet, those of a group side by side."""
    left = [s for s in steps if s not in store.steps_done(run)]

    def write(step: str) -> None:
        store.write_step(step, run, _step_rows(step, t, store, run, as_of))

    with ThreadPoolExecutor(max(map(len, STEP_GROUPS))) as pool:
        for group in STEP_GROUPS:
            list(pool.map(write, [s for s in group if s in left]))


def append_tables(spark: SparkSession, t: dict[str, DataFrame], warehouse: str,
                  steps: list[str], as_of: str = HISTORY_START) -> dict[str, DataFrame]:
    """Append the new rows of the tables ``steps`` names as one committed run.

    Returns the rows this run added to each of them, as stored.
    """
    store, run = WarehouseStore(spark, warehouse), new_run()
    _write_steps(store, t, run, steps, as_of)
    store.commit(run)
    return {step: spark.read.schema(WAREHOUSE[step].schema).parquet(
        f"{warehouse}/{step}/load_run={run}") for step in steps}


def refresh(spark: SparkSession, t: dict[str, DataFrame], warehouse: str,
            run: str | None = None, as_of: str = HISTORY_START,
            stop_after: str | None = None) -> DataFrame:
    """Load the operational tables ``t`` into the warehouse; returns rows added per table.

    Pass the id of an unfinished run to resume it. ``stop_after`` loads the
    tables one by one and ends the run after that one without committing (to
    stage a refresh in parts).
    """
    store = WarehouseStore(spark, warehouse)
    run = f"run-{run}" if run else new_run()
    if COMMIT_STEP not in store.steps_done(run):
        if stop_after:
            for step in WAREHOUSE_ORDER[:WAREHOUSE_ORDER.index(stop_after) + 1]:
                _write_steps(store, t, run, [step], as_of)
        else:
            _write_steps(store, t, run, WAREHOUSE_ORDER, as_of)
            store.commit(run)
    done = store.steps_done(run)
    return spark.createDataFrame([(s, done.get(s, 0)) for s in WAREHOUSE_ORDER],
                                 "table_name string, rows_added long")


def refresh_from_database(spark: SparkSession, url: str, properties: dict,
                          warehouse: str) -> DataFrame:
    """Copy a database's operational tables once, then refresh the warehouse from the copy.

    Column types come from the database. Returns rows added per table and, for
    facts, the sum of their total_price (0 if none were added).
    """
    keys = {name: FEEDS[name].key for name in OPERATIONAL}
    t = snapshot_remote(spark, url, keys, run_dir(spark, "database"), properties)
    run = uuid.uuid4().hex
    added = refresh(spark, t, warehouse, run=run)
    amounts = [spark.read.schema(WAREHOUSE[fact].schema)
               .parquet(f"{warehouse}/{fact}/load_run=run-{run}")
               .agg(F.coalesce(F.sum("total_price"), F.lit(0)).cast("decimal(38,2)")
                    .alias("amount"))
               .select(F.lit(fact).alias("table_name"), "amount")
               for fact in ("fact_sales", "fact_rental")]
    return added.join(reduce(DataFrame.unionByName, amounts), "table_name", "left")


def apply_product_changes(spark: SparkSession, t: dict[str, DataFrame], changes: DataFrame,
                          warehouse: str) -> None:
    """Apply a batch of product changes to the stored dim_product as type 2 history.

    Superseded versions are closed and new ones added in one committed run;
    facts keep pointing at their product, whose id its versions share.
    """
    store, run = WarehouseStore(spark, warehouse), new_run()
    product, category, supplier = (store.visible(name) for name in
                                   ("dim_product", "dim_category", "dim_supplier"))
    loaded = W.loadable_products(t["shop_products"], t["shop_categories"], t["shop_suppliers"],
                                 category, supplier)
    feed = W.feed_in_dimension_keys(changes, loaded, t["shop_categories"], t["shop_suppliers"],
                                    product, category, supplier)
    store.write_step("dim_product", run, apply_changes(product, feed), replace=True)
    store.commit(run)


def recover_sales(spark: SparkSession, t: dict[str, DataFrame], warehouse: str) -> DataFrame:
    """Append a fact for every loadable order line that has none; counts per extraction month.

    Refreshes skip a line when an earlier run left a fact of the same
    customer, product and date, though it may be another purchase. Facts name
    their order line, so the lines without one are an anti-join, and only those
    are resolved and priced.
    """
    store, run = WarehouseStore(spark, warehouse), new_run()
    facts = store.visible("fact_sales")
    missing = cut_lineage(new_rows(
        t["shop_order_lines"].select("order_detail_id", "order_id", "product_id", "quantity"),
        facts, ["order_detail_id"]))
    lines = W.fact_lines_sales(missing, t["shop_orders"], t["shop_customers"],
                               t["shop_products"], store.visible("dim_customer"),
                               store.visible("dim_product"), store.visible("dim_date"))
    store.write_step("fact_sales", run, W.keyed_sales(lines, facts))
    store.commit(run)
    added = spark.read.schema(WAREHOUSE["fact_sales"].schema).parquet(
        f"{warehouse}/fact_sales/load_run={run}")
    both = (facts.select("order_detail_id", F.lit(None).cast("decimal(10,2)").alias("_amount"),
                         F.lit(0).alias("_new"))
            .unionByName(added.select("order_detail_id", F.col("total_price").alias("_amount"),
                                      F.lit(1).alias("_new"))))
    months = t["shop_orders"].select(
        "order_id", F.trunc("extracted_at", "month").alias("month"))
    return (both.join(t["shop_order_lines"].select("order_detail_id", "order_id"),
                      "order_detail_id")
            .join(months, "order_id").groupBy("month")
            .agg(F.sum(1 - F.col("_new")).cast("long").alias("facts_loaded"),
                 F.sum("_new").cast("long").alias("facts_recovered"),
                 F.coalesce(F.sum("_amount"), F.lit(0)).cast("decimal(20,2)")
                 .alias("amount_recovered")))


def table_totals(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rows per warehouse table over committed runs."""
    store = WarehouseStore(spark, warehouse)
    rows = []
    for name in WAREHOUSE_ORDER:
        df = store.visible(name)
        rows.append(df.groupBy().count().select(F.lit(name).alias("table_name"),
                                                F.col("count").alias("rows_total"))
                    if df is not None else
                    spark.createDataFrame([(name, 0)], "table_name string, rows_total long"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
