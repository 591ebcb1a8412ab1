"""Incremental loads of the star schema: five dimensions and two facts.

Every load returns only the rows to append, keyed after the target's largest
key, so a second run on the same input returns nothing. Natural keys decide
what is already loaded: email for customers, contact email and phone for
suppliers, name for categories and products, the date for dates, and
(customer, product, date) for facts. Facts hold dimension keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loam.functions.scalar import HISTORY_START, OPEN_END, date_parts, instant, money, \
    period_days
from loam.operators.keys import assign_any_keys, assign_keys, max_key
from loam.operators.relational import new_rows, spread_join
from loam.session import cut_lineage

CUSTOMER_COLS = ("first_name", "last_name", "email", "phone_number", "birth_date", "address",
                 "postal_code")
SUPPLIER_COLS = ("supplier_name", "contact_phone", "contact_email", "address", "city", "country")


def _first_per(df: DataFrame, key: str, order: str, cols) -> DataFrame:
    """One row per ``key``: the row with the smallest ``order``.

    ``min_by`` is a partial aggregate, so a key shared by a third of the rows
    is combined map-side instead of landing whole in one task.
    """
    pick = F.min_by(F.struct(order, *[c for c in cols if c != key]), order)
    return df.groupBy(key).agg(pick.alias("_r")).select(key, "_r.*")


def load_dim_customer(customers: DataFrame, existing: DataFrame | None = None,
                      after: Column | None = None) -> DataFrame:
    """Customers with an unseen email, one per email from its smallest customer_id.

    Customers without a birth date cannot enter (the dimension requires it).
    Keys follow ``after``, the largest existing one unless given.
    """
    eligible = customers.filter(F.col("birth_date").isNotNull())
    first = _first_per(eligible, "email", "customer_id", CUSTOMER_COLS)
    fresh = new_rows(first, existing, ["email"])
    keyed = assign_keys(fresh, "customer_key", ["customer_id"],
                        after=max_key(existing, "customer_key") if after is None else after)
    return keyed.select("customer_key", *CUSTOMER_COLS)


def first_come_suppliers(suppliers: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Suppliers taken by ascending id, skipping any whose contact email or phone
    equals that of one already taken (or already in the dimension).

    The greedy rule is decided in rounds without forming pairs: per shared
    email and per shared phone the smallest taken id and the smallest
    undecided id are aggregated, and a supplier is decided once every
    smaller supplier sharing a value with it is. Every round decides at least
    the smallest undecided supplier, so the rounds end; their number is the
    longest chain of suppliers each waiting on the one before.
    """
    base = suppliers.select(F.col("supplier_id").alias("_ord"),
                            F.col("contact_email").alias("_email"),
                            F.col("contact_phone").alias("_phone"),
                            F.lit(None).cast("string").alias("_state"))
    if existing is not None:
        base = base.unionByName(existing.select(
            F.lit(None).cast("long").alias("_ord"), F.col("contact_email").alias("_email"),
            F.col("contact_phone").alias("_phone"), F.lit("taken").alias("_state")))
    # Rows already in the dimension sort before every candidate.
    state = cut_lineage(base.withColumn("_ord", F.coalesce("_ord", F.lit(-(2 ** 62)))))
    while not state.filter(F.col("_state").isNull()).isEmpty():
        open_ord = F.when(F.col("_state").isNull(), F.col("_ord"))
        taken_ord = F.when(F.col("_state") == "taken", F.col("_ord"))
        by_email = state.groupBy("_email").agg(F.min(taken_ord).alias("_et"),
                                               F.min(open_ord).alias("_eo"))
        by_phone = state.groupBy("_phone").agg(F.min(taken_ord).alias("_pt"),
                                               F.min(open_ord).alias("_po"))
        joined = state.join(by_email, "_email", "left").join(by_phone, "_phone", "left")
        blocked = (F.col("_et") < F.col("_ord")) | (F.col("_pt") < F.col("_ord"))
        # A NULL contact joins no group and so waits on nobody.
        free = (F.coalesce(F.col("_eo"), F.col("_ord")) == F.col("_ord")) & (
            F.coalesce(F.col("_po"), F.col("_ord")) == F.col("_ord"))
        decided = (F.when(F.col("_state").isNotNull(), F.col("_state"))
                   .when(F.coalesce(blocked, F.lit(False)), "skipped")
                   .when(F.coalesce(free, F.lit(False)), "taken"))
        state = cut_lineage(joined.select("_ord", "_email", "_phone", decided.alias("_state")))
    chosen = state.filter((F.col("_state") == "taken") & (F.col("_ord") > -(2 ** 62)))
    return suppliers.join(chosen.select(F.col("_ord").alias("supplier_id")), "supplier_id",
                          "left_semi")


def load_dim_supplier(suppliers: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    fresh = first_come_suppliers(suppliers, existing)
    keyed = assign_keys(fresh.select("supplier_id", *SUPPLIER_COLS), "supplier_key",
                        ["supplier_id"], after=max_key(existing, "supplier_key"))
    return keyed.select("supplier_key", *SUPPLIER_COLS)


def load_dim_category(categories: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Unseen category names, compared exactly."""
    first = categories.groupBy("category_name").agg(F.min("category_id").alias("category_id"))
    fresh = new_rows(first, existing, ["category_name"])
    keyed = assign_keys(fresh, "category_key", ["category_id"],
                        after=max_key(existing, "category_key"))
    return keyed.select("category_key", "category_name")


def category_keys(categories: DataFrame, dim_category: DataFrame) -> DataFrame:
    """Source category_id -> category_key, through the name."""
    return categories.join(dim_category, "category_name").select("category_id", "category_key")


def supplier_keys(suppliers: DataFrame, dim_supplier: DataFrame) -> DataFrame:
    """Source supplier_id -> supplier_key, through the contact email."""
    return (suppliers.select("supplier_id", "contact_email")
            .join(dim_supplier.select("contact_email", "supplier_key"), "contact_email")
            .select("supplier_id", "supplier_key"))


def loadable_products(products: DataFrame, categories: DataFrame, suppliers: DataFrame,
                      dim_category: DataFrame, dim_supplier: DataFrame) -> DataFrame:
    """Source products fit for the dimension, one per name: that with the smallest id.

    A product needs a known stock level, a category that maps to the category
    dimension and a supplier whose contact email is in the supplier dimension.
    """
    linked = (products.filter(F.col("available_quantity").isNotNull())
              .join(F.broadcast(category_keys(categories, dim_category)), "category_id")
              .join(supplier_keys(suppliers, dim_supplier), "supplier_id"))
    return _first_per(linked, "product_name", "product_id",
                      ("category_key", "supplier_key", "price", "available_quantity",
                       "description"))


def load_dim_product(products: DataFrame, categories: DataFrame, suppliers: DataFrame,
                     dim_category: DataFrame, dim_supplier: DataFrame,
                     existing: DataFrame | None = None, as_of: str = HISTORY_START) -> DataFrame:
    """Unseen product names as current versions from ``as_of`` to the open end.

    Names already borne by any version are not added again; changes to
    existing products go through type 2 history instead.
    """
    first = loadable_products(products, categories, suppliers, dim_category, dim_supplier)
    fresh = new_rows(first, existing, ["product_name"])
    keyed = assign_keys(fresh, "product_history_id", ["product_id"],
                        after=max_key(existing, "product_history_id"))
    id_offset = max_key(existing, "product_id") - max_key(existing, "product_history_id")
    return keyed.select(
        "product_history_id", (F.col("product_history_id") + id_offset).alias("product_id"),
        "product_name", F.col("category_key").alias("category_id"),
        F.col("supplier_key").alias("supplier_id"), "price", "available_quantity", "description",
        instant(as_of).alias("start_date"), instant(OPEN_END).alias("end_date"),
        F.lit(True).alias("current_flag"))


def load_dim_date(orders: DataFrame, rentals: DataFrame,
                  existing: DataFrame | None = None) -> DataFrame:
    """Unseen order dates and rental start dates with their calendar parts."""
    dates = (orders.select(F.col("order_date").alias("date")).distinct()
             .unionByName(rentals.select(F.col("rental_date").alias("date")).distinct())
             .distinct())
    fresh = new_rows(dates, existing, ["date"])
    keyed = assign_keys(fresh, "date_key", ["date"], after=max_key(existing, "date_key"))
    return keyed.select("date_key", "date", *date_parts("date"))


def customer_map(customers: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Source customer_id -> customer_key, through the email, here ``customer_email``."""
    return (customers.select("customer_id", "email")
            .join(dim_customer.select("email", "customer_key"), "email")
            .select("customer_id", "customer_key", F.col("email").alias("customer_email")))


def names_of_products(dim_product: DataFrame) -> DataFrame:
    """product_name -> the dimension product (``_dim_product``) it stands for.

    A name stands for the product that was loaded under it, whatever later
    versions are called; a name no product was loaded under stands for the
    product of the latest version that bore it. So a product with several
    versions yields one fact per line, also after renames.
    """
    loaded = (dim_product.groupBy("product_id")
              .agg(F.min_by("product_name", "product_history_id").alias("product_name"))
              .select("product_name", "product_id", F.lit(1).alias("_loaded"),
                      F.lit(0).cast("long").alias("product_history_id")))
    borne = dim_product.select("product_name", "product_id", F.lit(0).alias("_loaded"),
                               "product_history_id")
    return (loaded.unionByName(borne).groupBy("product_name")
            .agg(F.max_by("product_id", F.struct("_loaded", "product_history_id"))
                 .alias("_dim_product"),
                 F.max("_loaded").alias("_loaded")))


def product_map(products: DataFrame, dim_product: DataFrame,
                loadable: DataFrame | None = None) -> DataFrame:
    """Source product_id -> dimension product_id and source price, through the name.

    ``loadable`` holds the source products fit for the dimension. Where it is
    given, a name that only a rename brought into the dimension counts for
    those alone: an unfit product stays out when another takes its name.
    """
    named = (products.select("product_id", "product_name", "price")
             .join(names_of_products(dim_product), "product_name"))
    if loadable is not None:
        fit = loadable.select("product_id", F.lit(True).alias("_fit"))
        named = named.join(fit, "product_id", "left").filter(
            (F.col("_loaded") == 1) | F.col("_fit"))
    return (named
            .select("product_id", "_dim_product", "price"))


def date_map(dim_date: DataFrame) -> DataFrame:
    # One row per calendar date: a few thousand rows per decade, safe to broadcast.
    return F.broadcast(dim_date.select("date", "date_key"))


def fact_lines_sales(lines: DataFrame, orders: DataFrame, customers: DataFrame,
                     products: DataFrame, dim_customer: DataFrame, dim_product: DataFrame,
                     dim_date: DataFrame, loadable: DataFrame | None = None,
                     order_columns: tuple[str, ...] = (), named: bool = False) -> DataFrame:
    """Order lines resolved to dimension keys and priced at the source product price.

    ``source_product_id`` is the product the line itself names; it is not
    stored. ``order_columns`` names columns of ``orders`` to keep with each line.
    With ``named`` lines also get the columns that :func:`describe_sales` adds, from
    the lookups they pass anyway.
    """
    priced = product_map(products, dim_product, loadable)
    if named:
        priced = priced.join(current_names(dim_product).withColumnRenamed(
            "product_id", "_dim_product"), "_dim_product")
    heads = (orders.select("order_id", "customer_id", F.col("order_date").alias("date"),
                           *order_columns)
             .transform(spread_join, customer_map(customers, dim_customer), "customer_id",
                        "order_id", seen_in=orders)
             .join(date_map(dim_date), "date"))
    return (lines.select("order_detail_id", "order_id", "product_id", "quantity")
            .join(heads, "order_id")
            .transform(spread_join, priced, "product_id", "order_id", seen_in=lines)
            .select("customer_key", F.col("_dim_product").alias("product_id"), "date_key",
                    "order_detail_id", "quantity",
                    money("price", "quantity").alias("total_price"),
                    F.col("product_id").alias("source_product_id"), *order_columns,
                    *(("customer_email", "product_name", "date") if named else ())))


def fact_lines_rental(lines: DataFrame, rentals: DataFrame, customers: DataFrame,
                      products: DataFrame, dim_customer: DataFrame, dim_product: DataFrame,
                      dim_date: DataFrame, loadable: DataFrame | None = None) -> DataFrame:
    heads = (rentals.select("rental_id", "customer_id", F.col("rental_date").alias("date"),
                            period_days("rental_date", "return_date").alias("days_rented"))
             .join(customer_map(customers, dim_customer), "customer_id")
             .join(date_map(dim_date), "date"))
    return (lines.select("rental_detail_id", "rental_id", "product_id", "quantity")
            .join(heads, "rental_id")
            .join(product_map(products, dim_product, loadable), "product_id")
            .select("customer_key", F.col("_dim_product").alias("product_id"), "date_key",
                    "rental_detail_id", "quantity", "days_rented",
                    money("price", "quantity", "days_rented").alias("total_price")))


FACT_SKIP_KEY = ["customer_key", "product_id", "date_key"]


def header_dates(headers: DataFrame, column: str, dim_date: DataFrame) -> DataFrame:
    """date_key of each day the headers carry: at most one row per calendar day."""
    days = headers.select(F.col(column).alias("date")).distinct()
    return days.join(date_map(dim_date), "date").select("date_key")


def _unseen_facts(candidates: DataFrame, existing: DataFrame | None,
                  dates: DataFrame | None) -> DataFrame:
    """Candidates whose (customer, product, date) has no fact yet.

    With ``dates``, the days the candidates can carry, an incremental load
    compares with the facts of those days, not with the whole history.
    """
    if existing is None:
        return candidates
    recent = existing.select(*FACT_SKIP_KEY)
    if dates is not None:
        recent = recent.join(F.broadcast(dates), "date_key", "left_semi")
    return new_rows(candidates, recent, FACT_SKIP_KEY)


def load_fact_sales(candidates: DataFrame, existing: DataFrame | None = None,
                    dates: DataFrame | None = None) -> DataFrame:
    """New sales facts: lines whose (customer, product, date) is not loaded yet.

    Lines sharing that triple in one batch all load; a later line with a
    triple loaded by an earlier batch is skipped.
    """
    return keyed_sales(_unseen_facts(candidates, existing, dates), existing)


def keyed_sales(lines: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Resolved order lines as facts keyed after the existing ones."""
    return assign_any_keys(lines.drop("source_product_id"), "sales_id",
                           after=max_key(existing, "sales_id"))


def load_fact_rental(candidates: DataFrame, existing: DataFrame | None = None,
                     dates: DataFrame | None = None) -> DataFrame:
    return assign_any_keys(_unseen_facts(candidates, existing, dates), "rental_fact_id",
                           after=max_key(existing, "rental_fact_id"))


def current_names(dim_product: DataFrame) -> DataFrame:
    """product_id and product_name of each dimension product's current version."""
    return dim_product.filter("current_flag").select("product_id", "product_name")


def describe_sales(facts: DataFrame, dim_customer: DataFrame, dim_product: DataFrame,
                   dim_date: DataFrame) -> DataFrame:
    """Sales facts with their keys resolved to email, current product name and date."""
    return (facts.join(dim_customer.select("customer_key", F.col("email").alias("customer_email")),
                       "customer_key")
            .join(current_names(dim_product), "product_id")
            .join(date_map(dim_date), "date_key"))


def feed_in_dimension_keys(changes: DataFrame, loaded: DataFrame, categories: DataFrame,
                           suppliers: DataFrame, dim_product: DataFrame, dim_category: DataFrame,
                           dim_supplier: DataFrame) -> DataFrame:
    """The product change feed with dimension keys in place of source ids.

    ``loaded`` holds the source products the dimension took in; changes to
    others are left out. A category or supplier without a dimension row
    becomes NULL.
    """
    ids = (loaded.select("product_id", "product_name")
           .join(names_of_products(dim_product).filter("_loaded = 1"), "product_name")
           .select("product_id", "_dim_product"))
    return (changes.join(ids, "product_id")
            .join(F.broadcast(category_keys(categories, dim_category)), "category_id", "left")
            .join(supplier_keys(suppliers, dim_supplier), "supplier_id", "left")
            .select("change_id", F.col("_dim_product").alias("product_id"), "changed_at",
                    "product_name", F.col("category_key").alias("category_id"),
                    F.col("supplier_key").alias("supplier_id"), "price", "available_quantity",
                    "description"))


def build_dimensions(t: dict[str, DataFrame], as_of: str = HISTORY_START) -> dict[str, DataFrame]:
    """All five dimensions loaded into an empty warehouse from the feeds ``t``."""
    dims = {
        "dim_customer": load_dim_customer(t["shop_customers"]),
        "dim_supplier": load_dim_supplier(t["shop_suppliers"]),
        "dim_category": load_dim_category(t["shop_categories"]),
        "dim_date": load_dim_date(t["shop_orders"], t["shop_rentals"]),
    }
    dims["dim_product"] = load_dim_product(t["shop_products"], t["shop_categories"],
                                           t["shop_suppliers"], dims["dim_category"],
                                           dims["dim_supplier"], as_of=as_of)
    return dims


def build_warehouse_facts_view(t: dict[str, DataFrame]) -> DataFrame:
    """Sales facts of a first load into an empty warehouse, with date and total_price."""
    dims = build_dimensions(t)
    facts = fact_lines_sales(t["shop_order_lines"], t["shop_orders"], t["shop_customers"],
                             t["shop_products"], dims["dim_customer"], dims["dim_product"],
                             dims["dim_date"])
    return facts.join(date_map(dims["dim_date"]), "date_key").select("date", "total_price")
