"""Declarative specs of the shop feeds and the warehouse tables.

One spec per table drives reading, conforming and checking: column types,
the source key, the columns the warehouse requires, declared string limits,
unique columns and references to parent tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)


@dataclass(frozen=True)
class Reference:
    column: str
    parent: str
    parent_key: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    key: str
    required: tuple[str, ...] = ()
    limits: tuple[tuple[str, int], ...] = ()
    unique: tuple[str, ...] = ()
    references: tuple[Reference, ...] = ()
    defaults: dict = field(default_factory=dict)

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, t, True) for n, t in self.columns])

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.columns]


L, I, S, D, TS, B = T.LongType(), T.IntegerType(), T.StringType(), T.DateType(), T.TimestampNTZType(), T.BooleanType()

# The nine raw feeds as the shop's export hands them over.
FEEDS: dict[str, TableSpec] = {
    "shop_categories": TableSpec(
        "shop_categories", (("category_id", L), ("category_name", S)), "category_id",
        required=("category_name",), limits=(("category_name", 60),), unique=("category_name",)),
    "shop_suppliers": TableSpec(
        "shop_suppliers",
        (("supplier_id", L), ("supplier_name", S), ("contact_phone", S), ("contact_email", S),
         ("address", S), ("city", S), ("country", S)),
        "supplier_id",
        required=("supplier_name", "contact_phone", "contact_email", "address", "city", "country"),
        limits=(("contact_phone", 20), ("contact_email", 60), ("address", 255), ("city", 80),
                ("country", 60)),
        unique=("contact_phone", "contact_email")),
    "shop_customers": TableSpec(
        "shop_customers",
        (("customer_id", L), ("first_name", S), ("last_name", S), ("email", S), ("phone_number", S),
         ("birth_date", D), ("address", S), ("postal_code", S)),
        "customer_id",
        required=("first_name", "last_name", "email", "phone_number", "birth_date", "address"),
        limits=(("first_name", 255), ("last_name", 255), ("email", 60), ("phone_number", 20),
                ("address", 255), ("postal_code", 15))),
    "shop_products": TableSpec(
        "shop_products",
        (("product_id", L), ("product_name", S), ("category_id", L), ("supplier_id", L),
         ("price", MONEY), ("available_quantity", I), ("description", S)),
        "product_id",
        required=("product_name", "price", "available_quantity"),
        unique=("product_name",),
        references=(Reference("category_id", "shop_categories", "category_id"),
                    Reference("supplier_id", "shop_suppliers", "supplier_id"))),
    "shop_orders": TableSpec(
        "shop_orders",
        (("order_id", L), ("customer_id", L), ("order_date", D), ("extracted_at", TS)),
        "order_id", required=("order_date",),
        references=(Reference("customer_id", "shop_customers", "customer_id"),)),
    "shop_order_lines": TableSpec(
        "shop_order_lines",
        (("order_detail_id", L), ("order_id", L), ("product_id", L), ("quantity", I)),
        "order_detail_id", required=("quantity",),
        references=(Reference("order_id", "shop_orders", "order_id"),
                    Reference("product_id", "shop_products", "product_id"))),
    "shop_rentals": TableSpec(
        "shop_rentals",
        (("rental_id", L), ("customer_id", L), ("rental_date", D), ("return_date", D),
         ("extracted_at", TS)),
        "rental_id", required=("rental_date", "return_date"),
        references=(Reference("customer_id", "shop_customers", "customer_id"),)),
    "shop_rental_lines": TableSpec(
        "shop_rental_lines",
        (("rental_detail_id", L), ("rental_id", L), ("product_id", L), ("quantity", I)),
        "rental_detail_id", required=("quantity",),
        references=(Reference("rental_id", "shop_rentals", "rental_id"),
                    Reference("product_id", "shop_products", "product_id"))),
    "shop_product_changes": TableSpec(
        "shop_product_changes",
        (("change_id", L), ("product_id", L), ("changed_at", TS), ("product_name", S),
         ("category_id", L), ("supplier_id", L), ("price", MONEY), ("available_quantity", I),
         ("description", S)),
        "change_id"),
}

# The eight operational feeds, parents before children.
OPERATIONAL = ("shop_customers", "shop_suppliers", "shop_categories", "shop_products",
               "shop_orders", "shop_order_lines", "shop_rentals", "shop_rental_lines")

# Columns of a product version that type 2 history tracks, in comparison order.
TRACKED = ("product_name", "category_id", "supplier_id", "price", "available_quantity",
           "description")

# Warehouse tables: surrogate key first.
WAREHOUSE: dict[str, TableSpec] = {
    "dim_customer": TableSpec(
        "dim_customer",
        (("customer_key", L), ("first_name", S), ("last_name", S), ("email", S),
         ("phone_number", S), ("birth_date", D), ("address", S), ("postal_code", S)),
        "customer_key",
        required=("first_name", "last_name", "email", "phone_number", "birth_date", "address"),
        unique=("email",)),
    "dim_supplier": TableSpec(
        "dim_supplier",
        (("supplier_key", L), ("supplier_name", S), ("contact_phone", S), ("contact_email", S),
         ("address", S), ("city", S), ("country", S)),
        "supplier_key",
        required=("supplier_name", "contact_phone", "contact_email", "address", "city", "country"),
        unique=("contact_phone", "contact_email")),
    "dim_category": TableSpec(
        "dim_category", (("category_key", L), ("category_name", S)), "category_key",
        required=("category_name",), unique=("category_name",)),
    "dim_product": TableSpec(
        "dim_product",
        (("product_history_id", L), ("product_id", L), ("product_name", S), ("category_id", L),
         ("supplier_id", L), ("price", MONEY), ("available_quantity", I), ("description", S),
         ("start_date", TS), ("end_date", TS), ("current_flag", B)),
        "product_history_id",
        required=("product_id", "product_name", "price", "available_quantity"),
        references=(Reference("category_id", "dim_category", "category_key"),
                    Reference("supplier_id", "dim_supplier", "supplier_key")),
        defaults={"current_flag": True}),
    "dim_date": TableSpec(
        "dim_date",
        (("date_key", L), ("date", D), ("day", I), ("month", I), ("quarter", I), ("year", I)),
        "date_key", required=("date",), unique=("date",)),
    "fact_sales": TableSpec(
        "fact_sales",
        (("sales_id", L), ("customer_key", L), ("product_id", L), ("date_key", L),
         ("order_detail_id", L), ("quantity", I), ("total_price", MONEY)),
        "sales_id", required=("quantity",),
        references=(Reference("customer_key", "dim_customer", "customer_key"),
                    Reference("product_id", "dim_product", "product_id"),
                    Reference("date_key", "dim_date", "date_key"))),
    "fact_rental": TableSpec(
        "fact_rental",
        (("rental_fact_id", L), ("customer_key", L), ("product_id", L), ("date_key", L),
         ("rental_detail_id", L), ("quantity", I), ("days_rented", I), ("total_price", MONEY)),
        "rental_fact_id", required=("quantity",),
        references=(Reference("customer_key", "dim_customer", "customer_key"),
                    Reference("product_id", "dim_product", "product_id"),
                    Reference("date_key", "dim_date", "date_key"))),
}

WAREHOUSE_ORDER = ("dim_customer", "dim_supplier", "dim_category", "dim_product", "dim_date",
                   "fact_sales", "fact_rental")
