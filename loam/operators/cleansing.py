"""The ten cleansing rules, cascades to children, and the quarantine of rejects.

Rules are predicates that are true for a bad row. As with SQL ``DELETE``, a
row goes only when its predicate is true: a NULL test keeps it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loam.functions.scalar import BIRTH_FLOOR, ORDER_FLOOR, RENTAL_FLOOR, email_is_valid, \
    is_true, valid_period
from loam.operators.relational import delete_where


@dataclass(frozen=True)
class Rule:
    code: str
    table: str
    description: str

    def bad(self, floor: str | None = None) -> Column:
        return _PREDICATES[self.code](floor)


def _d(value: str) -> Column:
    return F.lit(value).cast("date")


_PREDICATES = {
    "R1": lambda floor: ~email_is_valid("email"),
    "R2": lambda floor: ~email_is_valid("contact_email"),
    "R3": lambda floor: F.col("price") <= 0,
    "R4": lambda floor: F.col("available_quantity") < 0,
    "R5": lambda floor: F.col("quantity") <= 0,
    "R6": lambda floor: F.col("quantity") <= 0,
    "R7": lambda floor: (F.col("rental_date") < _d(floor or RENTAL_FLOOR))
    | (F.col("return_date") < _d(floor or RENTAL_FLOOR)),
    "R8": lambda floor: F.col("order_date") < _d(floor or ORDER_FLOOR),
    "R9": lambda floor: F.col("birth_date") < _d(floor or BIRTH_FLOOR),
    "R10": lambda floor: ~valid_period("rental_date", "return_date"),
}

# The ten rules in the order they run; a reject is attributed to the first.
RULES = (
    Rule("R1", "shop_customers", "customer email is not well formed"),
    Rule("R2", "shop_suppliers", "supplier contact email is not well formed"),
    Rule("R3", "shop_products", "product price is zero or below"),
    Rule("R4", "shop_products", "product stock is negative"),
    Rule("R5", "shop_rental_lines", "rental line quantity is zero or below"),
    Rule("R6", "shop_order_lines", "order line quantity is zero or below"),
    Rule("R7", "shop_rentals", "rental starts or ends before the floor date"),
    Rule("R8", "shop_orders", "order is dated before the floor date"),
    Rule("R9", "shop_customers", "customer is born before the floor date"),
    Rule("R10", "shop_rentals", "rental is not returned strictly after it starts"),
)


def rule(code: str) -> Rule:
    return next(r for r in RULES if r.code == code)


def rules_for(table: str) -> list[Rule]:
    return [r for r in RULES if r.table == table]


def first_rule(table: str) -> Column:
    """The code of the first rule that rejects the row, or NULL."""
    return F.coalesce(*[F.when(is_true(r.bad()), F.lit(r.code)) for r in rules_for(table)],
                      F.lit(None).cast("string"))


def clean(df: DataFrame, code: str, floor: str | None = None) -> DataFrame:
    """Apply one rule."""
    return delete_where(df, _PREDICATES[code](floor))


def removed(headers: DataFrame, key: str, bad: Column) -> DataFrame:
    """Keys of headers a rule removes."""
    return headers.filter(is_true(bad)).select(key)


def cascade(children: DataFrame, removed_keys: DataFrame, key: str,
            parent_key: str | None = None) -> DataFrame:
    """Children of removed parents go too; NULL and unknown references stay."""
    gone = removed_keys.select(F.col(parent_key or key).alias(key)).distinct()
    return children.join(gone, key, "left_anti").select(*children.columns)


def quarantine(tables: dict[str, DataFrame], key_of: dict[str, str]) -> DataFrame:
    """table_name, row_id, rule for every row some rule rejects (first rule wins)."""
    parts = []
    for table in dict.fromkeys(r.table for r in RULES):
        df = tables[table]
        parts.append(df.select(F.lit(table).alias("table_name"),
                               F.col(key_of[table]).alias("row_id"),
                               first_rule(table).alias("rule"))
                     .filter(F.col("rule").isNotNull()))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def with_first_contact_ids(suppliers: DataFrame) -> DataFrame:
    """Adds the smallest supplier_id sharing each supplier's phone and email.

    Aggregating per value (not pairing suppliers) keeps a phone shared by
    many suppliers to one combined row per value.
    """
    by_phone = suppliers.groupBy("contact_phone").agg(F.min("supplier_id").alias("_phone_first"))
    by_email = suppliers.groupBy("contact_email").agg(F.min("supplier_id").alias("_email_first"))
    return (suppliers.join(by_phone, "contact_phone", "left")
            .join(by_email, "contact_email", "left"))


def repeats_lower_contact() -> Column:
    """Over ``with_first_contact_ids``: phone or email already used by a smaller id."""
    return (F.col("supplier_id") > F.col("_phone_first")) | (
        F.col("supplier_id") > F.col("_email_first"))
