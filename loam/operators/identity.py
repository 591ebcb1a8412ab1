"""Customer records that belong to one person: connected components by shared contact.

Two records are linked when their normalised emails are equal or their phone
digits are equal (with enough digits to identify a line). Links are
transitive. Components are found by label propagation over the shared
values, never by pairing records: each round every value takes the smallest
label among its members (a partial aggregate, so a value shared by a third of
all rows combines map-side), each record takes the smallest label of its
values, and then jumps to its label's own label (pointer jumping), which
shortens long chains of links geometrically. Labels only decrease, so the
rounds end; they stop when no label changes. Most emails and phone numbers
belong to one record and link nothing, so they take no part in the rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loam.functions.scalar import phone_digits
from loam.session import cut_lineage

MIN_PHONE_DIGITS = 7


def contact_keys(records: DataFrame, key: str = "customer_id", email: str = "email",
                 phone: str = "phone_number", min_digits: int = MIN_PHONE_DIGITS) -> DataFrame:
    """``key`` as _id plus the normalised email and phone digits that link records."""
    norm_email = F.lower(F.regexp_replace(email, r"^\s+|\s+$", ""))
    digits = phone_digits(phone)
    return records.select(
        F.col(key).alias("_id"), F.when(norm_email != "", norm_email).alias("_email"),
        F.when(F.length(digits) >= min_digits, digits).alias("_phone"))


def linked_groups(members: DataFrame) -> DataFrame:
    """``id`` and ``label``, the smallest id reached through shared values.

    ``members`` has (id, value) rows; a NULL value links nothing.
    """
    met = (members.groupBy("value").agg(F.min("id").alias("_least"), F.max("id").alias("_most"))
           .filter("_least < _most").select("value"))
    shared = cut_lineage(members.join(met, "value").select("id", "value").distinct())
    labels = cut_lineage(shared.groupBy("id").agg(F.min("id").alias("label")))
    while True:
        lowest = shared.join(labels, "id").groupBy("value").agg(F.min("label").alias("low"))
        spread = shared.join(lowest, "value").groupBy("id").agg(F.min("low").alias("low"))
        hops = spread.select(F.col("id").alias("low"), F.col("low").alias("hop"))
        moved = cut_lineage(spread.join(hops, "low").join(labels, "id")
                            .select("id", F.least("low", "hop").alias("label"),
                                    F.col("label").alias("old")))
        labels = moved.drop("old")
        if moved.filter("label < old").isEmpty():
            break
    return (members.select("id").distinct().join(labels, "id", "left")
            .select("id", F.coalesce("label", "id").alias("label")))


def identity_clusters(records: DataFrame, key: str = "customer_id", email: str = "email",
                      phone: str = "phone_number") -> DataFrame:
    """``key``, cluster_id (smallest key in its group), cluster_size."""
    contacts = contact_keys(records, key, email, phone)
    # The prefix keeps an email apart from a phone number that reads the same.
    values = F.array(F.concat(F.lit("e"), "_email"), F.concat(F.lit("p"), "_phone"))
    members = contacts.select(F.col("_id").alias("id"), F.explode(values).alias("value"))
    state = cut_lineage(linked_groups(members))
    sizes = state.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return state.join(sizes, "label").select(F.col("id").alias(key),
                                             F.col("label").alias("cluster_id"), "cluster_size")
