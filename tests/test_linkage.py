"""Linking misspelt records, on people made up for the test."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from loam.operators import identity

SCHEMA = ("record_id long, first_name string, last_name string, email string, "
          "phone_number string, birth_date date, address string, postal_code string")
FIRST = ["Ada", "Benno", "Carla", "Dmitri", "Esther", "Farid", "Greta", "Hiro"]
LAST = ["Achterberg", "Bellweather", "Castellan", "Dunmore", "Eastlake", "Fairbanks"]


def people(n, seed=1):
    rng = random.Random(seed)
    return [(i, rng.choice(FIRST), rng.choice(LAST), f"p{i}@x.org", f"555 {i:07}",
             dt.date(1950, 1, 1) + dt.timedelta(days=rng.randrange(18000)),
             f"{rng.randrange(1, 9999)} {rng.choice(LAST)} Road", None) for i in range(n)]


def slipped(rng, text):
    i = rng.randrange(len(text) - 1)
    return rng.choice([text[:i] + text[i + 1:], text[:i] + "q" + text[i:],
                       text[:i] + "q" + text[i + 1:], text[:i] + text[i + 1] + text[i] + text[i + 2:]])


def test_values_of_one_record_take_no_part_in_grouping(spark, monkeypatch):
    kept, cut = [], identity.cut_lineage
    monkeypatch.setattr(identity, "cut_lineage", lambda df: kept.append(cut(df)) or kept[-1])
    members = [(i, f"own {i}") for i in range(50)] + [(7, "both"), (9, "both"), (9, "both"), (3, None)]
    found = identity.linked_groups(spark.createDataFrame(members, "id long, value string"))
    assert {r.id: r.label for r in found.collect()} == {i: 7 if i == 9 else i for i in range(50)}
    assert max(df.count() for df in kept) == 2
