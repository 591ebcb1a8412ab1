"""Compare a job's rows with those of reference SQL."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb

from loam.tables import FEEDS


def _norm(v):
    if isinstance(v, Decimal):
        return str(v.quantize(Decimal("0.01"))) if v.as_tuple().exponent < 0 else str(v)
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df_rows, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df_rows), key=repr)


def duck_rows(sql: str, root: str):
    con = duckdb.connect()
    for name in FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [dict(zip(cols, r)) for r in cur.fetchall()]


# Fact keys follow no order: they must be unique, their values are not compared.
UNORDERED_KEYS = {"sales_id", "rental_fact_id"}


def assert_same_rows(df, sql: str, root: str):
    """The job's rows equal the reference SQL's rows as a multiset."""
    cols, expected = duck_rows(sql, root)
    assert df.columns == cols, (df.columns, cols)
    rows = [r.asDict() for r in df.collect()]
    for key in UNORDERED_KEYS & set(cols):
        assert len({r[key] for r in rows} - {None}) == len(rows)
    cols = [c for c in cols if c not in UNORDERED_KEYS]
    got = rows_of(rows, cols)
    want = rows_of(expected, cols)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
