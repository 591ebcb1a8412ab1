"""Reference SQL (DuckDB dialect) that states what several jobs return.

Each ``<job>.sql`` file sits beside the job's module and reads the feeds as
views named after them (``shop_orders``, ...). Tests run the SQL and the job
on the same tables and compare the results. Common table expressions that
several files need stand once in a ``<name>.part`` file; ``{{name}}`` in a
``.sql`` file stands for that text.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


def with_parts(sql: str) -> str:
    """The SQL text with its ``{{name}}`` parts filled in, which may hold parts themselves."""
    parts = {part.stem: part.read_text() for part in _HERE.rglob("*.part")}
    while "{{" in sql:
        sql = re.sub(r"\{\{(\w+)\}\}", lambda m: parts[m[1]], sql)
    return sql


def all_reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every ``.sql`` file in the package."""
    return {p.stem: with_parts(p.read_text()) for p in sorted(_HERE.rglob("*.sql"))}
