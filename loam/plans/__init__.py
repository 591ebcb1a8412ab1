"""Jobs: functions of (session, feeds folder) that return a DataFrame.

* ``reports`` - sales and rental analytics, estimates and learned fills.
* ``cleansing_jobs`` - the ten cleansing rules, cascades and the quarantine.
* ``operational_jobs`` - derived amounts, totals, keys and row functions.
* ``integrity_jobs`` - constraint checks and referential actions.
* ``history_jobs`` - type 2 product history.
* ``warehouse_jobs`` - dimension and fact loads, refreshes, fact layout.
* ``source_jobs`` - attaching, conforming and batch appends.
* ``ingest`` and ``refresh`` - the two pipelines behind them.

Beside each job that has one sits ``<job>.sql``: DuckDB SQL over the feeds
(as views named after them) that states the job's result, used by the tests.
"""
