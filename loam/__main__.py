"""Run one job from the command line.

    python -m loam reports.revenue_by_category_quarter /data/feeds --show 20
    python -m loam ingest.ingest_operational_tables /data/feeds --out /lake/ingest_counts

The job is named as ``<module in loam.plans>.<function>``; it is called with
a session and the feeds folder, and its result is shown or written as Parquet.
"""

from __future__ import annotations

import argparse
import importlib

from loam.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m loam", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function> in loam.plans")
    parser.add_argument("feeds", help="folder holding <feed>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet (must not exist)")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--master", default=None, help="Spark master (default: spark-submit's)")
    parser.add_argument("--shuffle-partitions", type=int, default=200)
    args = parser.parse_args(argv)
    module, _, name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"loam.plans.{module}"), name)
    spark = build_session(args.master, args.shuffle_partitions)
    result = job(spark, args.feeds)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
