"""Run one job from the command line.

    python -m kassa list
    python -m kassa <job> <data_dir> [--show N] [--output PATH]

The job reads its input tables from ``data_dir``. Its result is shown
(``--show``, default 20 rows) or written as Parquet to ``--output``.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    from kassa.plans import archive, decoding, documents, loads, mart, reports, targets, totals, upkeep
    from kassa.streaming import alerts
    from kassa.streaming import jobs as streams

    found: dict[str, Callable[[SparkSession, str], DataFrame]] = {}
    for module in (decoding, totals, reports, documents, targets, loads, archive, mart, upkeep, streams, alerts):
        for name in dir(module):
            fn = getattr(module, name)
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != module.__name__:
                continue
            try:
                params = list(inspect.signature(fn).parameters.values())
            except (TypeError, ValueError):
                continue
            required = [p.name for p in params if p.default is inspect.Parameter.empty]
            if required == ["spark", "data_dir"]:
                found[name] = fn
    for name in ("upsert_transactions", "upsert_sales_per_category", "upsert_sales_per_day",
                 "upsert_sales_per_day_as_coded", "upsert_sales_per_month"):
        found[name] = getattr(targets, name)
    for helper in ("accepted", "index_dump", "open_index"):
        found.pop(helper, None)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="kassa", description="Run a kassa job.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("--show", type=int, default=20, help="rows to show")
    parser.add_argument("--output", help="write the result as Parquet to this new folder instead of showing it")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job or missing data_dir; run '{parser.prog} list'")
    spark = SparkSession.builder.appName(f"kassa-{args.job}").getOrCreate()
    result = available[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
