"""Run one job from the command line.

    python -m loadcurve JOB TABLES_FOLDER [--out PATH] [--show N] [--master URL]
    python -m loadcurve --list

JOB is a job name from ``loadcurve.plans`` (for example ``consumption_daily``
or ``nightly_refresh``); TABLES_FOLDER holds the input tables as
``<name>.parquet``.  With ``--out`` the result is written as Parquet,
otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys

import loadcurve.plans


def jobs() -> dict[str, object]:
    """Public job functions of ``loadcurve.plans`` taking ``(spark, root, ...)``."""
    found = {}
    for info in pkgutil.iter_modules(loadcurve.plans.__path__):
        module = importlib.import_module(f"loadcurve.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "root"] and sig.return_annotation in (
                "DataFrame", "pyspark.sql.DataFrame"
            ):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m loadcurve", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.root:
        parser.error(f"unknown job {args.job!r} or missing tables folder; see --list")
    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"loadcurve-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    df = available[args.job](spark, args.root)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
