"""Run one job over a folder of source tables and write its result.

    python -m starloom.plans <job> --data <folder> --out <path> [--format parquet|csv|json]
    python -m starloom.plans --list

Jobs are the public functions of the plan modules that take
``(spark, data_dir)``; streaming and load jobs write their own tables under
``spark.checkpoint.dir`` and their returned result is written to ``--out``,
which must not exist yet.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

MODULES = ["star", "reports", "audits", "changes", "loads", "exports", "estimates", "models", "csv_loads",
           "conformed", "invoices", "outlook", "publishing"]


def jobs() -> dict:
    found = {}
    for mod_name in MODULES:
        mod = importlib.import_module(f"starloom.plans.{mod_name}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn).parameters
            params = list(sig)
            helper = any(p.kind is inspect.Parameter.VAR_POSITIONAL for p in sig.values())
            if params[:2] == ["spark", "data_dir"] and not helper:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run one starloom job over a folder of source tables.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("--data")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        lines = [f"{name}\t{(inspect.getdoc(fn) or '').splitlines()[0]}" for name, fn in sorted(registry.items())]
        print("\n".join(lines))
        return
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see --list")
    if not args.data or not args.out:
        parser.error("--data and --out are required")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"starloom-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.data)
    writer = result.write.mode("errorifexists").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.save(args.out)


if __name__ == "__main__":
    main()
