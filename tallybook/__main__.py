"""Run one job from the command line (for ``spark-submit`` or a local try-out).

    python -m tallybook invoice_totals /data/exports --out /data/reports/invoice_totals
    python -m tallybook product_vendor_lookup /data/exports --description "Claw hammer"
    python -m tallybook nightly_report_run /data/exports

Without ``--out`` the first rows are printed; with it the result is written as Parquet.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tallybook import queries
from tallybook.session import SESSION_DEFAULTS, ensure_checkpoint_dir


def _jobs() -> dict:
    return {
        name: fn
        for name, fn in vars(queries).items()
        if inspect.isfunction(fn) and fn.__module__ == queries.__name__ and not name.startswith("_") and name != "published"
    }


def main(argv: list[str] | None = None) -> None:
    jobs = _jobs()
    parser = argparse.ArgumentParser(prog="tallybook", description="Run one sales and inventory job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("source", help="folder holding the raw exports as <table>.parquet or <table>.csv")
    parser.add_argument("--out", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    asked = parser.add_argument_group("what a report asks for")
    asked.add_argument("--description", help="product description")
    asked.add_argument("--min-units", type=int, help="least units over all lines of a customer")
    asked.add_argument("--year", type=int, help="products stocked before this year")
    args = parser.parse_args(argv)
    given = {k: v for k in ("description", "min_units", "year") if (v := getattr(args, k)) is not None}
    if unknown := given.keys() - inspect.signature(jobs[args.job]).parameters.keys():
        parser.error(f"{args.job} does not ask for {', '.join(sorted(unknown))}")

    builder = SparkSession.builder.appName(f"tallybook-{args.job}")
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    result = jobs[args.job](spark, args.source, **given)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
