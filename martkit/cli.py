"""Command-line runner: ``python -m martkit JOB --source DIR [options]``, or
``spark-submit --py-files martkit.zip martkit/cli.py JOB ...`` on a cluster.

Runs one job of :mod:`martkit.plans` over a folder of source tables and
writes its result to a Parquet folder, to a catalog table, or shows it.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from martkit.plans import approx, build, lineage, metrics, monitoring, quality, reports, retail, sales, shop_quality

MODULES = (retail, quality, reports, metrics, monitoring, approx, build, shop_quality, lineage, sales)


def jobs() -> dict:
    """Every public job ``(spark, source_dir, ...) -> DataFrame`` whose other
    parameters all have defaults, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params]
            optional_rest = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if names[:2] == ["spark", "source_dir"] and optional_rest:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    known = jobs()
    parser = argparse.ArgumentParser(prog="martkit", description=__doc__)
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("--source", required=True, help="folder of <table>.parquet sources, or catalog:<db>")
    parser.add_argument("--env", help="environment for jobs that publish (dev or prd)")
    parser.add_argument("--run-id", help="name of this run; giving it again after a stop keeps finished tables")
    parser.add_argument("--output", help="Parquet folder to write the result to")
    parser.add_argument("--table", help="catalog table to save the result as")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"martkit-{args.job}").getOrCreate()
    fn = known[args.job]
    given = {"env": args.env, "run_id": args.run_id}
    kwargs = {k: v for k, v in given.items() if v and k in inspect.signature(fn).parameters}
    result = fn(spark, args.source, **kwargs)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.table:
        result.write.mode("overwrite").saveAsTable(args.table)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
