"""Command line: run a job over a tables folder, or one of the file jobs.

    python -m martkit list
    python -m martkit run JOB TABLES_DIR [--show N] [--output PATH]
    python -m martkit word-count INPUT_DIR OUTPUT_DIR
    python -m martkit load-titles CSV_DIR TARGET
    python -m martkit load-prices CSV_DIR TARGET
    python -m martkit compact SRC DST [--target-bytes N]
    python -m martkit recluster SRC DST COLUMN [COLUMN ...]
    python -m martkit ingest SOURCE_DIR TARGET CHECKPOINT [--batched] [--every SECONDS]

``run`` writes the result as Parquet when ``--output`` is given, otherwise shows its first rows.
``ingest`` drains what has arrived and stops; with ``--every 10`` it keeps running and drains again every
10 seconds, or at once while it lags behind.
"""

from __future__ import annotations

import argparse
import functools
import inspect
import sys
from collections.abc import Callable

from martkit.plans import catalog, layout, prices, reports


def table_jobs() -> dict[str, Callable]:
    """Every ``*_job(spark, tables_dir)`` of the plans, by name without the suffix."""
    jobs = {}
    for module in (catalog, prices, reports, layout):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and not name.startswith("_") and fn.__module__ == module.__name__:
                jobs[name[: -len("_job")]] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m martkit", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs that run over a tables folder")
    run = sub.add_parser("run", help="run a job over a tables folder")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--output")
    wc = sub.add_parser("word-count")
    wc.add_argument("input_dir")
    wc.add_argument("output_dir")
    for name in ("load-titles", "load-prices"):
        p = sub.add_parser(name)
        p.add_argument("csv_dir")
        p.add_argument("target")
    cp = sub.add_parser("compact")
    cp.add_argument("src")
    cp.add_argument("dst")
    cp.add_argument("--target-bytes", type=int, default=128 * 1024 * 1024)
    rc = sub.add_parser("recluster")
    rc.add_argument("src")
    rc.add_argument("dst")
    rc.add_argument("columns", nargs="+")
    ing = sub.add_parser("ingest")
    ing.add_argument("source_dir")
    ing.add_argument("target")
    ing.add_argument("checkpoint")
    ing.add_argument("--batched", action="store_true")
    ing.add_argument("--every", type=float, help="keep running and look for new files every so many seconds")
    args = parser.parse_args(argv)

    jobs = table_jobs()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:50s} {doc[0] if doc else ''}")
        return 0

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"martkit {args.command}").getOrCreate()
    if args.command == "run":
        if args.job not in jobs:
            parser.error(f"unknown job {args.job!r}; see 'list'")
        result = jobs[args.job](spark, args.tables_dir)
        if args.output:
            result.write.mode("overwrite").parquet(args.output)
        else:
            result.show(args.show, truncate=False)
    elif args.command == "word-count":
        from martkit.plans.words import word_count_job

        word_count_job(spark, args.input_dir, args.output_dir)
    elif args.command == "load-titles":
        catalog.load_title_catalog(spark, args.csv_dir, args.target)
    elif args.command == "load-prices":
        prices.load_price_history(spark, args.csv_dir, args.target)
    elif args.command == "compact":
        from martkit.plans.ingest import compact_ingest_table

        compact_ingest_table(spark, args.src, args.dst, target_bytes=args.target_bytes)
    elif args.command == "recluster":
        from martkit.operators.layout import recluster_table

        recluster_table(spark, args.src, args.dst, args.columns)
    elif args.command == "ingest":
        from martkit.streaming.ingest import drain_batched, drain_direct, keep_draining

        schema = spark.read.parquet(args.source_dir).schema
        ingest = drain_batched if args.batched else drain_direct
        drain = functools.partial(ingest, spark, args.source_dir, schema, args.target, args.checkpoint)
        if args.every:
            keep_draining(drain, args.every)
        else:
            drain()
    return 0


if __name__ == "__main__":
    sys.exit(main())
