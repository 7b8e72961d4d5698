"""Command-line runner.

    python -m tripforge jobs
    python -m tripforge run JOB DATA_DIR [--rows N]
    python -m tripforge refresh --storage-root ROOT (--source-table NAME | --source-path DIR
                                [--file-glob GLOB]) [--full] [--keep-rejected] [names...]
    python -m tripforge backfill ... (same options as refresh)

``run`` executes one dataset job (see ``tripforge.plans.dataset_jobs``) and
prints the first rows. ``refresh`` runs one triggered update of the stored
layers (or a full rebuild with ``--full``) and prints gold. Use it under
``spark-submit`` on a cluster; the storage root must be a shared folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tripforge.plans import dataset_jobs


def dataset_job_names() -> dict[str, object]:
    return {
        name: function
        for name, function in inspect.getmembers(dataset_jobs, inspect.isfunction)
        if function.__module__ == dataset_jobs.__name__
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m tripforge")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("jobs", help="list the dataset jobs")
    run = commands.add_parser("run", help="run one dataset job over a dataset folder")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--rows", type=int, default=20)
    for name in ("refresh", "backfill"):
        layer = commands.add_parser(name, help=f"{name} the stored bronze, silver and gold layers")
        layer.add_argument("--storage-root", required=True)
        layer.add_argument("--source-table")
        layer.add_argument("--source-path")
        layer.add_argument("--file-glob")
        layer.add_argument("--file-format", default="parquet")
        layer.add_argument("--source-schema",
                           help="columns of a folder source as DDL, for a first run before any file lands")
        layer.add_argument("--bronze-schema", default="bronze")
        layer.add_argument("--silver-schema", default="silver")
        layer.add_argument("--gold-schema", default="gold")
        layer.add_argument("--time-zone", default="UTC")
        layer.add_argument("--max-files-per-trigger", type=int, default=1000)
        layer.add_argument("--full", action="store_true", help="reset all layers and rebuild")
        layer.add_argument("--keep-rejected", action="store_true",
                           help="also stream rejected rows into a quarantine table")
        layer.add_argument("--incremental-gold", action="store_true",
                           help="update gold from new silver rows only (refresh without --full)")
    return parser


def layer_config(args):
    from tripforge.sources import TableSource
    from tripforge.streaming import LayerConfig

    source = TableSource(
        name=args.source_table, path=args.source_path,
        file_format=args.file_format, file_glob=args.file_glob, schema=args.source_schema,
    )
    return LayerConfig(
        source=source,
        storage_root=args.storage_root.rstrip("/"),
        bronze_schema=args.bronze_schema,
        silver_schema=args.silver_schema,
        gold_schema=args.gold_schema,
        file_format=args.file_format,
        time_zone=args.time_zone,
        max_files_per_trigger=args.max_files_per_trigger,
    )


def main(argv=None) -> int:
    args = build_parser().parse_args(argv)
    jobs = dataset_job_names()
    if args.command == "jobs":
        for name, function in sorted(jobs.items()):
            summary = (function.__doc__ or "").strip().splitlines()[0]
            print(f"{name:32s} {summary}")
        return 0

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName("tripforge").getOrCreate()
    if args.command == "run":
        if args.job not in jobs:
            print(f"unknown job {args.job!r}; see 'python -m tripforge jobs'", file=sys.stderr)
            return 2
        jobs[args.job](spark, args.data_dir).show(args.rows, truncate=False)
        return 0

    from tripforge.plans import backfill_layers
    from tripforge.streaming import full_refresh, incremental_refresh

    config = layer_config(args)
    if args.command == "backfill":
        gold = backfill_layers(spark, config)
    elif args.full:
        gold = full_refresh(spark, config, keep_rejected=args.keep_rejected)
    else:
        gold = incremental_refresh(spark, config, keep_rejected=args.keep_rejected,
                                   incremental_gold=args.incremental_gold)
    gold.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
