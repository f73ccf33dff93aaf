"""Command line: run a job, or keep a lake current with streams.

    python -m ridelake run avg_total_by_month /data/inputs
    python -m ridelake run ingest_raw /data/inputs --output s3a://b/out/raw
    python -m ridelake curate s3a://b/lake 202305 202306
    spark-submit --py-files ridelake.zip ridelake/__main__.py stream /data/landing s3a://b/lake

``run`` executes one job of :mod:`ridelake.jobs` over an input folder and
shows the result or writes it as Parquet.  ``curate`` opens a stored lake and
curates the given months again.  ``stream`` ingests files as they
land under a landing folder and re-curates every month they change, until
stopped; checkpoints live under the lake root.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from ridelake import jobs
from ridelake.functions import parse_month


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ridelake")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run one job over an input folder")
    run.add_argument("job", choices=job_names())
    run.add_argument("input_folder")
    run.add_argument("--output", help="write the result as Parquet here instead of showing it")
    again = sub.add_parser("curate", help="curate months of a stored lake again")
    again.add_argument("lake_root")
    again.add_argument("months", nargs="+", type=parse_month, metavar="YYYYMM")
    stream = sub.add_parser("stream", help="ingest a landing folder and re-curate changed months")
    stream.add_argument("landing_root")
    stream.add_argument("lake_root")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"ridelake-{args.command}").getOrCreate()
    if args.command == "run":
        result = getattr(jobs, args.job)(spark, args.input_folder)
        if args.output:
            result.write.mode("errorifexists").parquet(args.output)
        else:
            result.show(50, truncate=False)
        return

    from ridelake.plans.curate import curate_months
    from ridelake.plans.lake import Lake
    from ridelake.streaming import start_curate_stream, start_landing_stream
    from ridelake.streaming.streams import ingest_log_changes

    lake = Lake(spark, args.lake_root).create()
    if args.command == "curate":
        curate_months(lake, args.months)
        return
    start_landing_stream(spark, args.landing_root, lake, f"{lake.root}/_checkpoints/landing")
    start_curate_stream(ingest_log_changes(lake, spark), lake, f"{lake.root}/_checkpoints/curate")
    spark.streams.awaitAnyTermination()


if __name__ == "__main__":
    main()
