"""CLI for running a load job or maintaining its target table: ``python -m lakeweir SPEC``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from lakeweir.functions.paths import get_scheme
from lakeweir.plans.builder import build_job
from lakeweir.plans.job import Job
from lakeweir.plans.spec import JobSpec
from lakeweir.sessions import RECOMMENDED_SPARK_CONF
from lakeweir.sinks.warehouse import Warehouse
from lakeweir.streaming.jobs import stream_job


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the requested action. Errors propagate and end the process."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("lakeweir").setLevel(logging.INFO)

    spec = _load_spec(args.spec)
    spark = SparkSession.builder.config(
        map={**RECOMMENDED_SPARK_CONF, **spec.spark}
    ).getOrCreate()
    warehouse = Warehouse(spark, args.warehouse)
    if args.stream is not None:
        stream_job(spec, warehouse, every=args.stream).awaitTermination()
        return

    job = build_job(spec, warehouse)
    if args.catch_up:
        print(f"Loaded {job.catch_up()} batches.")
    elif args.history:
        job.folder_table.history().orderBy("snapshot_id", ascending=False).show(
            truncate=False
        )
    elif args.compact:
        print(f"Compacted to version {job.folder_table.compact()}.")
    elif args.roll_back is not None:
        job.roll_back(args.roll_back)
    else:
        _run_once(job)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lakeweir", description="Run a load job once."
    )
    parser.add_argument("spec", help="path or URI of the job's JSON spec")
    parser.add_argument(
        "--warehouse", help="root of folder tables [spark.sql.warehouse.dir]"
    )
    modes = parser.add_argument_group(
        "instead of one run"
    ).add_mutually_exclusive_group()
    modes.add_argument(
        "--catch-up", action="store_true", help="run until nothing is pending"
    )
    modes.add_argument(
        "--stream",
        nargs="?",
        const="",
        metavar="INTERVAL",
        help="run as a stream, every INTERVAL (such as '1 minute') or until no file is left",
    )
    modes.add_argument(
        "--history", action="store_true", help="show the target's last versions"
    )
    modes.add_argument(
        "--compact", action="store_true", help="rewrite the target's files"
    )
    modes.add_argument(
        "--roll-back",
        type=int,
        metavar="VERSION",
        help="undo the job's runs after VERSION",
    )
    return parser


def _load_spec(path: str) -> JobSpec:
    """Load a spec. Local specs are read before Spark starts so they can set jars and a master."""
    if get_scheme(path) in (None, "file"):
        return JobSpec.parse(Path(path.removeprefix("file://")).read_text("utf-8"))
    with SparkSession.builder.getOrCreate() as spark:
        return JobSpec.load(spark, path)


def _run_once(job: Job) -> None:
    run = job.run()
    if run is None:
        print("Nothing is pending.")
    elif job.target is None:
        run.preview().show()


if __name__ == "__main__":
    main()
