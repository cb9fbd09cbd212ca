"""Run every job in a registry once."""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row

from lakeweir.errors import LoadError, SpecError
from lakeweir.operators.bounded import create_literal_df
from lakeweir.plans.job import Job

logger = logging.getLogger(__name__)

_RESULT_SCHEMA = """job_name string, status string, problem string, checkpoint_moved boolean,
    target_rows bigint"""


class _JobResult(NamedTuple):
    job_name: str
    status: str
    problem: str | None = None
    checkpoint_moved: bool = False
    target_rows: int | None = None


def run_registry(
    registry: DataFrame, build: Callable[[Row], Job], max_workers: int = 8
) -> DataFrame:
    """Build and run a job for each registry entry, and return the results by ``job_name``.

    Up to ``max_workers`` jobs run concurrently so that small ones do not leave the cluster idle.
    The ``status`` is ``written``, ``previewed`` (no target), ``idle`` (no new input) or
    ``refused``. A spec, schema, checkpoint or merge error marks the job as ``refused`` without
    blocking the others; any other failure is raised.
    """
    spark = registry.sparkSession
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(_run_entry), build, entry)
            for entry in registry.toLocalIterator()
        ]
    return create_literal_df(
        spark, [future.result() for future in futures], _RESULT_SCHEMA
    )


def _run_entry(build: Callable[[Row], Job], entry: Row) -> _JobResult:
    try:
        job = build(entry)
        run = job.run()
    except LoadError as error:
        logger.info("job %s was refused: %s", entry.job_name, error)
        problem = (
            error.problem if isinstance(error, SpecError) else type(error).__name__
        )
        return _JobResult(entry.job_name, "refused", problem)
    if run is None:
        return _JobResult(entry.job_name, "idle")
    if job.target is None:
        return _JobResult(entry.job_name, "previewed", None, job.commit_checkpoint)
    row_count = job.target.table.read().count()
    return _JobResult(entry.job_name, "written", None, job.commit_checkpoint, row_count)
