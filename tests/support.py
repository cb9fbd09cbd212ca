"""Shared test helpers."""

from __future__ import annotations

import math
import os
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from operator import itemgetter
from pathlib import Path
from types import ModuleType
from typing import NamedTuple

import duckdb
import pytest
from pyspark.sql import DataFrame, Row, SparkSession

from lakeweir.operators.bounded import create_literal_df
from lakeweir.orders.feed import TABLE_SCHEMAS
from lakeweir.sessions import RECOMMENDED_SPARK_CONF

Query = Callable[[SparkSession, str], DataFrame]

SMALL, LARGE = "small", "as if large"
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SKEW_JOIN_CONF = {
    **NO_BROADCAST_CONF,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
}
FEEDS_AND_PLANS = [("odd", SMALL), ("odd", LARGE), ("sample", SMALL)]

_DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}
_APPROX_COLUMNS = ("amount",)
_MAX_CONCURRENT_QUERIES = 4


class QueryResult(NamedTuple):
    """The column types and collected rows of a query."""

    dtypes: list[tuple[str, str]]
    rows: list[Row]


def start_spark(temp_dir: Path) -> SparkSession:
    """Start a local session in a non-UTC time zone to verify results are zone-independent."""
    conf = {
        **RECOMMENDED_SPARK_CONF,
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        # Tests plan many queries over few rows, a workload best suited to the C1 JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m",
        "spark.driver.memory": "3g",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.stage.maxConsecutiveAttempts": "50",
        "spark.ui.enabled": "false",
        # Above this limit Spark evicts skipped stages first, including those of a running test.
        "spark.ui.retainedStages": "100000",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = SparkSession.builder.master("local[*]").config(map=conf).getOrCreate()
    spark.sparkContext.setLogLevel("OFF")
    return spark


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings, resetting them to their defaults on exit."""
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


def data_folder(name: str) -> str:
    """Return the path of a dataset directory under ``TEST_DATA_DIR``."""
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def create_df(spark: SparkSession, schema: str, *rows: tuple) -> DataFrame:
    """Create a DataFrame from a DDL schema and literal rows."""
    return create_literal_df(spark, rows, schema)


def multiset(rows: DataFrame | Iterable[Iterable]) -> Counter:
    """Count the occurrences of each row for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def plan_of(rows: DataFrame) -> str:
    """Return a DataFrame's physical plan, which is the final plan once it has been collected."""
    return rows._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and sum the shuffle write records reported for its stages."""
    return sum(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, action)
    )


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run an action and return the metrics for each of its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return [status_store.lastStageAttempt(stage_id) for stage_id in stage_ids]


@contextmanager
def losing_shuffle_outputs(spark: SparkSession, every: int = 3) -> Iterator[list[int]]:
    """Simulate executor loss by unregistering all shuffle outputs once per ``every`` jobs.

    Yields a list that accumulates the ID of the job running at each injected failure.
    """
    tracker = spark.sparkContext.statusTracker()
    stop_event = threading.Event()
    affected_job_ids = []
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()

    def inject_failures() -> None:
        while not stop_event.wait(0.005):
            active_job_ids = tracker.getActiveJobsIds()
            if active_job_ids and (
                not affected_job_ids
                or active_job_ids[-1] >= affected_job_ids[-1] + every
            ):
                map_output_tracker.removeOutputsOnExecutor(
                    spark.conf.get("spark.executor.id")
                )
                affected_job_ids.append(active_job_ids[-1])

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield affected_job_ids
        finally:
            stop_event.set()
            future.result()


def input_file_names(rows: DataFrame) -> set[str]:
    """Return the files that actually contribute rows to a DataFrame."""
    return {row[0] for row in rows.selectExpr("input_file_name()").collect()}


def queries_with_sql(
    *module_pairs: tuple[ModuleType, ModuleType]
) -> dict[str, tuple[Query, str]]:
    """Pair each constant in a SQL module with the query function of the same name."""
    return {
        name.lower(): (getattr(query_module, name.lower()), sql)
        for query_module, sql_module in module_pairs
        for name, sql in vars(sql_module).items()
        if name.isupper() and hasattr(query_module, name.lower())
    }


@contextmanager
def run_ahead(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    queries: Mapping[str, tuple[Query, str]],
) -> Iterator[dict[tuple[str, str, str], Future]]:
    """Run a module's selected queries concurrently, since a single query leaves most cores idle.

    Yields a future for each ``(feed, plans, name)`` combination used by the selected tests.
    """
    feeds = request.getfixturevalue("feeds")
    sessions = {SMALL: spark, LARGE: spark.newSession()}
    for key, value in NO_BROADCAST_CONF.items():
        sessions[LARGE].conf.set(key, value)

    def run_query(feed: str, plan_mode: str, name: str) -> QueryResult:
        df = queries[name][0](sessions[plan_mode], feeds[feed])
        return QueryResult(df.dtypes, df.collect())

    tests = [test for test in request.session.items if test.module is request.module]
    cases = [
        itemgetter("feed", "plans", "name")(test.callspec.params) for test in tests
    ]
    pool = ThreadPoolExecutor(_MAX_CONCURRENT_QUERIES)
    try:
        yield {case: pool.submit(run_query, *case) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)


def run_duckdb_query(
    sql: str, data_dir: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run SQL over a feed's tables in an in-process DuckDB and return the columns and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        relation = connection.sql(sql)
        return (
            list(zip(relation.columns, map(str, relation.types))),
            relation.fetchall(),
        )


def assert_matches_sql(result: QueryResult, sql: str, data_dir: str) -> None:
    """Assert the schema and rows match the reference SQL. Only sums of doubles get a tolerance."""
    columns, expected_rows = run_duckdb_query(sql, data_dir)
    assert [
        (name, _DUCKDB_TYPES.get(dtype, dtype.upper())) for name, dtype in result.dtypes
    ] == columns

    approx_indices = [
        index for index, (name, _) in enumerate(columns) if name in _APPROX_COLUMNS
    ]

    def get_exact_values(row) -> tuple:
        return tuple(
            value for index, value in enumerate(row) if index not in approx_indices
        )

    actual = multiset(map(get_exact_values, result.rows))
    expected = multiset(map(get_exact_values, expected_rows))
    extra = list(actual - expected)[:3]
    missing = list(expected - actual)[:3]
    assert not extra and not missing, f"surplus rows: {extra}, missing rows: {missing}"
    for index in approx_indices:
        expected_by_key = {get_exact_values(row): row[index] for row in expected_rows}
        for row in result.rows:
            actual_value = row[index]
            expected_value = expected_by_key[get_exact_values(row)]
            assert actual_value == expected_value or math.isclose(
                actual_value, expected_value, rel_tol=1e-12, abs_tol=1e-7
            ), row
