"""End-to-end tests of jobs built from JSON specs, using real folders and synthetic orders."""

from __future__ import annotations

import json
import os
import re
from dataclasses import dataclass, replace
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from lakeweir.__main__ import main
from lakeweir.errors import (
    CheckpointError,
    MergeError,
    SchemaError,
    SpecError,
    TableError,
)
from lakeweir.plans.builder import build_job, run_spec
from lakeweir.plans.checkpoint import Checkpoint
from lakeweir.plans.job import Job
from lakeweir.plans.registry import run_registry
from lakeweir.plans.spec import JobSpec
from lakeweir.sinks.definition import TableDefinition
from lakeweir.sinks.warehouse import FOLDER_CATALOGS_SETTING, Warehouse
from tests.support import multiset, create_df

HEADER = "Op\tchanged_at\tinvoice\tprice\tordered\tstate"
INSERTS = [
    "\t2031-01-05 08:10:20.123456\t1\t12.5\t2030-11-02\tAB",
    "\t2031-01-06 09:11:21.654321\t2\t8.25\t2030-12-24\tZY",
]
UPDATES = [
    "U\t2031-02-07 10:00:00.000001\t2\t7.75\t2030-12-24\tAB",
    "U\t2031-02-07 10:00:00.000000\t2\t99\t2030-12-24\tZY",
]
INITIAL_ROWS = [(1, 12.5, "2030-11-02", "AB"), (2, 8.25, "2030-12-24", "ZY")]
FINAL_ROWS = [INITIAL_ROWS[0], (2, 7.75, "2030-12-24", "AB")]
APPENDED_ROWS = [*INITIAL_ROWS, FINAL_ROWS[1], (2, 99.0, "2030-12-24", "ZY")]

COLUMNS = {"invoice": "int", "price": "float", "ordered": "string", "state": "string"}
SELECT_ORDERS_SQL = "SELECT invoice, price, ordered, state FROM temp_view"
MERGE_SQL = """
MERGE INTO lake.shop.orders AS t
USING (
    SELECT * FROM (
        SELECT *, rank() OVER (PARTITION BY invoice ORDER BY changed_at DESC) AS place
        FROM source_table
    ) WHERE place = 1
) AS s
ON t.invoice = s.invoice
WHEN MATCHED THEN UPDATE SET t.price = s.price, t.ordered = s.ordered, t.state = s.state
WHEN NOT MATCHED THEN INSERT (invoice, price, ordered, state)
    VALUES (s.invoice, s.price, s.ordered, s.state);
"""


@dataclass
class JobEnvironment:
    """Test harness that builds jobs from a landing folder into a warehouse."""

    spark: SparkSession
    root: Path

    def write(self, name: str, text: str, modified: int | None = None) -> str:
        path = self.root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text, newline="")
        if modified is not None:
            os.utime(path, (modified, modified))
        return str(path)

    def land(self, name: str, lines: list[str], modified: int | None = None) -> None:
        self.write(
            f"raw/{name}", "".join(f"{line}\r\n" for line in [HEADER, *lines]), modified
        )

    def schema(self, name: str, columns: dict) -> str:
        fields = [
            {"name": column, "type": avro_type} for column, avro_type in columns.items()
        ]
        return self.write(name, json.dumps({"type": "record", "fields": fields}))

    def spec(self, output: dict | None = None, **source) -> str:
        input_config = {
            "type": "csv",
            "path": str(self.root / "raw"),
            "checkpoint_path": str(self.root / "state" / "orders.json"),
            "csv_options": {"sep": "\t", "header": "true", "inferSchema": "true"},
            **source,
        }
        output_config = {
            "catalog_name": "lake",
            "database": "shop",
            "table_name": "orders",
            "schema": self.schema("orders.avsc", COLUMNS),
            "merge_query": self.write("merge.sql", MERGE_SQL),
            **(output or {}),
        }
        target = "" if output is None else output_config
        return json.dumps({"input_config": input_config, "output_config": target})

    def job(self, output: dict | None = None, **source) -> Job:
        return build_job(JobSpec.parse(self.spec(output, **source)), self.warehouse)

    def append_job(self, **source) -> Job:
        return self.job({}, transform_query=SELECT_ORDERS_SQL, **source)

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, str(self.root / "tables"))

    @property
    def orders(self):
        return self.warehouse.table("lake.shop.orders")


class FailingCheckpoint(Checkpoint):
    def save(self, position):
        raise OSError("the process died")


def crash_before_checkpoint(job: Job, action=Job.run) -> None:
    with pytest.raises(OSError):
        action(
            replace(
                job,
                checkpoint=FailingCheckpoint(job.checkpoint.spark, job.checkpoint.path),
            )
        )


@pytest.fixture
def site(spark, tmp_path) -> JobEnvironment:
    return JobEnvironment(spark, tmp_path)


@pytest.mark.parametrize("table_type", ["COW", "mor"])
def test_merge_job_upserts_and_is_noop_without_new_files(site, table_type):
    output = {"mode": "merge", "partition": "state", "table_type": table_type}
    assert site.job(output).run() is None and not site.orders.exists()

    site.land("2024/first one +.csv", INSERTS)
    site.write("raw/2024/_SUCCESS", "done")
    site.job(output).run()
    assert multiset(site.orders.read()) == multiset(INITIAL_ROWS)
    assert site.orders.read().dtypes == list(COLUMNS.items())

    site.land("2024/12/updates.csv", UPDATES)
    assert site.job(output).run().rows.count() == len(UPDATES)
    assert multiset(site.orders.read()) == multiset(FINAL_ROWS)

    state_before = site.orders.current_snapshot(), site.job(output).checkpoint.load()
    assert site.job(output).run() is None
    assert (
        site.orders.current_snapshot(),
        site.job(output).checkpoint.load(),
    ) == state_before


def test_resumes_from_timestamp_checkpoint_and_reads_late_files(site):
    site.write("state/orders.json", '{"last_processed_time": 1000.0}')
    site.land("at the checkpoint.csv", INSERTS, modified=1000)
    site.land("newer.csv", UPDATES[:1], modified=3000)
    assert site.job().run().rows.count() == 1

    site.land("slow upload.csv", UPDATES, modified=2000)
    assert site.job().run().rows.count() == 2
    assert site.job().run() is None
    assert site.job(mode="full").run().rows.count() == 5


@pytest.mark.parametrize(
    "damaged", ['{"last_proc', "[]", '{"last_processed_time": "1"}']
)
def test_corrupt_checkpoint_raises_instead_of_starting_over(site, damaged):
    site.land("a.csv", INSERTS)
    site.write("state/orders.json", damaged)

    with pytest.raises(CheckpointError):
        site.append_job().run()
    assert not site.orders.exists()


def test_rejected_batch_writes_no_rows_or_checkpoint(site):
    site.land("a.csv", INSERTS)
    job = site.job({})

    with pytest.raises(SchemaError, match="surplus"):
        job.run()
    assert site.orders.read().isEmpty() and job.checkpoint.load() == {}


def test_rejects_wrong_merge_target_or_missing_schema_before_writing(site):
    with pytest.raises(MergeError):
        site.job({"mode": "merge", "table_name": "returns"})
    with pytest.raises(SpecError, match="schema file"):
        site.job({"schema": None})


def test_restart_does_not_append_duplicates(site):
    site.land("a.csv", INSERTS)
    crash_before_checkpoint(site.append_job())
    site.land("b.csv", UPDATES)

    assert site.append_job().run().rows.count() == len(UPDATES)
    assert multiset(site.orders.read()) == multiset(APPENDED_ROWS)


def test_full_load_rereads_all_files_unless_recovering_a_full_load(site):
    site.land("a.csv", INSERTS)
    crash_before_checkpoint(site.append_job())
    site.land("b.csv", UPDATES)
    crash_before_checkpoint(site.append_job(mode="full"))
    assert site.append_job(mode="full").run().rows.count() == len(APPENDED_ROWS)

    crash_before_checkpoint(site.append_job(mode="full"))
    assert site.append_job(mode="full").run() is None
    assert multiset(site.orders.read()) == multiset(
        [*INITIAL_ROWS, *APPENDED_ROWS, *APPENDED_ROWS]
    )


def test_rejects_unknown_catalog_or_source_table_before_writing(site):
    site.land("a.csv", INSERTS)
    with pytest.raises(SpecError, match="unknown"):
        site.job({"catalog_name": "lkae"})
    with pytest.raises(TableError, match="no table"):
        site.job(
            type="table",
            catalog_name="spark_catalog",
            database="default",
            table="nowhere",
        )

    assert not (site.root / "state").exists() and not (site.root / "tables").exists()


def test_spec_file_runs_with_isolated_spark_conf(site, spark):
    site.land("a.csv", INSERTS)
    spec = json.loads(
        site.spec({"catalog_name": "mine"}, transform_query=SELECT_ORDERS_SQL)
    )
    conf = {FOLDER_CATALOGS_SETTING: "lake, mine", "spark.executor.memory": "9g"}
    result = run_spec(
        spark, site.write("job.json", json.dumps({**spec, "spark": conf}))
    )

    assert multiset(
        Warehouse(result.rows.sparkSession).table("mine.shop.orders").read()
    ) == multiset(INITIAL_ROWS)
    assert spark.conf.get(FOLDER_CATALOGS_SETTING, None) is None


def test_dry_run_leaves_files_pending(site):
    site.land("a.csv", INSERTS)
    dry_run_job = site.job(commit_checkpoint=False)

    assert dry_run_job.run().preview(limit=1).count() == 1
    assert dry_run_job.checkpoint.load() == {}
    assert site.job().run() is not None


def test_backlog_is_processed_in_resumable_size_limited_runs(site):
    for index, line in enumerate([*INSERTS, *UPDATES]):
        site.land(f"{9 - index}.csv", [line], modified=1000 + index)

    assert [
        row.invoice for row in site.append_job(max_bytes_per_run=1).run().rows.collect()
    ] == [1]
    assert site.append_job(max_bytes_per_run=200).catch_up() == 2
    assert multiset(site.orders.read()) == multiset(APPENDED_ROWS)


def test_files_are_reprocessed_after_interrupted_rollback(site):
    site.land("a.csv", INSERTS)
    site.append_job().run()
    last_good_snapshot = site.orders.current_snapshot()
    site.land("b.csv", UPDATES)
    site.append_job().run()

    crash_before_checkpoint(
        site.append_job(), lambda job: job.roll_back(last_good_snapshot)
    )
    assert multiset(site.orders.read()) == multiset(INITIAL_ROWS)

    site.append_job().run()
    assert multiset(site.orders.read()) == multiset(APPENDED_ROWS)


def test_malformed_lines_are_quarantined_once_across_retries(site):
    # The last line is intentionally malformed.
    site.land("a.csv", [*INSERTS, "U\t2031-03-01 00:00:00\t1\t12,50\t2030-11-02\tAB"])
    columns = {"op": ["null", "string"], "changed_at": "timestamp-micros", **COLUMNS}
    strict_options = {
        "line_parser": "position",
        "schema": site.schema("changes.avsc", columns),
        "quarantine_table": "lake.shop.quarantine",
    }
    with pytest.raises(SchemaError):
        site.job({}, **strict_options).run()
    site.job({"mode": "merge"}, **strict_options).run()

    quarantine_df = site.warehouse.table("lake.shop.quarantine").read()
    errors_df = quarantine_df.select("line_no", "reason", "column_name")
    assert multiset(errors_df) == multiset([(4, "format", "price")])
    assert multiset(site.orders.read()) == multiset(INITIAL_ROWS)


def test_transform_joins_folder_backed_lookup_table(site, spark):
    rates_df = create_df(spark, "state string, rate double", ("AB", 2.0))
    site.warehouse.table("lake.shop.rates").create(
        TableDefinition(rates_df.schema), rates_df
    )
    site.land("a.csv", INSERTS)
    query = "SELECT invoice, price * rate FROM temp_view LEFT JOIN rates USING (state)"

    result = site.job(
        transform_query=query, lookup_tables={"rates": "lake.shop.rates"}
    ).run()
    assert multiset(result.rows) == multiset([(1, 25.0), (2, None)])


def test_job_auto_compacts_table_and_preserves_source_position(site):
    output = {"mode": "merge", "table_type": "MOR", "compact_after_merges": 1}
    site.land("a.csv", INSERTS)
    site.job(output).run()
    site.land("b.csv", UPDATES)
    crash_before_checkpoint(site.job(output))

    assert (multiset(site.orders.read()), site.orders.pending_deltas()) == (
        multiset(FINAL_ROWS),
        0,
    )
    assert site.job(output).run() is None


def test_table_source_reads_initial_snapshot_then_incremental_appends(site):
    source = {
        "type": "table",
        "catalog_name": "lake",
        "database": "shop",
        "table": "orders",
    }
    source["checkpoint_path"] = str(site.root / "state" / "copy.json")
    assert site.job(**source).run() is None

    for name, lines in [("a.csv", INSERTS), ("b.csv", UPDATES[:1])]:
        site.land(name, lines)
        site.append_job().run()
        assert site.job(**source).run().rows.count() == len(lines)
    assert site.job(**source).run() is None
    assert site.job(**source).checkpoint.load() == {"last_processed_snapshot": 2}

    site.write("state/copy.json", '{"last_processed_snapshot": 7}')
    with pytest.raises(CheckpointError):
        site.job(**source).run()


def test_session_catalog_table_preserves_partitioning(site, spark):
    output = {
        "catalog_name": "spark_catalog",
        "database": "default",
        "partition": "state",
    }
    site.land("a.csv", INSERTS)
    site.job(output, transform_query=SELECT_ORDERS_SQL).run()
    site.land("b.csv", UPDATES[:1])
    evolved_schema_path = site.schema("wider.avsc", {**COLUMNS, "op": "string"})
    output |= {"mode": "overwrite", "schema": evolved_schema_path, "add_columns": True}
    site.job(
        output, transform_query="SELECT * EXCEPT (changed_at) FROM temp_view"
    ).run()

    assert multiset(spark.table("orders").select(*COLUMNS, "op")) == multiset(
        [(*FINAL_ROWS[1], "U")]
    )
    columns = spark.catalog.listColumns("orders")
    assert [column.name for column in columns if column.isPartition] == ["state"]


def test_cli_runs_spec_file(site, capsys):
    site.land("a.csv", INSERTS)
    spec_path = site.write("job.json", site.spec({"mode": "merge"}))
    for _ in ("loads", "finds nothing"):
        main([spec_path, "--warehouse", site.warehouse.root])

    assert multiset(site.orders.read()) == multiset(INITIAL_ROWS)
    assert "Nothing is pending" in capsys.readouterr().out


def test_cli_runs_table_maintenance_commands(site, capsys):
    spec_path = site.write(
        "job.json",
        site.spec({}, transform_query=SELECT_ORDERS_SQL, max_bytes_per_run=1),
    )
    site.land("a.csv", INSERTS, modified=1000)
    site.land("b.csv", UPDATES, modified=2000)
    for command in (["--catch-up"], ["--roll-back", "1"], ["--compact"], ["--history"]):
        main([spec_path, "--warehouse", site.warehouse.root, *command])

    assert multiset(site.orders.read()) == multiset(INITIAL_ROWS)
    operations = re.findall(r"\|([a-z]+) +\|$", capsys.readouterr().out, re.MULTILINE)
    assert operations == ["compact", "restore", "append", "append", "create"]


def test_streaming_job_resumes_with_new_files_only(site):
    columns = {"op": "string", "changed_at": "timestamp-micros", **COLUMNS}
    source = {"schema": site.schema("changes.avsc", columns)}
    spec_path = site.write("job.json", site.spec({"mode": "merge"}, **source))
    for name, lines in [("a.csv", INSERTS), ("later/b.csv", UPDATES)]:
        site.land(name, lines)
        main([spec_path, "--warehouse", site.warehouse.root, "--stream"])

    assert (multiset(site.orders.read()), site.orders.current_snapshot()) == (
        multiset(FINAL_ROWS),
        2,
    )
    with pytest.raises(CheckpointError, match="belongs to a stream"):
        site.job({"mode": "merge"}, **source).run()


def test_rejected_job_does_not_block_other_registry_jobs(site, spark):
    site.land("a.csv", INSERTS)
    specs = [("good", site.spec({"mode": "merge"})), ("bad", site.spec(type="xml"))]
    registry_df = create_df(spark, "job_name string, spec_json string", *specs)

    def build_from_entry(entry) -> Job:
        return build_job(JobSpec.parse(entry.spec_json), site.warehouse)

    assert multiset(run_registry(registry_df, build_from_entry)) == multiset(
        [
            ("good", "written", None, True, 2),
            ("bad", "refused", "source_type", False, None),
        ]
    )
