"""Tests for JDBC reads and table reloads, using an in-memory Derby database embedded in the Spark JVM."""

from uuid import uuid4

import pytest
from pyspark.sql import DataFrameWriter

from fleetgauge import Fleet, Store
from fleetgauge.errors import LoadError
from fleetgauge.jobs.storage import load_staged_report, stage_report
from fleetgauge.sinks.jdbc import JdbcTarget
from fleetgauge.sources.jdbc import HASH_PARTITION_TEMPLATES, JdbcSource
from fleetgauge.sources.stored import run_extract
from tests.compare import assert_rows_equal, get_executed_plan, collect_rows
from tests.fleets import create_dataframe, write_fleet
from tests.test_worked_example import TABLES

TABLE_DDL = {
    "host_hw": "vcenter {0}, cluster {0}, fullname {0}, model {0}, cpumodel {0}, memorysize INT, evcmodecluster {0}",
    "vm_inv": "vmuuid {0}, esxihost {0}, isactive SMALLINT",
    "vm_cluster": "cluster {0}, esxihost {0}, server {0}",
    "tag_assignment": "entity {0}, tagname {0}, entitytype {0}",
    "chargeback_fact": "hosttk INT, storagetk INT, datetk INT, mappedbyvm INT, provisionedcapacitymb BIGINT, "
    "usedcapacitymb BIGINT",
    "host_dimension": "tk INT, name {0}",
    "storage_dimension": "tk INT, alias {0}, tier {0}, family {0}, microcodeversion {0}, name {0}",
    "date_dimension": "tk INT, latest INT",
}


def create_database(spark):
    return JdbcSource(
        spark, f"jdbc:derby:memory:{uuid4().hex};create=true", connections=3
    )


def execute(database, *statements):
    JdbcTarget(database, "").execute(*statements)


@pytest.fixture(scope="module")
def database(spark):
    """Load the worked example into Derby, omitting columns used only by the history jobs."""
    database = create_database(spark)
    for name, columns in TABLE_DDL.items():
        num_columns = columns.count(",") + 1
        execute(database, f"CREATE TABLE {name} ({columns.format('VARCHAR(40)')})")
        for row in TABLES[name]:
            values = ", ".join(
                "NULL" if value is None else repr(value)
                for value in (*row, None)[:num_columns]
            )
            execute(database, f"INSERT INTO {name} VALUES ({values})")
    return database


@pytest.fixture(scope="module")
def files(spark, tmp_path_factory):
    return Fleet.open(spark, write_fleet(tmp_path_factory.mktemp("files"), **TABLES))


@pytest.fixture
def target(spark):
    database = create_database(spark)
    execute(
        database,
        "CREATE TABLE report (name VARCHAR(8), tb DOUBLE)",
        "INSERT INTO report VALUES ('old', 1)",
    )
    return JdbcTarget(database, "report")


def load(spark, staging_dir, rows, target, schema="Cluster string, AllocatedTB double"):
    stage_report(create_dataframe(spark, rows, schema), Store(spark, staging_dir))
    load_staged_report(Store(spark, staging_dir), target)


def assert_table_rows(target, expected_rows):
    """Assert that the target contains the expected rows and no staging table remains."""
    assert_rows_equal(target.database.query("SELECT * FROM report"), expected_rows)
    assert_rows_equal(
        target.database.query(
            "SELECT tablename FROM sys.systables WHERE tabletype = 'T'"
        ),
        [("REPORT",)],
    )


def test_reports_match_between_jdbc_and_file_sources(spark, database, files):
    fleet = Fleet(spark, {"inventory": database, "warehouse": database})
    assert fleet.audit.dtypes == files.audit.dtypes
    assert_rows_equal(fleet.audit, collect_rows(files.audit))
    assert_rows_equal(fleet.cluster_storage, collect_rows(files.cluster_storage))


@pytest.mark.parametrize("name", ["active_vms", "tagged_clusters", "latest_volumes"])
def test_extracts_match_between_database_and_spark(database, files, name):
    assert_rows_equal(
        run_extract(database, name),
        collect_rows(run_extract(files.source("inventory"), name)),
    )


def test_large_tables_use_partitioned_reads_and_predicate_pushdown(database):
    plan = get_executed_plan(database.table("chargeback_fact").filter("mappedbyvm = 1"))
    assert "numPartitions=3" in plan
    assert "EqualTo(MAPPEDBYVM,1)" in plan


def test_reads_partitioned_on_string_column_return_all_rows(
    database, files, monkeypatch
):
    monkeypatch.setitem(
        HASH_PARTITION_TEMPLATES, "derby", "MOD(LENGTH({column}), {shares})"
    )
    vms = database.table("vm_inv")
    extract = run_extract(database, "active_vms")

    assert "numPartitions=3" in get_executed_plan(
        vms
    ) and "numPartitions=3" in get_executed_plan(extract)
    assert_rows_equal(vms, TABLES["vm_inv"])
    assert_rows_equal(
        extract, collect_rows(run_extract(files.source("inventory"), "active_vms"))
    )


def test_unpartitioned_read_logs_warning(database, caplog):
    assert_rows_equal(database.table("vm_inv"), TABLES["vm_inv"])
    assert "Reading over one connection" in caplog.text


def test_reading_missing_table_raises(database):
    with pytest.raises(Exception, match="does not exist"):
        database.table("vm_storage")


def test_reload_maps_columns_by_position_and_is_idempotent(spark, target, tmp_path):
    for _ in range(2):
        load(spark, tmp_path, [('a,"b"', 0.0313), ("", None), (None, None)], target)
        assert_table_rows(target, [('a,"b"', 0.0313), (None, None), (None, None)])
    load(spark, tmp_path, [], target)
    assert_table_rows(target, [])


def test_failed_load_preserves_existing_rows(spark, target, tmp_path):
    with pytest.raises(LoadError):
        load(spark, tmp_path, [("fits", 1.0), ("too long for the column", 2.0)], target)
    assert_table_rows(target, [("old", 1.0)])


def test_load_rejects_column_count_mismatch(spark, target, tmp_path):
    with pytest.raises(LoadError, match="1 fields but the table has 2"):
        load(spark, tmp_path, [("a",)], target, "Cluster string")
    assert_table_rows(target, [("old", 1.0)])


def test_load_deduplicates_rows_staged_by_task_retry(spark, target, monkeypatch):
    original_save = DataFrameWriter.save

    def save_twice(writer):
        monkeypatch.undo()
        original_save(writer)
        original_save(writer.mode("append"))

    monkeypatch.setattr(DataFrameWriter, "save", save_twice)
    target.replace(create_dataframe(spark, [("new", 2.0)], "name string, tb double"))
    assert_table_rows(target, [("new", 2.0)])
