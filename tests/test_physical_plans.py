"""Test the physical plan properties that the reports rely on at scale."""

import re

import pytest

from fleetgauge import Fleet
from fleetgauge.catalog import REPORTS
from fleetgauge.functions.dates import TRIAL_DATE
from fleetgauge.plans.compute.report import capacity_report
from fleetgauge.plans.storage.report import cluster_storage
from fleetgauge.policy import CLUSTER_ENTITY
from fleetgauge.workspace import materialize
from tests.compare import get_executed_plan, collect_rows, count_rows_per_task
from tests.fleets import build_linked_tables, write_fleet


@pytest.fixture
def plan_of(spark, messy_fleet, configure, as_if_large):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    return lambda name: get_executed_plan(REPORTS[name](spark, messy_fleet))


def find_file_scans(plan, table):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    ]


@pytest.mark.parametrize(
    "name",
    [
        "feed_with_audit",
        "cluster_tier_mix",
        "array_zone_exposure",
        "host_name_near_matches",
        "cluster_daily_vm_counts",
    ],
)
def test_no_python_udf_cross_join_or_forced_broadcast(plan_of, name):
    assert not re.search("Python|Cartesian|NestedLoop|BroadcastExchange", plan_of(name))


def test_audit_scans_vms_once_with_column_pruning(plan_of):
    plan = plan_of("cluster_audit_report")
    (scan,) = find_file_scans(plan, "vm_inv")
    assert "EqualTo(isactive,1)" in scan
    assert "ReadSchema: struct<vmuuid:string,esxihost:string,isactive:int>" in scan
    assert len(re.findall(r"Aggregate\(keys?=\[vmuuid", plan)) == 2


def test_audit_hash_aggregates_vms_and_uses_at_most_twelve_shuffles(plan_of):
    plan = plan_of("cluster_audit_report")
    assert "SortAggregate(key=[vmuuid" not in plan
    assert len(re.findall(r"- Exchange ", plan)) <= 12


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_many_to_many_join_output_is_distributed_across_tasks(
    spark, tmp_path, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    names = [f"KC1-{i}" for i in range(150)]
    folder = write_fleet(
        tmp_path,
        host_hw=[("vc", name, name, "M", "C", 1.0, "evc") for name in names],
        vm_inv=[(name, name, 1) for name in names],
        capacity_feed=[(name,) for name in names],
        tag_assignment=[(name, "FZ1", CLUSTER_ENTITY) for name in names],
        vm_cluster=[("KC1", "host", "VM")] * 2_000,
        vm_storage=[("vm", 1.0)] * 2_000,
    )
    fleet = Fleet.open(spark, folder)
    report_df = capacity_report(
        fleet.feed, materialize(fleet.audit), fleet.tags, TRIAL_DATE
    )
    for df, total_rows in (
        (report_df, 3_375_000),
        (REPORTS["join_vm_storage"](spark, folder), 4_000_000),
    ):
        rows_per_task = count_rows_per_task(df)
        assert sum(rows_per_task) == total_rows and max(rows_per_task) < total_rows / 3


def test_storage_report_pushes_down_snapshot_filter(plan_of):
    (scan,) = find_file_scans(plan_of("cluster_storage"), "chargeback_fact")
    assert re.search(r"In\(datetk, \[(100,2|2,100)\]\)", scan)
    assert "EqualTo(mappedbyvm,1)" in scan
    assert "loadedat" not in scan


def test_daily_storage_partitions_by_volume_and_joins_array_names_last(
    spark, messy_fleet, as_if_large
):
    fleet = Fleet.open(spark, messy_fleet)
    plan = get_executed_plan(
        cluster_storage(
            fleet.warehouse, materialize(fleet.clustered_hosts), by_day=True
        )
    )
    volume_shuffle, array_shuffle, host_shuffle, *_ = re.findall(
        r"- Exchange hashpartitioning(.*)", plan
    )
    assert re.findall(r"(\w+)#", volume_shuffle) == [
        "cluster_name",
        "Array",
        "AllocatedTB",
    ]
    assert "storagetk" in array_shuffle and "hosttk" in host_shuffle


def test_daily_storage_distributes_single_cluster_array_pair_across_tasks(
    spark, tmp_path, as_if_large
):
    tables = build_linked_tables([("KC1", "ARR", size) for size in range(300)], {})
    fleet = Fleet.open(spark, write_fleet(tmp_path, **tables))
    rows_per_task = count_rows_per_task(
        cluster_storage(fleet.warehouse, fleet.clustered_hosts, by_day=True)
    )
    assert sum(rows_per_task) == 300 and max(rows_per_task) < 100


def test_snapshot_diff_pushes_down_date_filter(plan_of):
    (scan,) = find_file_scans(plan_of("storage_snapshot_diff"), "chargeback_fact")
    assert "In(datetk" in scan


@pytest.mark.parametrize(
    "name", ["storage_usage_anomalies", "array_daily_growth", "array_growth_forecast"]
)
def test_daily_usage_is_explicitly_repartitioned_before_aggregation(plan_of, name):
    shuffle, *scan_stage = plan_of(name).rpartition("- Exchange ")[2].splitlines()
    assert "Aggregate" not in "".join(scan_stage)
    assert "REPARTITION_BY_NUM" in shuffle


def test_anomaly_report_shuffles_fact_table_once(plan_of):
    assert plan_of("storage_usage_anomalies").count("- Exchange ") == 1


def test_preview_uses_top_k_instead_of_full_sort(plan_of):
    assert "TakeOrderedAndProject(limit=5" in plan_of("limit_preview")


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("name", "columns", "descending"),
    [
        ("cluster_audit_report", [1], False),
        ("clusters_by_base_name", [1], False),
        ("configs_by_power", [2, 3], True),
    ],
)
def test_sorted_reports_are_in_order_across_partitions(
    spark, sample_fleet, name, columns, descending
):
    sort_keys = [
        [row[column] for column in columns]
        for row in collect_rows(REPORTS[name](spark, sample_fleet))
    ]
    assert sort_keys == sorted(sort_keys, reverse=descending)
