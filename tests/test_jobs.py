"""Tests for batch job outputs, failure recovery and reruns."""

from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest
from pyspark.sql.functions import col, raise_error

from fleetgauge import Fleet, Store
from fleetgauge.definitions import load_definition
from fleetgauge.errors import LoadError, SourceError, StoreError
from fleetgauge.filesystem import Location
from fleetgauge.functions.dates import TRIAL_DATE
from fleetgauge.jobs import backfill, compute, current, daily, history, storage
from fleetgauge.sinks.reload import StoreTarget
from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows
from tests.fleets import (
    FIRST_SNAPSHOT_DATE,
    MB_PER_TB,
    timestamp_at,
    create_dataframe,
    write_fleet,
)


@pytest.fixture
def fleet(spark, messy_fleet):
    return Fleet.open(spark, messy_fleet)


def with_failing_table(fleet, table, condition="true"):
    """Return a copy of the fleet in which reading ``table`` raises an error on the executors."""
    return fleet.with_tables(
        **{
            table: fleet[table].filter(
                f"if({condition}, raise_error('read failed'), true)"
            )
        }
    )


def with_empty_tables(fleet, *tables):
    return fleet.with_tables(**{table: fleet[table].limit(0) for table in tables})


def test_compute_job_publishes_all_tables_in_one_commit(spark, fleet, tmp_path, caplog):
    start_date = date.today()
    published = compute.run_compute_job(fleet, tmp_path)

    assert Store(spark, tmp_path).version() == 1
    assert published.names() == [
        "capacity_feed",
        "capacity_report",
        "cluster_audit",
        "cluster_tags",
        "feed_quarantine",
    ]
    assert (
        start_date
        <= date.fromisoformat(published.read(compute.REPORT).first().date_update)
        <= date.today()
    )
    assert published.read(compute.QUARANTINE_TABLE).columns == [
        *fleet["capacity_feed"].columns,
        "faults",
    ]
    assert "malformed number" in caplog.text
    headers = {
        file.read_text().partition("\n")[0]
        for file in Path(*published.folders("cluster_tags")).glob("*.csv")
    }
    assert headers == {"Cluster,FZ1,FZ2,Linux,Windows,extra2"}


def test_failed_compute_job_preserves_output_and_rerun_overwrites_it(
    spark, fleet, messy_fleet, tmp_path
):
    store = Store(spark, tmp_path)
    compute.run_compute_job(
        with_empty_tables(fleet, "tag_assignment"), tmp_path, date(2023, 5, 6)
    )
    previous_rows = collect_rows(store.read(compute.REPORT))

    with pytest.raises(Exception, match="read failed"):
        compute.run_compute_job(
            with_failing_table(fleet, "vm_inv"), tmp_path, TRIAL_DATE
        )
    assert_rows_equal(store.read(compute.REPORT), previous_rows)
    assert_rows_equal(store.read(compute.TAGS_TABLE), [])

    compute.run_compute_job(fleet, tmp_path, TRIAL_DATE)
    assert_matches_sql(
        store.read(compute.REPORT),
        load_definition("cluster_capacity_report"),
        messy_fleet,
    )
    assert_matches_sql(
        store.read(compute.TAGS_TABLE), load_definition("exported_tags"), messy_fleet
    )


def test_missing_source_fails_job_without_committing(spark, tmp_path):
    with pytest.raises(SourceError):
        compute.run_compute_job(
            Fleet.open(spark, tmp_path / "nowhere"), tmp_path / "output"
        )
    assert Store(spark, tmp_path / "output").version() == 0


def test_reload_maps_columns_by_position(spark, tmp_path):
    target = StoreTarget(Store(spark, tmp_path / "reporting"), "report")
    target.replace(create_dataframe(spark, [("old", "old")], "b string, a string"))
    storage.stage_report(
        create_dataframe(spark, [("first", "second")], "a string, b string"),
        Store(spark, tmp_path / "staging"),
    )
    storage.load_staged_report(Store(spark, tmp_path / "staging"), target)
    assert target.store.read("report").first().asDict() == {"b": "first", "a": "second"}


def test_reload_casts_to_target_schema_and_fails_on_invalid_values(spark, tmp_path):
    staging = Store(spark, tmp_path / "staging")
    target = StoreTarget(Store(spark, tmp_path / "reporting"), "report")
    target.replace(
        create_dataframe(spark, [], "name string, size decimal(5,2), day date")
    )

    def load(*rows):
        storage.stage_report(
            create_dataframe(spark, list(rows), "a string, b double, c string"), staging
        )
        storage.load_staged_report(staging, target)

    load((" NULL", 1.005, "01.31.2024"), ("", -1.005, None), ("NULL", 0.0001, ""))
    for invalid_row in (("x", 1.0, "02.30.2024"), ("x", 1000.0, "01.31.2024")):
        with pytest.raises(LoadError):
            load(invalid_row)
    expected = [
        (" NULL", Decimal("1.01"), TRIAL_DATE),
        (None, Decimal("-1.01"), None),
        ("NULL", Decimal("0.00"), None),
    ]
    assert_rows_equal(target.store.read("report"), expected)


def test_daily_job_publishes_only_current_rows_at_fixed_paths(
    spark, fleet, messy_fleet, tmp_path, monkeypatch
):
    def read_update_dates():
        sources = (
            f"read_parquet('{tmp_path}/cluster_capacity_report/*.parquet')",
            f"read_csv('{tmp_path}/cluster_storage_report/*.csv', all_varchar=true)",
        )
        return [
            duckdb.sql(f"SELECT DISTINCT date_update FROM {source}").fetchall()
            for source in sources
        ]

    daily.run_daily_job(fleet, tmp_path, date(2023, 5, 6))
    with pytest.raises(Exception, match="read failed"):
        daily.run_daily_job(
            with_failing_table(fleet, "vm_cluster"), tmp_path, TRIAL_DATE
        )
    assert read_update_dates() == [[("2023-05-06",)], [("05.06.2023",)]]

    # Simulate a failure between the job's first two renames.
    with monkeypatch.context() as patched, pytest.raises(StoreError):
        original_rename = Location.rename_to
        patched.setattr(
            Location,
            "rename_to",
            lambda src, dst: "_previous" in str(dst) and original_rename(src, dst),
        )
        daily.run_daily_job(fleet, tmp_path, TRIAL_DATE)

    daily.run_daily_job(fleet, tmp_path, TRIAL_DATE)
    assert read_update_dates() == [[("2024-01-31",)], [("01.31.2024",)]]
    report = spark.read.parquet(str(tmp_path / "cluster_capacity_report"))
    assert_matches_sql(report, load_definition("cluster_capacity_report"), messy_fleet)
    assert len(list(tmp_path.glob("_previous/*/*"))) == len(daily.DATASETS)


def test_backfill_overwrites_only_requested_dates(spark, fleet, tmp_path):
    store = Store(spark, tmp_path)
    day = FIRST_SNAPSHOT_DATE + timedelta(days=3)
    backfill.run_backfill(fleet, tmp_path)
    all_rows = collect_rows(store.read(backfill.HISTORY_TABLE))

    assert backfill.run_backfill(
        with_empty_tables(fleet, "chargeback_fact"), tmp_path, day, day
    ) == [day]
    assert_rows_equal(
        store.read(backfill.HISTORY_TABLE), [row for row in all_rows if row[0] != day]
    )
    backfill.run_backfill(fleet, tmp_path, day, day)
    assert_rows_equal(store.read(backfill.HISTORY_TABLE), all_rows)


def test_backfill_deduplicates_rows_and_distinguishes_null_from_empty_string(
    spark, tmp_path, as_if_large
):
    def make_fact(host_key, storage_key, date_key=1, used_mb=0):
        return host_key, storage_key, date_key, 1, MB_PER_TB, used_mb, timestamp_at()

    # These produce duplicate output rows: an exact copy, another host, alternate storage and date keys, and a value equal after rounding.
    duplicate_facts = [
        make_fact(1, 1),
        make_fact(1, 1),
        make_fact(2, 1),
        make_fact(1, 2),
        make_fact(1, 1, date_key=2),
        make_fact(1, 1, used_mb=1),
    ]
    unmatched_facts = [
        make_fact(None, 1),
        make_fact(9, 1),
        make_fact(1, None),
        make_fact(1, 9),
        make_fact(1, 3, date_key=None),
        make_fact(1, 4),
    ]
    storage_arrays = [
        (1, "A", "Gold", "Basalt"),
        (2, "A", "Gold", "Basalt"),
        (3, None, "", "Basalt"),
        (4, "B", "Gold", "SVC"),
    ]
    fleet_dir = write_fleet(
        tmp_path / "fleet",
        vm_cluster=[
            ("KC1", "h1"),
            ("KC1", "h1"),
            ("KC1", "h2"),
            ("KC1-", "h2"),
            (None, "h3"),
            ("KC2", None),
        ],
        host_dimension=[(1, "h1"), (2, "h2"), (3, "h3")],
        storage_dimension=[(*array, "1.0") for array in storage_arrays * 2],
        date_dimension=[(1, 0, FIRST_SNAPSHOT_DATE), (2, 0, FIRST_SNAPSHOT_DATE)],
        chargeback_fact=[
            *duplicate_facts,
            *unmatched_facts,
            *[make_fact(3, 3, used_mb=None)] * 2,
        ],
    )
    backfill.run_backfill(Fleet.open(spark, fleet_dir), tmp_path / "history")
    expected = [
        (FIRST_SNAPSHOT_DATE, "KC1", suffix, 1.0, 0.0, "A", "Gold")
        for suffix in (None, "")
    ]
    history_df = Store(spark, tmp_path / "history").read(backfill.HISTORY_TABLE)
    assert_rows_equal(
        history_df, [*expected, (FIRST_SNAPSHOT_DATE, None, None, 1.0, None, None, "")]
    )


def test_history_job_overwrites_table(fleet, tmp_path):
    assert history.run_history_job(fleet, tmp_path).count() > 0
    history.run_history_job(with_empty_tables(fleet, "chargeback_fact"), tmp_path)
    assert_rows_equal(Store(fleet.spark, tmp_path).read(history.ALLOCATIONS_TABLE), [])


def test_merge_is_order_independent_idempotent_and_atomic(
    spark, fleet, messy_fleet, tmp_path
):
    store = Store(spark, tmp_path)
    dates = fleet["date_dimension"]
    early_batch, late_batch = (
        fleet["chargeback_fact"].filter(f"loadedat {operator} '2024-01-28'")
        for operator in ("<", ">=")
    )
    for batch in (late_batch, early_batch, late_batch):
        current.merge_load(batch, dates, store)
    with pytest.raises(Exception, match="read failed"):
        current.merge_load(
            early_batch.withColumn("usedcapacitymb", raise_error("read failed")),
            dates,
            store,
        )
    assert_matches_sql(
        store.read(current.CURRENT_TABLE),
        load_definition("storage_current_merge"),
        messy_fleet,
    )


def test_merge_job_supports_incremental_loads(fleet, messy_fleet, tmp_path):
    since = timestamp_at(5)
    facts = fleet["chargeback_fact"]
    recent_df = current.run_merge_job(fleet, tmp_path, batches=1, since=since.date())
    assert (
        min(loaded_at for (loaded_at,) in collect_rows(recent_df.select("loadedat")))
        >= since
    )

    older_fleet = fleet.with_tables(
        chargeback_fact=facts.filter(col("loadedat") < since)
    )
    merged_df = current.run_merge_job(older_fleet, tmp_path, batches=1)
    assert_matches_sql(merged_df, load_definition("storage_current_merge"), messy_fleet)
