"""Trial runs of the jobs. Each runs end to end, publishes to a scratch path and returns its main table."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from fleetgauge.fleet import Fleet
from fleetgauge.functions.dates import TRIAL_DATE
from fleetgauge.functions.numbers import blank_to_null
from fleetgauge.jobs import backfill, compute, current, daily, history, lake, storage
from fleetgauge.operators.joins import union_by_name
from fleetgauge.plans.compute.feed import explode_validation_errors
from fleetgauge.schemas import HOST_FILE_SCHEMA, VM_FILE_SCHEMA
from fleetgauge.sinks.delimited import read_csv
from fleetgauge.sinks.reload import StoreTarget
from fleetgauge.sinks.store import Store, Table
from fleetgauge.sources.lake import parse_files
from fleetgauge.workspace import make_scratch_path


def cluster_capacity_report(
    spark: SparkSession, sources: str, run_date: date = TRIAL_DATE
) -> DataFrame:
    """Return the compute job's report of each cluster's size, hardware, spare hosts, location and tags."""
    snapshot = compute.run_compute_job(
        Fleet.open(spark, sources), make_scratch_path(spark, "compute"), run_date
    )
    return snapshot.read(compute.REPORT)


def published_row_counts(spark: SparkSession, sources: str) -> DataFrame:
    """Return the row count of each table published by the compute job."""
    snapshot = compute.run_compute_job(
        Fleet.open(spark, sources), make_scratch_path(spark, "compute")
    )
    row_count = count("*").alias("row_count")
    return union_by_name(
        *(
            snapshot.read(name).agg(lit(name).alias("table_name"), row_count)
            for name in snapshot.names()
        )
    )


def capacity_feed_clean(spark: SparkSession, sources: str) -> DataFrame:
    """Return the capacity feed with typed metrics in GiB and cluster names split into their components."""
    return compute.run_feed_job(
        Fleet.open(spark, sources), make_scratch_path(spark, "feed")
    ).read(compute.FEED_TABLE)


def capacity_feed_rejects(spark: SparkSession, sources: str) -> DataFrame:
    """Return one row per validation error for feed rows quarantined due to an invalid name or metric."""
    with Store(spark, make_scratch_path(spark, "quarantine")).transaction() as txn:
        quarantined_df = compute.quarantine_feed(Fleet.open(spark, sources), txn)
    return explode_validation_errors(quarantined_df)


def cluster_tags_report(spark: SparkSession, sources: str) -> DataFrame:
    """Export each tagged cluster's fault-zone and operating-system tags as CSV and return them."""
    with Store(spark, make_scratch_path(spark, "tags")).transaction() as txn:
        return compute.export_tags(Fleet.open(spark, sources), txn)


def exported_tags(spark: SparkSession, sources: str) -> DataFrame:
    """Export the tags and read them back from the CSV files."""
    with Store(spark, make_scratch_path(spark, "tags")).transaction() as txn:
        compute.export_tags(Fleet.open(spark, sources), txn)
    return txn.read(compute.TAGS_TABLE)


def cluster_storage_report(
    spark: SparkSession, sources: str, run_date: date = TRIAL_DATE
) -> DataFrame:
    """Return the storage job's report of each cluster's arrays, tiers and capacity."""
    fleet = Fleet.open(spark, sources)
    return storage.run_storage_job(
        fleet,
        make_scratch_path(spark, "staging"),
        _create_scratch_target(spark),
        run_date,
    )


def reloaded_storage_table(
    spark: SparkSession, sources: str, run_date: date = TRIAL_DATE
) -> DataFrame:
    """Return the reporting table after the storage job has reloaded it from the staged CSV files."""
    target = _create_scratch_target(spark)
    storage.run_storage_job(
        Fleet.open(spark, sources),
        make_scratch_path(spark, "staging"),
        target,
        run_date,
    )
    return target.store.read(target.name)


def publish_current_reports(
    spark: SparkSession, sources: str, run_date: date = TRIAL_DATE
) -> DataFrame:
    """Run the daily job for two consecutive days and return row counts by dataset, cluster and run date.

    The output files are read directly, as an external consumer would read them.
    """
    fleet = Fleet.open(spark, sources)
    output_path = make_scratch_path(spark, "daily")
    for day in (run_date - timedelta(days=1), run_date):
        daily.run_daily_job(fleet, output_path, day)

    def read_published(table: Table) -> DataFrame:
        path = f"{output_path}/{table.name}"
        df = (
            read_csv(spark, [path])
            if table.file_format == "csv"
            else spark.read.parquet(path)
        )
        date_cols = [column for column in df.columns if column == "date_update"]
        return df.select(
            lit(table.name).alias("dataset"),
            blank_to_null("Cluster").alias("Cluster"),
            *date_cols,
        )

    published_df = union_by_name(*map(read_published, daily.DATASETS))
    return published_df.groupBy("dataset", "Cluster", "date_update").agg(
        count("*").alias("row_count")
    )


def cluster_storage_backfill(spark: SparkSession, sources: str) -> DataFrame:
    """Return the storage report for every snapshot, from a backfill that stops halfway and is resumed."""
    fleet = Fleet.open(spark, sources)
    output_path = make_scratch_path(spark, "backfill")
    days_per_commit = max((len(backfill.list_snapshot_days(fleet)) + 1) // 2, 1)
    backfill.run_backfill(
        fleet, output_path, days_per_commit=days_per_commit, max_commits=1
    )
    backfill.run_backfill(fleet, output_path, days_per_commit=days_per_commit)
    return Store(spark, output_path).read(backfill.HISTORY_TABLE)


def storage_allocation_history(spark: SparkSession, sources: str) -> DataFrame:
    """Return the daily snapshots collapsed into allocations with validity intervals."""
    return history.run_history_job(
        Fleet.open(spark, sources), make_scratch_path(spark, "history")
    )


def storage_current_merge(spark: SparkSession, sources: str) -> DataFrame:
    """Merge the fact loads in order and return the latest metrics per host and array."""
    return current.run_merge_job(
        Fleet.open(spark, sources), make_scratch_path(spark, "current")
    )


def scan_tsv(spark: SparkSession, sources: str) -> DataFrame:
    """Import the lake's TSV host lists and return them as typed rows."""
    return _import_and_read(spark, sources, "tsv", HOST_FILE_SCHEMA)


def scan_csv(spark: SparkSession, sources: str) -> DataFrame:
    """Import the lake's CSV VM lists and return them as typed rows."""
    return _import_and_read(spark, sources, "csv", VM_FILE_SCHEMA)


def _create_scratch_target(spark: SparkSession) -> StoreTarget:
    return StoreTarget(
        Store(spark, make_scratch_path(spark, "reporting")), storage.REPORT_NAME
    )


def _import_and_read(
    spark: SparkSession, sources: str, file_format: str, schema: StructType
) -> DataFrame:
    parse_result = parse_files(
        Fleet.open(spark, sources)["lake_files"], file_format, schema
    )
    return lake.run_lake_import(parse_result, make_scratch_path(spark, "lake")).read(
        lake.ROWS_TABLE
    )
