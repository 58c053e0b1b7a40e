"""Storage job that stages the cluster storage report as CSV, then reloads the reporting table from it."""

from datetime import date

from pyspark.sql import DataFrame

from fleetgauge.fleet import Fleet
from fleetgauge.functions.dates import STORAGE_SPARK_DATE_FORMAT
from fleetgauge.plans.storage.report import with_run_date
from fleetgauge.sinks.reload import Target, reload_from_csv
from fleetgauge.sinks.store import Store, Table
from fleetgauge.workspace import materialize

REPORT_NAME = "cluster_storage"
STAGING_TABLE = Table("staged_cluster_storage", file_format="csv")


def run_storage_job(
    fleet: Fleet, staging_path: str, target: Target, run_date: date | None = None
) -> DataFrame:
    """Stage and load the report. Return its rows as they were before staging converted blanks to nulls."""
    report_df = materialize(
        with_run_date(fleet.cluster_storage, run_date or date.today())
    )
    staging_store = Store(fleet.spark, staging_path)
    stage_report(report_df, staging_store)
    load_staged_report(staging_store, target)
    return report_df


def stage_report(report_df: DataFrame, staging_store: Store) -> None:
    """Overwrite the staged CSV files with the report."""
    with staging_store.transaction() as txn:
        txn.replace(STAGING_TABLE, report_df)


def load_staged_report(staging_store: Store, target: Target) -> None:
    """Overwrite the target with the staged rows. This step can be retried on its own after a failed load."""
    snapshot = staging_store.snapshot()
    paths = snapshot.folders(STAGING_TABLE.name)
    schema = snapshot.schema(STAGING_TABLE.name)
    reload_from_csv(
        staging_store.spark, paths, schema, target, STORAGE_SPARK_DATE_FORMAT
    )
