"""History job that collapses daily snapshots into allocations with validity intervals."""

from pyspark.sql import DataFrame

from fleetgauge.fleet import Fleet
from fleetgauge.plans.history.allocations import build_allocation_history
from fleetgauge.sinks.store import Store, Table

ALLOCATIONS_TABLE = Table("allocation_history")


def run_history_job(fleet: Fleet, output_path: str) -> DataFrame:
    """Overwrite the allocation history table in ``output_path`` and return it."""
    with Store(fleet.spark, output_path).transaction() as txn:
        return txn.replace(
            ALLOCATIONS_TABLE,
            build_allocation_history(fleet["chargeback_fact"], fleet["date_dimension"]),
        )
