"""Backfill job: write the cluster storage report for past snapshots to a history table partitioned by day."""

from datetime import date

from pyspark.sql.functions import col

from fleetgauge.fleet import Fleet
from fleetgauge.functions.dates import day_literal
from fleetgauge.plans.storage.report import cluster_storage
from fleetgauge.sinks.store import Store, Table
from fleetgauge.workspace import materialize

HISTORY_TABLE = Table(
    "cluster_storage_history",
    "snapshot_day date, Cluster string, extra string, AllocatedTB double, UsedTB double, Array string, Tier string",
    partition_by="snapshot_day",
)

DAYS_PER_COMMIT = 16

# Label key for an incomplete run's checkpoint: its date range and last committed day.
_CHECKPOINT_KEY = "backfill"


def run_backfill(
    fleet: Fleet,
    output_dir: str,
    first_day: date = date.min,
    last_day: date = date.max,
    days_per_commit: int = DAYS_PER_COMMIT,
    max_commits: int | None = None,
) -> list[date]:
    """Overwrite the history partitions in the date range using the current host mapping. Return the days written.

    Days are committed in atomic batches, and other partitions are unchanged. If the previous run over the
    same range did not finish, this run resumes after its last commit. ``max_commits`` stops a run early,
    so a long backfill can be spread over several maintenance windows.
    """
    store = Store(fleet.spark, output_dir)
    date_range = [first_day.isoformat(), last_day.isoformat()]
    days = list_snapshot_days(fleet, first_day, last_day)
    checkpoint = store.snapshot().labels.get(_CHECKPOINT_KEY)
    if checkpoint and checkpoint["range"] == date_range:
        days = [day for day in days if day.isoformat() > checkpoint["done"]] or days

    batches = [
        days[start : start + days_per_commit]
        for start in range(0, len(days), days_per_commit)
    ]
    hosts = materialize(fleet.clustered_hosts.select("hosttk", "cluster_name"))
    for batch in batches[:max_commits]:
        snapshots = fleet.warehouse.snapshots(
            col("fulldate").isin(*map(day_literal, batch))
        )
        with store.transaction() as txn:
            txn.replace(
                HISTORY_TABLE,
                cluster_storage(snapshots, hosts, fleet.policy, by_day=True),
                batch,
            )
            is_last_batch = batch is batches[-1]
            txn.labels[_CHECKPOINT_KEY] = (
                None
                if is_last_batch
                else {"range": date_range, "done": batch[-1].isoformat()}
            )
    return [day for batch in batches[:max_commits] for day in batch]


def list_snapshot_days(
    fleet: Fleet, first_day: date = date.min, last_day: date = date.max
) -> list[date]:
    """Return the sorted, distinct snapshot dates in the inclusive range."""
    dates_in_range = fleet["date_dimension"].filter(
        col("fulldate").between(day_literal(first_day), day_literal(last_day))
    )
    return sorted(
        day for (day,) in dates_in_range.select("fulldate").distinct().collect()
    )
