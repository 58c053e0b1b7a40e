"""Daily job that publishes the compute and storage datasets to fixed paths derived from their names."""

from datetime import date

from fleetgauge.fleet import Fleet
from fleetgauge.plans.compute.inventory import sort_for_report
from fleetgauge.plans.compute.report import capacity_report
from fleetgauge.plans.storage.report import with_run_date
from fleetgauge.sinks.fixed import publish_at_fixed_paths
from fleetgauge.sinks.store import Table
from fleetgauge.workspace import materialize_all

CAPACITY_TABLE = Table("cluster_capacity_report")
AUDIT_TABLE = Table("cluster_audit_report")
FEED_TABLE = Table("capacity_feed_clean")
TAGS_TABLE = Table("cluster_tags_report", file_format="csv")
STORAGE_TABLE = Table("cluster_storage_report", file_format="csv")
DATASETS = (CAPACITY_TABLE, AUDIT_TABLE, FEED_TABLE, TAGS_TABLE, STORAGE_TABLE)


def run_daily_job(fleet: Fleet, output_path: str, run_date: date | None = None) -> None:
    """Overwrite the five datasets in ``output_path``.

    The capacity and storage reports share the same run date, which defaults to today.
    """
    run_date = run_date or date.today()
    audit_df, feed_df, tags_df = materialize_all(fleet.audit, fleet.feed, fleet.tags)
    datasets = {
        CAPACITY_TABLE: capacity_report(
            feed_df, audit_df, tags_df, run_date, fleet.policy
        ),
        AUDIT_TABLE: sort_for_report(audit_df),
        FEED_TABLE: feed_df,
        TAGS_TABLE: tags_df,
        STORAGE_TABLE: with_run_date(fleet.cluster_storage, run_date),
    }
    publish_at_fixed_paths(fleet.spark, output_path, datasets)
