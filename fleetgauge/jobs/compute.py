"""Compute job: publish the capacity report and its supporting tables."""

import logging
from datetime import date

from pyspark.sql import DataFrame

from fleetgauge.fleet import Fleet
from fleetgauge.plans.compute.feed import find_invalid_rows
from fleetgauge.plans.compute.inventory import sort_for_report
from fleetgauge.plans.compute.report import capacity_report
from fleetgauge.sinks.store import Snapshot, Store, Table, Transaction
from fleetgauge.workspace import run_concurrently, materialize

REPORT = Table("capacity_report")
AUDIT_TABLE = Table("cluster_audit")
FEED_TABLE = Table("capacity_feed")
QUARANTINE_TABLE = Table("feed_quarantine")
TAGS_TABLE = Table("cluster_tags", file_format="csv")

log = logging.getLogger(__name__)


def run_compute_job(
    fleet: Fleet, output_dir: str, run_date: date | None = None
) -> Snapshot:
    """Overwrite the report, audit, cleaned feed, feed quarantine and tag export in ``output_dir`` in one commit."""
    with Store(fleet.spark, output_dir).transaction() as txn:
        audit, feed, tags, _ = run_concurrently(
            fleet.spark,
            lambda: txn.replace(AUDIT_TABLE, sort_for_report(fleet.audit)),
            lambda: txn.replace(FEED_TABLE, fleet.feed),
            lambda: export_tags(fleet, txn),
            lambda: quarantine_feed(fleet, txn),
        )
        txn.replace(
            REPORT,
            capacity_report(feed, audit, tags, run_date or date.today(), fleet.policy),
        )
    return txn


def run_feed_job(fleet: Fleet, output_dir: str) -> Snapshot:
    """Overwrite only the cleaned feed and its quarantine table."""
    with Store(fleet.spark, output_dir).transaction() as txn:
        run_concurrently(
            fleet.spark,
            lambda: txn.replace(FEED_TABLE, fleet.feed),
            lambda: quarantine_feed(fleet, txn),
        )
    return txn


def export_tags(fleet: Fleet, txn: Transaction) -> DataFrame:
    """Overwrite the cluster tags CSV. Unlike the CSV, the returned DataFrame distinguishes empty strings from nulls."""
    tags = materialize(fleet.tags)
    txn.replace(TAGS_TABLE, tags)
    return tags


def quarantine_feed(fleet: Fleet, txn: Transaction) -> DataFrame:
    """Overwrite the quarantine table with the full invalid feed rows and their failure reasons. Warn if any exist."""
    quarantined_df = txn.replace(
        QUARANTINE_TABLE, find_invalid_rows(fleet["capacity_feed"])
    )
    if count := quarantined_df.count():
        log.warning(
            "%d feed rows lack a name or hold a malformed number; see %s",
            count,
            QUARANTINE_TABLE.name,
        )
    return quarantined_df
