"""Registry of reports and streams. A report function takes a session and a settings file or directory path."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.jobs import queries as job_queries
from fleetgauge.plans.capacity import queries as capacity_queries
from fleetgauge.plans.compute import queries as compute_queries
from fleetgauge.plans.compute import steps as compute_steps
from fleetgauge.plans.history import queries as history_queries
from fleetgauge.plans.models import queries as model_queries
from fleetgauge.plans.quality import queries as quality_queries
from fleetgauge.plans.storage import queries as storage_queries
from fleetgauge.plans.storage import steps as storage_steps
from fleetgauge.plans.zones import queries as zone_queries
from fleetgauge.streaming import facts, feed, inventory, lake

ReportFunction = Callable[[SparkSession, str], DataFrame]

REPORT_MODULES = {
    "compute": compute_queries,
    "storage": storage_queries,
    "fault zones": zone_queries,
    "capacity": capacity_queries,
    "data quality": quality_queries,
    "history": history_queries,
    "models": model_queries,
    "trial runs": job_queries,
    "compute steps": compute_steps,
    "storage steps": storage_steps,
}

STREAMS = {
    "cluster_storage": facts.CLUSTER_STORAGE_JOB,
    "array_daily_totals": facts.ARRAY_DAILY_TOTALS_JOB,
    "load_sessions": facts.LOAD_SESSIONS_JOB,
    "feed_latest": feed.FEED_LATEST_JOB,
    "headroom_alerts": feed.HEADROOM_ALERTS_JOB,
    "cluster_vm_counts": inventory.CLUSTER_VM_COUNTS_JOB,
    "lake_ingest": lake.LAKE_INGEST_JOB,
}


def discover_reports(module: ModuleType) -> dict[str, ReportFunction]:
    """Return the public functions defined in a module, in definition order."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


REPORTS = {
    name: report
    for module in REPORT_MODULES.values()
    for name, report in discover_reports(module).items()
}
