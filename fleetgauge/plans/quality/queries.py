"""Data quality reports for the source tables."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.fleet import Fleet
from fleetgauge.plans.quality import inventory, profile, reconcile, tags, warehouse

# Tables whose string columns the reports use as grouping and join keys.
PROFILED_TABLES = (
    "host_hw",
    "vm_inv",
    "vm_cluster",
    "tag_assignment",
    "capacity_feed",
    "host_dimension",
    "storage_dimension",
)


def duplicate_vm_audit(spark: SparkSession, sources: str) -> DataFrame:
    """List the VM identifiers that the audit drops as duplicates, and where the duplicates occur."""
    fleet = Fleet.open(spark, sources)
    return inventory.find_duplicate_vms(fleet["host_hw"], fleet["vm_inv"], fleet.policy)


def inventory_drop_reasons(spark: SparkSession, sources: str) -> DataFrame:
    """Count the VM records included in the audit, and the dropped records by reason."""
    fleet = Fleet.open(spark, sources)
    return inventory.classify_drop_reasons(
        fleet["host_hw"], fleet["vm_inv"], fleet.policy
    )


def idle_hosts(spark: SparkSession, sources: str) -> DataFrame:
    """Find hosts with no active VMs. Their capacity is missing from the audit."""
    fleet = Fleet.open(spark, sources)
    return inventory.idle_hosts(fleet["host_hw"], fleet["vm_inv"])


def cluster_mode_conflicts(spark: SparkSession, sources: str) -> DataFrame:
    """Find clusters that the audit would drop or duplicate because their vCenter or EVC mode is ambiguous."""
    return inventory.find_mode_conflicts(Fleet.open(spark, sources)["host_hw"])


def cluster_tag_audit(spark: SparkSession, sources: str) -> DataFrame:
    """Check for cluster tags that are missing, conflicting, misspelled or inconsistent with host tags."""
    fleet = Fleet.open(spark, sources)
    return tags.audit_cluster_tags(fleet["host_hw"], fleet["tag_assignment"])


def vm_os_mismatches(spark: SparkSession, sources: str) -> DataFrame:
    """Find VMs running in a cluster that is not reserved for their operating system."""
    fleet = Fleet.open(spark, sources)
    return tags.find_os_mismatches(fleet["vm_cluster"], fleet["tag_assignment"])


def cluster_source_reconcile(spark: SparkSession, sources: str) -> DataFrame:
    """Reconcile base names across sources to show where the compute report drops or duplicates clusters."""
    fleet = Fleet.open(spark, sources)
    return reconcile.reconcile_cluster_names(fleet.audit, fleet.feed, fleet.tags)


def host_source_reconcile(spark: SparkSession, sources: str) -> DataFrame:
    """Classify host names as matched, unmatched or ambiguous in the storage report's join."""
    fleet = Fleet.open(spark, sources)
    return reconcile.reconcile_host_names(fleet["vm_cluster"], fleet["host_dimension"])


def host_cluster_conflicts(spark: SparkSession, sources: str) -> DataFrame:
    """Find hosts that the host map and the hardware inventory assign to different clusters."""
    fleet = Fleet.open(spark, sources)
    return reconcile.find_misplaced_hosts(fleet["vm_cluster"], fleet["host_hw"])


def host_name_near_matches(spark: SparkSession, sources: str) -> DataFrame:
    """Find warehouse host names that are one edit away from an unmatched inventory host name."""
    fleet = Fleet.open(spark, sources)
    return reconcile.find_fuzzy_host_matches(
        fleet["vm_cluster"], fleet["host_dimension"]
    )


def storage_fact_checks(spark: SparkSession, sources: str) -> DataFrame:
    """Count orphaned foreign keys, invalid amounts, duplicate rows and late-arriving facts per snapshot."""
    return warehouse.run_fact_checks(Fleet.open(spark, sources).warehouse)


def excluded_storage_report(spark: SparkSession, sources: str) -> DataFrame:
    """Summarize the capacity excluded from the storage report, by array and reason."""
    fleet = Fleet.open(spark, sources)
    return warehouse.summarize_excluded_storage(fleet.latest_snapshot, fleet.policy)


def source_profile(spark: SparkSession, sources: str) -> DataFrame:
    """Profile nulls, blanks, padding and case variants in every string column that the reports depend on."""
    fleet = Fleet.open(spark, sources)
    return profile.profile_text_columns({name: fleet[name] for name in PROFILED_TABLES})
