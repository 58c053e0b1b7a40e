"""Intermediate stages of the compute report, for debugging missing clusters and incorrect metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from fleetgauge.fleet import Fleet
from fleetgauge.functions.dates import COMPUTE_DATE_FORMAT, TRIAL_DATE, format_run_date
from fleetgauge.functions.names import base_name, name_prefix, name_suffix, cluster_site
from fleetgauge.functions.predicates import all_not_null
from fleetgauge.functions.units import headroom_ratio, spare_hosts
from fleetgauge.operators.grouping import distinct_non_null, count_by_key
from fleetgauge.plans.compute import feed, inventory, report, tags
from fleetgauge.plans.compute.feed import MEMORY_GB
from fleetgauge.plans.compute.inventory import (
    CONFIG_COLUMNS,
    MODE_COLUMNS,
    REPORT_COLUMN_NAMES,
)
from fleetgauge.sources.stored import run_extract


def hosts_under_report_names(spark: SparkSession, sources: str) -> DataFrame:
    """Return the host table with its columns renamed to match the reports."""
    return Fleet.open(spark, sources)["host_hw"].withColumnsRenamed(REPORT_COLUMN_NAMES)


def hosts_in_scope(spark: SparkSession, sources: str) -> DataFrame:
    """Return host rows whose cluster name is non-null and contains no exclusion marker."""
    fleet = Fleet.open(spark, sources)
    return inventory.filter_hosts_in_scope(fleet["host_hw"], fleet.policy)


def hosts_not_excluded(spark: SparkSession, sources: str) -> DataFrame:
    """Return host rows that pass the base name exclusion filter."""
    fleet = Fleet.open(spark, sources)
    return inventory.drop_excluded_clusters(fleet["host_hw"], fleet.policy)


def cluster_name_parts(spark: SparkSession, sources: str) -> DataFrame:
    """Split each inventory cluster name into its base name and suffix."""
    clusters = Fleet.open(spark, sources)["host_hw"].select("cluster").distinct()
    return clusters.withColumns(
        {"base_name": base_name("cluster"), "extra": name_suffix("cluster")}
    )


def active_vm_records(spark: SparkSession, sources: str) -> DataFrame:
    """Return the VM records flagged as active."""
    return inventory.active_vms(Fleet.open(spark, sources)["vm_inv"])


def vm_placements(spark: SparkSession, sources: str) -> DataFrame:
    """Join active VM records to their in-scope host rows."""
    fleet = Fleet.open(spark, sources)
    return inventory.join_vms_to_hosts(fleet["host_hw"], fleet["vm_inv"], fleet.policy)


def unique_vms(spark: SparkSession, sources: str) -> DataFrame:
    """Return VM placements after dropping every row with a duplicated VM UUID."""
    fleet = Fleet.open(spark, sources)
    return inventory.get_unique_vms(fleet["host_hw"], fleet["vm_inv"], fleet.policy)


def vms_per_cluster(spark: SparkSession, sources: str) -> DataFrame:
    """Count the VMs with a unique, non-null UUID in each cluster."""
    return _load_cluster_totals(spark, sources).select("cluster", "vm_count")


def hosts_per_cluster(spark: SparkSession, sources: str) -> DataFrame:
    """Count the hosts with at least one unique VM in each cluster."""
    return _load_cluster_totals(spark, sources).select("cluster", "host_count")


def hosts_per_mode(spark: SparkSession, sources: str) -> DataFrame:
    """Count occupied hosts per cluster, vCenter and EVC mode, excluding null keys."""
    return count_by_key(
        Fleet.open(spark, sources).occupied_hosts, ["cluster", *MODE_COLUMNS], "hosts"
    )


def cluster_configs(spark: SparkSession, sources: str) -> DataFrame:
    """Return the complete hardware configurations in each cluster, without host counts."""
    return inventory.count_hosts_per_config(
        Fleet.open(spark, sources).occupied_hosts
    ).drop("Count")


def configs_by_power(spark: SparkSession, sources: str) -> DataFrame:
    """Sort configurations by CPU model and memory descending, the order used to select a representative."""
    return cluster_configs(spark, sources).orderBy(
        desc("CPUModel"), desc("MemorySize"), "Model", "Cluster"
    )


def configs_per_cluster(spark: SparkSession, sources: str) -> DataFrame:
    """Count the complete configurations in each cluster; 1 means uniform hardware."""
    return (
        _load_cluster_totals(spark, sources)
        .select("cluster", "cluster_audit")
        .filter(all_not_null("cluster_audit"))
    )


def representative_hardware(spark: SparkSession, sources: str) -> DataFrame:
    """Return the representative configuration that the audit uses for each cluster."""
    return (
        _load_cluster_totals(spark, sources)
        .select("cluster", *CONFIG_COLUMNS)
        .filter(all_not_null(*CONFIG_COLUMNS))
    )


def cluster_metrics(spark: SparkSession, sources: str) -> DataFrame:
    """Return the audit metrics before names are split and excluded clusters are dropped."""
    return inventory.compute_cluster_metrics(Fleet.open(spark, sources).occupied_hosts)


def clusters_by_base_name(spark: SparkSession, sources: str) -> DataFrame:
    """Return the distinct audited clusters, sorted by base name and then full name."""
    return inventory.get_audited_clusters(Fleet.open(spark, sources).audit).orderBy(
        "Cluster", "cluster_name"
    )


def feed_as_exported(spark: SparkSession, sources: str) -> DataFrame:
    """Return the raw capacity feed as six string columns."""
    return Fleet.open(spark, sources)["capacity_feed"]


def feed_without_blanks(spark: SparkSession, sources: str) -> DataFrame:
    """Return the feed with empty strings replaced by null."""
    return feed.nullify_blanks(feed_as_exported(spark, sources))


def feed_with_numbers(spark: SparkSession, sources: str) -> DataFrame:
    """Return the feed with its metrics cast to numeric types, before conversion from bytes."""
    return feed.cast_metrics(feed_as_exported(spark, sources))


def reported_metrics(spark: SparkSession, sources: str) -> DataFrame:
    """Select the report columns from the cleaned feed."""
    return report.select_report_metrics(Fleet.open(spark, sources).feed)


def dated_metrics(
    spark: SparkSession, sources: str, run_date: date = TRIAL_DATE
) -> DataFrame:
    """Return the feed's report columns plus location and run date, neither of which needs the inventory."""
    fleet = Fleet.open(spark, sources)
    location = cluster_site("Cluster", fleet.policy.sites).alias("Location")
    return report.select_report_metrics(fleet.feed).select(
        "*", location, format_run_date(run_date, COMPUTE_DATE_FORMAT)
    )


def base_name_prefixes(spark: SparkSession, sources: str) -> DataFrame:
    """Extract the two-letter prefix of each base name in the feed."""
    return distinct_non_null(Fleet.open(spark, sources).feed, "Cluster").withColumn(
        "prefix", name_prefix("Cluster")
    )


def base_name_locations(spark: SparkSession, sources: str) -> DataFrame:
    """Map each base name in the feed to its location."""
    fleet = Fleet.open(spark, sources)
    return (
        fleet.feed.select("Cluster")
        .distinct()
        .withColumn("Location", cluster_site("Cluster", fleet.policy.sites))
    )


def feed_with_audit(spark: SparkSession, sources: str) -> DataFrame:
    """Join the feed to the audit on base name, keeping all feed rows."""
    fleet = Fleet.open(spark, sources)
    return report.feed_with_audit(fleet.feed, fleet.audit)


def memory_headroom(spark: SparkSession, sources: str) -> DataFrame:
    """Compute headroom as allocable memory divided by the memory of the cluster's representative host."""
    memory = feed_with_audit(spark, sources).select(
        "Cluster", "extra", MEMORY_GB, "MemorySize"
    )
    return memory.withColumn("headroom", headroom_ratio(MEMORY_GB, "MemorySize"))


def whole_spare_hosts(spark: SparkSession, sources: str) -> DataFrame:
    """Round the memory headroom down to a whole number of hosts."""
    return memory_headroom(spark, sources).withColumn(
        "extra_hosts", spare_hosts(MEMORY_GB, "MemorySize")
    )


def cluster_tag_assignments(spark: SparkSession, sources: str) -> DataFrame:
    """Return the tag assignments for cluster entities."""
    return tags.filter_cluster_assignments(Fleet.open(spark, sources)["tag_assignment"])


def tag_matrix(spark: SparkSession, sources: str) -> DataFrame:
    """Pivot the cluster tags to one row per cluster."""
    return tags.build_tag_matrix(Fleet.open(spark, sources)["tag_assignment"])


def tag_extract(spark: SparkSession, sources: str) -> DataFrame:
    """Run the stored tag pivot query on the inventory source, using the source's collation."""
    return run_extract(
        Fleet.open(spark, sources).source("inventory"), "tagged_clusters"
    )


def feed_with_tags(spark: SparkSession, sources: str) -> DataFrame:
    """Join the feed to the tags on base name, keeping all feed rows."""
    fleet = Fleet.open(spark, sources)
    return report.with_tags(report.select_report_metrics(fleet.feed), fleet.tags)


def _load_cluster_totals(spark: SparkSession, sources: str) -> DataFrame:
    return inventory.compute_cluster_totals(Fleet.open(spark, sources).occupied_hosts)
