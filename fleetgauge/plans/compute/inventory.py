"""The cluster audit: size and hardware uniformity from the host and VM inventory.

The audit includes only VMs with a unique UUID, and only hosts that run such VMs. The VM table is much larger
than the host table, so it is aggregated to one row per host before the hardware columns are joined.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    struct,
    when,
    xxhash64,
)

from fleetgauge.functions.names import base_name, name_suffix, build_cluster_name
from fleetgauge.functions.predicates import (
    all_not_null,
    contains_none,
    is_set,
    is_null_or_not_in,
)
from fleetgauge.operators.grouping import (
    distinct_non_null,
    drop_non_unique_keys,
    count_by_key,
)
from fleetgauge.operators.joins import lookup
from fleetgauge.policy import DEFAULT_POLICY, Policy

# Columns that define a host's hardware configuration, and columns that distinguish a cluster's audit rows.
CONFIG_COLUMNS = ("model", "cpumodel", "memorysize")
MODE_COLUMNS = ("vcenter", "evcmodecluster")

# A 128-bit hash of the host name. Spark can hash-aggregate numeric values, but string values force a sort aggregate.
_HOST_ID_COLUMNS = ["host_high", "host_low"]

# Maps inventory column names to report column names.
REPORT_COLUMN_NAMES = {
    "cluster": "Cluster",
    "fullname": "FullName",
    "model": "Model",
    "cpumodel": "CPUModel",
    "memorysize": "MemorySize",
    "vmuuid": "VMUuid",
    "evcmodecluster": "EVC",
}


def filter_hosts_in_scope(
    hosts: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Keep host rows whose cluster name is not null and contains none of the excluded substrings."""
    return hosts.filter(
        contains_none("cluster", policy.excluded_cluster_marks, policy.ignore_case)
    )


def drop_excluded_clusters(df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Drop rows whose ``cluster`` has an excluded base name."""
    return df.filter(
        is_null_or_not_in(base_name("cluster"), policy.excluded_base_names)
    )


def active_vms(vms: DataFrame) -> DataFrame:
    """Return ``vmuuid`` and the host's ``fullname`` for every active VM record, including duplicates."""
    return vms.filter(is_set("isactive")).select(
        "vmuuid", col("esxihost").alias("fullname")
    )


def count_vms_per_host(vms: DataFrame) -> DataFrame:
    """Count distinct active VMs per host. Hosts with no active VM records are omitted."""
    return (
        active_vms(vms)
        .groupBy("fullname")
        .agg(count_distinct("vmuuid").alias("active_vms"))
    )


def resolve_host_clusters(hosts: DataFrame) -> DataFrame:
    """Return one ``cluster_name`` per host, taking the minimum if the host is listed in several clusters."""
    valid_hosts = hosts.filter(all_not_null("fullname", "cluster"))
    return valid_hosts.groupBy("fullname").agg(F.min("cluster").alias("cluster_name"))


def join_vms_to_hosts(
    hosts: DataFrame, vms: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Join each active VM record to every in-scope row for its host."""
    joined = lookup(active_vms(vms), filter_hosts_in_scope(hosts, policy), "fullname")
    return joined.select(
        "vcenter", "cluster", "fullname", *CONFIG_COLUMNS, "vmuuid", "evcmodecluster"
    )


def get_unique_vms(
    hosts: DataFrame, vms: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return ``vmuuid`` and ``fullname`` for active, in-scope VM placements whose UUID occurs exactly once."""
    in_scope_hosts = filter_hosts_in_scope(hosts, policy)
    return lookup(
        _get_unique_vm_records(in_scope_hosts, vms),
        _get_hosts_listed_once(in_scope_hosts),
        _HOST_ID_COLUMNS,
    ).select("vmuuid", "host.fullname")


def occupied_hosts(
    hosts: DataFrame, vms: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return one row per host included in the audit, with its ``vm_count``."""
    in_scope_hosts = filter_hosts_in_scope(hosts, policy)
    non_null_uuid_count = F.sum(isnotnull("vmuuid").cast("bigint"))
    vm_counts = (
        _get_unique_vm_records(in_scope_hosts, vms)
        .groupBy(*_HOST_ID_COLUMNS)
        .agg(non_null_uuid_count.alias("vm_count"))
    )
    # The filter prevents vm_count from being pruned from any downstream plan, so they all reuse one scan of the VMs.
    return (
        _get_hosts_listed_once(in_scope_hosts)
        .join(vm_counts.filter(all_not_null("vm_count")), _HOST_ID_COLUMNS)
        .select("host.*", "vm_count")
    )


def _get_unique_vm_records(hosts: DataFrame, vms: DataFrame) -> DataFrame:
    """Return the active VM records on ``hosts`` whose UUID is unique among those records."""
    host_ids = _key_by_host_id(hosts).distinct()
    return drop_non_unique_keys(
        lookup(
            _key_by_host_id(active_vms(vms), "vmuuid"),
            host_ids,
            _HOST_ID_COLUMNS,
            "semi",
        ),
        ["vmuuid"],
    )


def _get_hosts_listed_once(hosts: DataFrame) -> DataFrame:
    """Return a ``host`` struct for each host listed once. A duplicate host row makes all of its VMs non-unique."""
    return drop_non_unique_keys(
        _key_by_host_id(hosts, struct("*").alias("host")), _HOST_ID_COLUMNS
    )


def _key_by_host_id(df: DataFrame, *columns: Column | str) -> DataFrame:
    hash_columns = (
        xxhash64(lit(id_column), "fullname").alias(id_column)
        for id_column in _HOST_ID_COLUMNS
    )
    return df.filter(all_not_null("fullname")).select(*hash_columns, *columns)


def count_hosts_per_config(audited_hosts: DataFrame) -> DataFrame:
    """Count hosts per cluster and complete hardware configuration, as ``Count``."""
    return count_by_key(
        audited_hosts, ["cluster", *CONFIG_COLUMNS], "Count"
    ).withColumnsRenamed(REPORT_COLUMN_NAMES)


def compute_cluster_totals(audited_hosts: DataFrame) -> DataFrame:
    """Compute each cluster's host, VM and configuration counts, and its representative configuration.

    ``cluster_audit`` counts complete configurations, so 1 means uniform hardware. The representative has the
    lexicographically greatest CPU model, then the most memory, then the smallest model. Both are null if the
    cluster has no complete configuration.
    """
    by_config = audited_hosts.groupBy("cluster", *CONFIG_COLUMNS).agg(
        count("*").alias("host_count"), F.sum("vm_count").alias("vm_count")
    )
    count_aggs = [F.sum(column).alias(column) for column in ("host_count", "vm_count")]
    by_cpu_and_memory = by_config.groupBy("cluster", "cpumodel", "memorysize").agg(
        *count_aggs, count("model").alias("models"), F.min("model").alias("model")
    )
    is_complete = all_not_null(*CONFIG_COLUMNS)
    by_cluster = by_cpu_and_memory.groupBy("cluster").agg(
        *count_aggs,
        F.sum(when(is_complete, col("models"))).alias("cluster_audit"),
        F.max(when(is_complete, struct("cpumodel", "memorysize", "model"))).alias(
            "representative"
        ),
    )
    hardware_columns = (f"representative.{column}" for column in CONFIG_COLUMNS)
    return by_cluster.select(
        "cluster", "host_count", "vm_count", "cluster_audit", *hardware_columns
    )


def compute_cluster_metrics(audited_hosts: DataFrame) -> DataFrame:
    """Return cluster-wide totals, repeated for each of the cluster's vCenter and EVC mode combinations."""
    return distinct_non_null(audited_hosts, "cluster", *MODE_COLUMNS).join(
        compute_cluster_totals(audited_hosts), "cluster"
    )


def cluster_audit(
    hosts: DataFrame, vms: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Build the unsorted audit. Excluded clusters are dropped last, so their VMs still count as duplicates."""
    metrics = drop_excluded_clusters(
        compute_cluster_metrics(occupied_hosts(hosts, vms, policy)), policy
    )
    return metrics.withColumnsRenamed(REPORT_COLUMN_NAMES).select(
        "vcenter",
        base_name("Cluster").alias("Cluster"),
        "cluster_audit",
        name_suffix("Cluster").alias("extra"),
        "Model",
        "CPUModel",
        "MemorySize",
        "host_count",
        "vm_count",
        "EVC",
    )


def sort_for_report(audit: DataFrame) -> DataFrame:
    """Sort the audit by base name. The tiebreaker columns let a skewed base name span partitions."""
    return audit.orderBy("Cluster", "extra", "vcenter", "EVC")


def get_audited_clusters(audit: DataFrame) -> DataFrame:
    """Deduplicate the audit to one row per cluster, keyed by its raw ``cluster_name``."""
    metric_columns = ("cluster_audit", "MemorySize", "host_count", "vm_count")
    return audit.select(
        build_cluster_name().alias("cluster_name"), "Cluster", *metric_columns
    ).distinct()
