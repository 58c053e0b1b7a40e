"""Blast radius of each storage array, and arrays that are mapped to only some of a cluster's hosts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    lower,
    posexplode,
    struct,
    when,
)

from fleetgauge.functions.names import short_host
from fleetgauge.functions.numbers import sum_or_zero
from fleetgauge.functions.predicates import all_not_null
from fleetgauge.operators.grouping import count_by_key
from fleetgauge.operators.joins import lookup, union_by_name
from fleetgauge.operators.ordered import with_next_row
from fleetgauge.plans.storage.report import get_cluster_hosts, get_host_arrays
from fleetgauge.workspace import materialize


def compute_blast_radius(host_map: DataFrame, host_storage: DataFrame) -> DataFrame:
    """Count the hosts, clusters and VMs on each array, and the stranded VMs whose host has no other array.

    Joining every VM to every array of its host would cause a row explosion on busy hosts. Instead, VMs are
    pre-aggregated by primary host (the one with the most arrays), and only those counts are joined to the arrays.
    """
    host_arrays = materialize(get_host_arrays(host_storage))
    vms = host_map.select(
        lower("server").alias("vm"), short_host("esxihost").alias("ESXiHost")
    )
    vm_hosts = lookup(
        vms.filter(all_not_null("vm")),
        count_by_key(host_arrays, ["ESXiHost"], "arrays"),
        "ESXiHost",
    )

    # Keep the name only for the few VMs that appear on multiple hosts; the rest are reduced to counts.
    primary_host = F.max(struct("arrays", "ESXiHost"))
    multi_host_vm = when(F.min("ESXiHost") != F.max("ESXiHost"), col("vm"))
    primary_hosts = (
        vm_hosts.groupBy("vm")
        .agg(primary_host.alias("main"), multi_host_vm.alias("roaming"))
        .select("main.*", "roaming")
    )
    primary_hosts = materialize(
        primary_hosts.groupBy(*primary_hosts.columns).agg(count("*").alias("vms"))
    )

    stranded_vms = when(isnull("roaming") & (col("arrays") == 1), col("vms"))
    vm_counts = primary_hosts.groupBy("ESXiHost").agg(
        F.sum("vms").alias("vms"), F.sum(stranded_vms).alias("stranded_vms")
    )
    clusters_by_array = lookup(
        host_arrays, get_cluster_hosts(host_map), "ESXiHost"
    ).groupBy("array_alias")
    counts = union_by_name(
        lookup(host_arrays, vm_counts, "ESXiHost", "left").withColumn("hosts", lit(1)),
        clusters_by_array.agg(count_distinct("cluster_name").alias("clusters")),
        _count_multi_host_vms(vm_hosts, primary_hosts, host_arrays),
    )
    totals = (
        sum_or_zero(column).alias(column)
        for column in ("hosts", "clusters", "vms", "stranded_vms")
    )
    return counts.groupBy("array_alias").agg(*totals)


def _count_multi_host_vms(
    vm_hosts: DataFrame, primary_hosts: DataFrame, host_arrays: DataFrame
) -> DataFrame:
    """Count multi-host VMs on arrays their primary host lacks, and as stranded where a host has only one array."""
    vm_primary_hosts = primary_hosts.select(
        col("roaming").alias("vm"), col("ESXiHost").alias("main_host")
    )
    is_stranded = col("arrays") == 1
    placements = (
        lookup(vm_hosts, vm_primary_hosts, "vm")
        .filter(is_stranded | (col("ESXiHost") != col("main_host")))
        .distinct()
    )
    vm_arrays = (
        lookup(placements, host_arrays, "ESXiHost")
        .groupBy("vm", col("main_host").alias("ESXiHost"), "array_alias")
        .agg(bool_or(is_stranded).cast("int").alias("stranded_vms"))
    )
    already_counted = host_arrays.withColumn("vms", lit(0))
    return lookup(
        vm_arrays, already_counted, ["ESXiHost", "array_alias"], "left"
    ).fillna({"vms": 1})


def find_partial_mappings(host_map: DataFrame, host_storage: DataFrame) -> DataFrame:
    """Return the arrays mapped to only some of a cluster's hosts, with the first unmapped host.

    Unmapped hosts are never enumerated. In name order, the first one is either the cluster's first host or
    immediately follows a mapped host, so only those candidates are checked.
    """
    host_arrays = materialize(get_host_arrays(host_storage))
    hosts_with_storage = host_arrays.select("ESXiHost").distinct()
    cluster_hosts = lookup(
        get_cluster_hosts(host_map).filter(all_not_null("cluster_name")),
        hosts_with_storage,
        "ESXiHost",
    )
    hosts_with_next = with_next_row(cluster_hosts, ["cluster_name"], ["ESXiHost"])
    cluster_stats = hosts_with_next.groupBy("cluster_name").agg(
        count("*").alias("cluster_hosts"), F.min("ESXiHost").alias("first_host")
    )

    link_keys = ["cluster_name", "array_alias"]
    candidates = (
        lookup(hosts_with_next, host_arrays, "ESXiHost")
        .select(
            *link_keys,
            posexplode(array("ESXiHost", "next.ESXiHost")).alias("step", "host")
        )
        .groupBy(*link_keys, "host")
        .agg((F.min("step") == 0).alias("sees"))
    )
    is_mapped, host = col("sees"), col("host")
    link_stats = candidates.groupBy(*link_keys).agg(
        count_if(is_mapped).alias("mapped_hosts"),
        F.min(host).alias("first_mapped"),
        F.min(when(~is_mapped, host)).alias("first_gap"),
    )
    first_missing = when(
        col("first_mapped") == col("first_host"), col("first_gap")
    ).otherwise(col("first_host"))
    partial_mappings = lookup(link_stats, cluster_stats, "cluster_name").filter(
        col("mapped_hosts") < col("cluster_hosts")
    )
    return partial_mappings.select(
        *link_keys,
        "cluster_hosts",
        "mapped_hosts",
        first_missing.alias("first_missing_host")
    )
