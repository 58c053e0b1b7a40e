"""Incrementally maintain the audit's VM and host counts from the stream of VM records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, isnull, lit, struct, when

from fleetgauge.fleet import Fleet
from fleetgauge.operators.joins import lookup, union_by_name
from fleetgauge.plans.compute.inventory import active_vms, filter_hosts_in_scope
from fleetgauge.sinks.store import Table, Transaction, bucket_partition_expr
from fleetgauge.streaming.runner import StreamJob
from fleetgauge.workspace import materialize

_CLUSTER_PARTITION_EXPR = bucket_partition_expr("cluster_name")

VM_OCCURRENCES_TABLE = Table(
    "vm_sightings",
    "vmuuid string, copies bigint, place struct<cluster_name: string, fullname: string>",
    bucket_partition_expr("vmuuid"),
)
HOST_COUNTS_TABLE = Table(
    "host_vm_counts",
    "cluster_name string, fullname string, records bigint, vm_count bigint",
    _CLUSTER_PARTITION_EXPR,
)
CLUSTER_COUNTS_TABLE = Table(
    "cluster_vm_counts",
    "cluster_name string, vm_count bigint, host_count bigint",
    _CLUSTER_PARTITION_EXPR,
)


def update_counts(fleet: Fleet, change: Transaction) -> None:
    """Add the batch's unique VMs to the counts and retract previously counted VMs that are now duplicates.

    The VM occurrences table, by far the largest, is append-only, and reads are pruned to the batch's buckets.
    Deltas propagate from it to the host counts, and then to the cluster counts.
    """
    grouped_hosts = filter_hosts_in_scope(fleet["host_hw"], fleet.policy).groupBy(
        "fullname"
    )
    hosts = grouped_hosts.agg(
        count("*").alias("copies"), F.min("cluster").alias("cluster_name")
    )
    occurrences = lookup(active_vms(fleet["vm_inv"]), hosts, "fullname")
    placements = occurrences.withColumn("place", struct("cluster_name", "fullname"))

    batch_vms = materialize(_aggregate_by_vm_id(placements))
    existing_vms = change.read(
        VM_OCCURRENCES_TABLE, change.touched_by(VM_OCCURRENCES_TABLE, batch_vms)
    )
    change.append(VM_OCCURRENCES_TABLE, batch_vms)
    buckets = change.merge(
        HOST_COUNTS_TABLE,
        materialize(_aggregate_by_host(_compute_count_deltas(existing_vms, batch_vms))),
        _aggregate_by_host,
    )

    hosts_by_cluster = change.read(HOST_COUNTS_TABLE, buckets).groupBy("cluster_name")
    counts = hosts_by_cluster.agg(
        F.sum("vm_count").alias("vm_count"), count("*").alias("host_count")
    )
    change.replace(CLUSTER_COUNTS_TABLE, counts, buckets)


def _compute_count_deltas(existing_vms: DataFrame, batch_vms: DataFrame) -> DataFrame:
    """Return +1 for each new unique VM ID and -1 for each previously unique ID that is now duplicated."""
    matched_occurrences = lookup(
        existing_vms, batch_vms.select("vmuuid"), "vmuuid", "semi", match_nulls=True
    )
    matched_vms = materialize(_aggregate_by_vm_id(matched_occurrences))
    new_vms = lookup(
        batch_vms, matched_vms.select("vmuuid"), "vmuuid", "anti", match_nulls=True
    )
    deltas = union_by_name(
        new_vms.withColumn("records", lit(1)),
        matched_vms.withColumn("records", lit(-1)),
    )
    vm_count = when(isnull("vmuuid"), 0).otherwise(col("records"))
    return deltas.filter(col("copies") == 1).select(
        "place.*", "records", vm_count.alias("vm_count")
    )


def _aggregate_by_vm_id(occurrences: DataFrame) -> DataFrame:
    """Sum occurrences per VM ID. ``place`` is only used for IDs that occur once, so taking any value is safe."""
    return occurrences.groupBy("vmuuid").agg(
        F.sum("copies").alias("copies"), first("place").alias("place")
    )


def _aggregate_by_host(counts: DataFrame) -> DataFrame:
    """Sum counts or deltas per host. Drop hosts whose totals are zero, which also removes empty clusters."""
    sum_exprs = (F.sum(name).alias(name) for name in ("records", "vm_count"))
    hosts = counts.groupBy("cluster_name", "fullname").agg(*sum_exprs)
    return hosts.filter((col("records") != 0) | (col("vm_count") != 0))


CLUSTER_VM_COUNTS_JOB = StreamJob("vm_inv", update_counts, CLUSTER_COUNTS_TABLE)
