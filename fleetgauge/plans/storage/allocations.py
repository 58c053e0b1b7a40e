"""VM storage allocations and how they compare with provisioned array capacity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    isnull,
    lit,
    lower,
    try_divide,
    when,
)

from fleetgauge.functions.names import short_host
from fleetgauge.functions.numbers import exact_sum, sum_or_zero
from fleetgauge.functions.predicates import all_not_null
from fleetgauge.functions.units import TB_DECIMALS
from fleetgauge.operators.fanout import join_many
from fleetgauge.operators.joins import lookup, union_by_name


def join_vm_allocations(host_map: DataFrame, vm_storage: DataFrame) -> DataFrame:
    """Left join each VM in the host map to its allocations. VMs with no allocation get null."""
    return join_many(
        _normalize_vm_names(host_map),
        [_select_allocations(vm_storage)],
        "Server",
        "left",
    )


def sum_allocations_by_host(host_map: DataFrame, vm_storage: DataFrame) -> DataFrame:
    """Sum the TB allocated to VMs per cluster and host.

    Allocations are pre-aggregated by VM name to avoid join fan-out when a name is duplicated on both sides.
    """
    vm_totals = (
        _select_allocations(vm_storage)
        .groupBy("Server")
        .agg(F.sum("VMAllocatedTB").alias("VMAllocatedTB"))
    )
    vms = lookup(
        _normalize_vm_names(host_map.filter(all_not_null("cluster", "esxihost"))),
        vm_totals,
        "Server",
        "left",
    )
    return vms.groupBy("Cluster", "ESXiHost").agg(
        sum_or_zero("VMAllocatedTB").alias("VMAllocatedTB")
    )


def compute_overcommit(
    host_allocations: DataFrame, host_storage: DataFrame
) -> DataFrame:
    """Compute each host's TB allocated to VMs, TB provisioned on arrays, and the ratio between them.

    Duplicate or restated volumes count once. If a host is missing from one input, that input's total is null.
    """
    volumes = host_storage.select(
        "ESXiHost", "Array", "AllocatedTB", lit(True).alias("is_volume")
    ).distinct()
    host_totals = (
        union_by_name(host_allocations, volumes)
        .filter(all_not_null("ESXiHost"))
        .groupBy(col("ESXiHost").alias("short_name"))
        .agg(
            F.sum("VMAllocatedTB").alias("vm_tb"),
            when(
                bool_or("is_volume"), exact_sum(col("AllocatedTB"), TB_DECIMALS)
            ).alias("array_tb"),
        )
    )
    return host_totals.withColumn("commit_ratio", try_divide("vm_tb", "array_tb"))


def find_orphaned_allocations(host_map: DataFrame, vm_storage: DataFrame) -> DataFrame:
    """Find allocations with no matching VM in the host map, summed per stored VM name.

    ``finding`` is ``wrong_case`` if the VM exists but its warehouse name is not lowercase. Otherwise it is
    ``unknown_vm``, and the space may be reclaimable.
    """
    vm_totals = vm_storage.groupBy("server").agg(
        count("*").alias("allocations"),
        sum_or_zero("vmallocatedtb").alias("allocated_tb"),
    )
    vms = host_map.select(
        lower("server").alias("lowered"), lit("wrong_case").alias("finding")
    ).distinct()
    joined = lookup(
        vm_totals.withColumn("lowered", lower("server")), vms, "lowered", "left"
    )
    unmatched = joined.filter(isnull("finding") | (col("server") != col("lowered")))
    return unmatched.drop("lowered").fillna({"finding": "unknown_vm"})


def _normalize_vm_names(host_map: DataFrame) -> DataFrame:
    """Lowercase the host map's VM names to match the warehouse, which already stores them in lowercase."""
    return host_map.select(
        col("cluster").alias("Cluster"),
        short_host("esxihost").alias("ESXiHost"),
        lower("server").alias("Server"),
    )


def _select_allocations(vm_storage: DataFrame) -> DataFrame:
    return vm_storage.select(
        col("server").alias("Server"), col("vmallocatedtb").alias("VMAllocatedTB")
    )
