"""Host-level analysis per cluster: hardware outliers, load, evacuation cost and audit sampling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    floor,
    greatest,
    lit,
    max_by,
    struct,
    try_divide,
    when,
    xxhash64,
)

from fleetgauge.functions.predicates import all_not_null
from fleetgauge.operators.grouping import distinct_non_null, count_by_key, top_per_group
from fleetgauge.operators.joins import lookup
from fleetgauge.operators.ordered import histogram_median, with_running_total
from fleetgauge.plans.compute.inventory import (
    CONFIG_COLUMNS,
    active_vms,
    count_vms_per_host,
)
from fleetgauge.workspace import materialize

MODAL_CONFIG_COLUMNS = tuple(f"usual_{column}" for column in CONFIG_COLUMNS)

_MB_PER_GB = 1024


def get_cluster_members(hosts: DataFrame, *columns: str) -> DataFrame:
    """Return distinct rows of ``cluster_name``, ``fullname`` and ``columns``, dropping rows with any null."""
    return distinct_non_null(
        hosts, col("cluster").alias("cluster_name"), "fullname", *columns
    )


def with_modal_config(members: DataFrame) -> DataFrame:
    """Add the cluster's most common configuration, the number of hosts that have it, and ``is_outlier``.

    Ties are broken by CPU model descending, then memory descending, then model ascending.
    """
    config_counts = count_by_key(
        members, ["cluster_name", *CONFIG_COLUMNS], "usual_hosts"
    )
    order_by = [desc("usual_hosts"), desc("cpumodel"), desc("memorysize"), "model"]
    modal_configs = top_per_group(config_counts, ["cluster_name"], order_by).drop(
        "place"
    )
    joined = lookup(
        members,
        modal_configs.withColumnsRenamed(
            dict(zip(CONFIG_COLUMNS, MODAL_CONFIG_COLUMNS))
        ),
        "cluster_name",
    )
    return joined.withColumn(
        "is_outlier", struct(*CONFIG_COLUMNS) != struct(*MODAL_CONFIG_COLUMNS)
    )


def find_hardware_outliers(hosts: DataFrame) -> DataFrame:
    """Return hosts that differ from their cluster's most common configuration, including idle hosts."""
    return (
        with_modal_config(get_cluster_members(hosts, *CONFIG_COLUMNS))
        .filter("is_outlier")
        .drop("is_outlier")
    )


def compute_load_imbalance(hosts: DataFrame, vms: DataFrame) -> DataFrame:
    """Compute each cluster's min, median and max active VMs per host, plus the busiest host and its share.

    The window runs over a cluster's distinct VM counts rather than its hosts. Distinct counts sum to at most
    the total number of VMs, n, which limits the window to about sqrt(2n) rows.
    """
    host_loads = lookup(
        get_cluster_members(hosts), count_vms_per_host(vms), "fullname", "left"
    ).fillna({"active_vms": 0})
    histogram = host_loads.groupBy("cluster_name", "active_vms").agg(
        count("*").alias("hosts"), F.min("fullname").alias("first_host")
    )
    window = Window.partitionBy("cluster_name")
    cumulative = histogram.withColumns(
        {
            "running": F.sum("hosts").over(window.orderBy("active_vms")),
            "total": F.sum("hosts").over(window),
        }
    )
    return cumulative.groupBy("cluster_name").agg(
        F.sum("hosts").alias("hosts"),
        F.min("active_vms").alias("min_vms"),
        histogram_median("active_vms").alias("median_vms"),
        F.max("active_vms").alias("max_vms"),
        max_by("first_host", "active_vms").alias("busiest_host"),
        try_divide(F.max("active_vms"), F.sum(col("active_vms") * col("hosts"))).alias(
            "busiest_share"
        ),
    )


def compute_evacuation_cost(
    hosts: DataFrame, vms: DataFrame, sizing: DataFrame
) -> DataFrame:
    """Compute the load to migrate if a host is drained, and whether the rest of its cluster has enough memory.

    Non-positive sizes are treated as unknown. ``absorbed`` is true for a host without VMs and false if the known
    memory already exceeds ``room_mb``. Otherwise it is null if any VM in the cluster has unknown memory, else true.
    """
    memory_mb = greatest("memorymb", lit(0))
    aggs = {
        "vms": count("*"),
        "unsized_vms": count_if(memory_mb == 0),
        "vcpus": F.sum(greatest("vcpus", lit(0))),
        "evacuation_mb": F.sum(memory_mb),
    }
    vm_sizes = lookup(
        distinct_non_null(active_vms(vms), "vmuuid", "fullname"),
        sizing,
        "vmuuid",
        "left",
    )
    host_loads = vm_sizes.groupBy("fullname").agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )

    by_host = hosts.filter(all_not_null("cluster", "fullname")).groupBy(
        col("cluster").alias("cluster_name"), "fullname"
    )
    installed_memory = by_host.agg(
        floor(F.max("memorysize") * _MB_PER_GB).alias("installed_mb")
    )
    host_free_mb = greatest(col("installed_mb") - col("evacuation_mb"), lit(0))
    members = materialize(
        lookup(installed_memory, host_loads, "fullname", "left").fillna(0, list(aggs))
    )

    cluster_aggs = F.sum(host_free_mb).alias("all_room"), F.sum("unsized_vms").alias(
        "doubts"
    )
    cluster_totals = members.groupBy("cluster_name").agg(*cluster_aggs)
    peer_free_mb = col("all_room") - host_free_mb
    exceeds_capacity = col("evacuation_mb") > peer_free_mb
    can_absorb = (
        when(col("vms") == 0, True)
        .when(exceeds_capacity, False)
        .when(col("doubts") == 0, True)
    )
    return lookup(members, cluster_totals, "cluster_name").select(
        "cluster_name",
        "fullname",
        *aggs,
        peer_free_mb.alias("room_mb"),
        can_absorb.alias("absorbed"),
    )


def sample_hosts_per_cluster(
    hosts: DataFrame, one_in_n: int = 10, seed: int = 0
) -> DataFrame:
    """Return a stratified sample of ``1 / one_in_n`` of each cluster's hosts, rounded up.

    Hosts are ordered by a hash of the seed and their names, so the sample is deterministic regardless of row order.
    """
    hashed = get_cluster_members(hosts).withColumn(
        "ticket", xxhash64(lit(seed), "cluster_name", "fullname")
    )
    ranked = with_running_total(hashed, ["cluster_name"], ["ticket", "fullname"])
    sampled = ranked.filter((col("running") - 1) * one_in_n < col("total"))
    return sampled.select(
        "cluster_name", "fullname", col("total").alias("cluster_hosts")
    )
