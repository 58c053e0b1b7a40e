"""Allocable capacity by location, zone and cluster."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bool_and,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    grouping_id,
    isnull,
    lit,
    try_divide,
    when,
)

from fleetgauge.functions.names import cluster_site
from fleetgauge.functions.numbers import exact_sum
from fleetgauge.functions.predicates import all_not_null, null_to_false
from fleetgauge.functions.units import GB_DECIMALS
from fleetgauge.operators.grouping import distinct_non_null, top_per_group
from fleetgauge.operators.joins import lookup
from fleetgauge.operators.ordered import exact_median
from fleetgauge.plans.compute.feed import DENSITY, MEMORY_GB, STORAGE_GB
from fleetgauge.plans.compute.inventory import get_audited_clusters
from fleetgauge.plans.compute.report import with_spare_hosts
from fleetgauge.plans.compute.tags import (
    in_zone,
    get_exclusive_tag,
    build_zone_count_aggs,
)
from fleetgauge.policy import DEFAULT_POLICY, FZ1, FZ2, OS_TAGS, ZONE_TAGS, Policy
from fleetgauge.workspace import materialize


def capacity_rollup(feed: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Roll up totals and the exact median density by site, data centre and functionality.

    ``detail_level`` is the number of those three columns that a row is grouped by. It distinguishes subtotal
    nulls from nulls in the data.
    """
    dimensions = ["site", "datacenter", "functionality"]
    capacity = feed.select(
        cluster_site("Cluster", policy.sites).alias("site"),
        col("DATACENTER").alias("datacenter"),
        col("FUNCTIONALITY").alias("functionality"),
        MEMORY_GB,
        STORAGE_GB,
        DENSITY,
    )
    detail_level = (len(dimensions) - bit_count(grouping_id())).alias("detail_level")
    keys = ["detail_level", *dimensions]
    aggs = {
        "feed_rows": count("*"),
        "overcommitted": count_if(col(MEMORY_GB) < 0),
        "memory_gb": exact_sum(col(MEMORY_GB), GB_DECIMALS),
        "storage_gb": exact_sum(col(STORAGE_GB), GB_DECIMALS),
    }
    totals = capacity.rollup(*dimensions).agg(
        detail_level, *(expr.alias(name) for name, expr in aggs.items())
    )

    grouping_sets = [
        [DENSITY, *dimensions[:depth]] for depth in range(len(dimensions) + 1)
    ]
    histogram = capacity.groupingSets(grouping_sets, DENSITY, *dimensions).agg(
        detail_level, count("*").alias("rows")
    )
    medians = exact_median(histogram, keys, DENSITY, "rows", "median_density")
    return lookup(totals, medians, keys, "left", match_nulls=True).select(
        *keys, *aggs, "median_density"
    )


def zone_balance(feed: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute each zone's cluster count and spare memory per data centre."""
    fz1_gb, fz2_gb = (
        exact_sum(when(in_zone(zone), col("spare_gb")), GB_DECIMALS)
        for zone in (FZ1, FZ2)
    )
    return (
        lookup(_cluster_memory(feed), zones, "cluster_name", "left")
        .groupBy("datacenter")
        .agg(
            *build_zone_count_aggs(),
            fz1_gb.alias("fz1_spare_gb"),
            fz2_gb.alias("fz2_spare_gb"),
            try_divide(fz1_gb, fz1_gb + fz2_gb).alias("fz1_share"),
        )
    )


def failover_capacity(feed: DataFrame, hosts: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute used memory per data centre and zone, and whether the other zone could absorb it on failover.

    A cluster's used memory is its hosts' installed memory minus the feed's allocable memory. If either is unknown,
    it counts towards ``unmeasured_clusters``. A zoned cluster with no feed row or data centre is listed under a null
    data centre. Since it could be in any of them, it also counts towards ``unplaced_clusters`` in every row of its zone.

    ``absorbed`` is false if the measured usage already exceeds the spare memory. Otherwise it is null if any
    cluster is unmeasured or unplaced, and true if none is.
    """
    by_host = hosts.filter(all_not_null("fullname")).groupBy("cluster", "fullname")
    all_sizes_known = bool_and(null_to_false(col("gb") > 0))
    installed_memory = (
        by_host.agg(F.max("memorysize").alias("gb"))
        .groupBy(col("cluster").alias("cluster_name"))
        .agg(
            when(all_sizes_known, exact_sum(col("gb"), GB_DECIMALS)).alias(
                "installed_gb"
            )
        )
    )
    clusters = (
        _cluster_memory(feed)
        .join(installed_memory, "cluster_name", "full")
        .join(zones, "cluster_name")
    )

    used_gb = col("installed_gb") - col("allocable_gb")
    in_failed_zone = col("zone_tag") == col("failed_zone")
    scenarios = materialize(
        clusters.withColumn("failed_zone", explode(lit(list(ZONE_TAGS))))
        .groupBy("datacenter", "failed_zone")
        .agg(
            count_if(in_failed_zone).alias("clusters"),
            count_if(in_failed_zone & used_gb.isNull()).alias("unmeasured_clusters"),
            exact_sum(when(in_failed_zone & (used_gb > 0), used_gb), GB_DECIMALS).alias(
                "displaced_gb"
            ),
            exact_sum(when(~in_failed_zone, col("spare_gb")), GB_DECIMALS).alias(
                "surviving_spare_gb"
            ),
        )
    )
    unplaced_count = col("clusters").alias("unplaced_clusters")
    unplaced_by_zone = scenarios.filter(isnull("datacenter")).select(
        "failed_zone", unplaced_count
    )
    all_known = col("unmeasured_clusters") + col("unplaced_clusters") == 0
    can_absorb = when(col("displaced_gb") > col("surviving_spare_gb"), False).when(
        all_known, True
    )
    with_unplaced = lookup(scenarios, unplaced_by_zone, "failed_zone", "left").fillna(
        {"unplaced_clusters": 0}
    )
    return with_unplaced.withColumn("absorbed", can_absorb)


def _cluster_memory(feed: DataFrame) -> DataFrame:
    """Return the minimum ``allocable_gb`` per data centre and cluster; ``spare_gb`` is that value floored at 0."""
    return (
        feed.filter(all_not_null("CL_NAME"))
        .groupBy(
            col("DATACENTER").alias("datacenter"), col("CL_NAME").alias("cluster_name")
        )
        .agg(
            F.min(MEMORY_GB).alias("allocable_gb"),
            greatest(F.min(MEMORY_GB), lit(0.0)).alias("spare_gb"),
        )
    )


def placement_candidates(
    audit: DataFrame,
    feed: DataFrame,
    tags: DataFrame,
    top_n: int = 5,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the ``top_n`` clusters with the most spare hosts for each site, zone and operating system.

    As in the compute report, feed rows and tags are joined to clusters on base name.
    """
    clusters = with_spare_hosts(
        materialize(get_audited_clusters(audit)), feed, at_least=1
    )
    cluster_tags = distinct_non_null(
        tags,
        "Cluster",
        get_exclusive_tag(ZONE_TAGS).alias("zone_tag"),
        get_exclusive_tag(OS_TAGS).alias("os_tag"),
    )
    candidates = lookup(
        clusters.filter(all_not_null("spare_hosts")), cluster_tags, "Cluster"
    )
    group_keys = ["site", "zone_tag", "os_tag"]
    with_site = candidates.withColumn("site", cluster_site("Cluster", policy.sites))
    top_candidates = top_per_group(
        with_site, group_keys, [desc("spare_hosts"), "cluster_name"], top_n
    )
    return top_candidates.select(*group_keys, "place", "cluster_name", "spare_hosts")
