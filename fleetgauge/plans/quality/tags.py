"""Checks for missing, misspelled and conflicting tags."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    lit,
    translate,
    trim,
    when,
)

from fleetgauge.functions.predicates import all_not_null
from fleetgauge.operators.grouping import pivot_presence
from fleetgauge.operators.joins import lookup, union_by_name
from fleetgauge.plans.compute.tags import filter_cluster_assignments, get_exclusive_tag
from fleetgauge.policy import (
    CLUSTER_ENTITY,
    FZ1,
    FZ2,
    HOST_ENTITY,
    OS_TAGS,
    REPORTED_TAGS,
    VM_ENTITY,
    ZONE_TAGS,
)


def audit_cluster_tags(hosts: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return each inventory cluster's zone and OS tags, with counts of misspelled tags and host zone conflicts."""
    host_tags = _pivot_tag_pair(assignments, HOST_ENTITY, ZONE_TAGS).withColumnRenamed(
        "entity", "fullname"
    )
    cluster_hosts = (
        hosts.filter(all_not_null("cluster"))
        .select(col("cluster").alias("entity"), "fullname")
        .distinct()
    )
    tagged_hosts = lookup(cluster_hosts, host_tags, "fullname", "left").withColumn(
        "is_host", lit(True)
    )

    tag = col("tagname")
    normalized = translate(trim(tag), ascii_uppercase, ascii_lowercase)
    tags = filter_cluster_assignments(assignments).filter(
        normalized.isin([name.lower() for name in REPORTED_TAGS])
    )
    clusters = (
        union_by_name(tagged_hosts, tags.select("entity", "tagname").distinct())
        .groupBy(col("entity").alias("cluster_name"))
        .agg(
            bool_or("is_host").alias("in_inventory"),
            _aggregate_tag_pair_state(tag, ZONE_TAGS).alias("zone_tag"),
            _aggregate_tag_pair_state(tag, OS_TAGS).alias("os_tag"),
            count_if(~tag.isin(*REPORTED_TAGS)).alias("misspelt_tags"),
            *(count(zone).alias(zone) for zone in ZONE_TAGS),
        )
    )
    conflict_count = when(col("zone_tag") == FZ1, col(FZ2)).when(
        col("zone_tag") == FZ2, col(FZ1)
    )
    return clusters.filter("in_inventory").select(
        "cluster_name",
        "zone_tag",
        "os_tag",
        "misspelt_tags",
        conflict_count.alias("dissenting_hosts"),
    )


def find_os_mismatches(host_map: DataFrame, assignments: DataFrame) -> DataFrame:
    """Find VMs with exactly one OS tag whose cluster is not reserved for that OS.

    ``finding`` is ``opposite_os`` for a misplaced VM. ``cluster_has_both`` and ``cluster_has_none`` indicate a
    problem with the cluster's tags, in which case ``cluster_os`` is null.
    """
    vm_tags = _pivot_tag_pair(assignments, VM_ENTITY, OS_TAGS)
    vms = vm_tags.select(
        col("entity").alias("server"), get_exclusive_tag(OS_TAGS).alias("vm_os")
    ).filter(all_not_null("vm_os"))
    placements = lookup(
        host_map.filter(all_not_null("cluster")).withColumnRenamed(
            "cluster", "cluster_name"
        ),
        vms,
        "server",
    )
    clusters = _pivot_tag_pair(assignments, CLUSTER_ENTITY, OS_TAGS).select(
        col("entity").alias("cluster_name"),
        get_exclusive_tag(OS_TAGS).alias("cluster_os"),
        when(all_not_null(*OS_TAGS), "cluster_has_both")
        .otherwise("opposite_os")
        .alias("finding"),
    )
    mismatches = lookup(placements, clusters, "cluster_name", "left").filter(
        ~equal_null("vm_os", "cluster_os")
    )
    finding = coalesce("finding", lit("cluster_has_none")).alias("finding")
    return mismatches.select(
        "cluster_name", "server", "cluster_os", "vm_os", finding
    ).distinct()


def _pivot_tag_pair(
    assignments: DataFrame, entity_type: str, tag_pair: tuple[str, str]
) -> DataFrame:
    filtered = assignments.filter(
        (col("entitytype") == entity_type) & col("tagname").isin(*tag_pair)
    )
    return pivot_presence(filtered, "entity", "tagname", tag_pair)


def _aggregate_tag_pair_state(tag: Column, tag_pair: tuple[str, str]) -> Column:
    """Aggregate a cluster's tags to whichever tag of the pair is present, or to ``both`` or ``none``."""
    has_first, has_second = (bool_or(tag == name) for name in tag_pair)
    return (
        when(has_first & has_second, "both")
        .when(has_first, tag_pair[0])
        .when(has_second, tag_pair[1])
        .otherwise("none")
    )
