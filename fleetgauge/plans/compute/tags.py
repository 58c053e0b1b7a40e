"""Fault zone and operating system tags for clusters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, isnull, when

from fleetgauge.functions.names import base_name, name_suffix
from fleetgauge.functions.predicates import all_not_null, null_to_false
from fleetgauge.operators.grouping import pivot_presence
from fleetgauge.policy import (
    CLUSTER_ENTITY,
    FZ1,
    FZ2,
    OS_TAGS,
    REPORTED_TAGS,
    ZONE_TAGS,
)


def filter_cluster_assignments(assignments: DataFrame) -> DataFrame:
    """Filter tag assignments to clusters, excluding hosts, VMs and folders."""
    return assignments.filter(col("entitytype") == CLUSTER_ENTITY)


def build_tag_matrix(assignments: DataFrame) -> DataFrame:
    """Pivot to one row per tagged ``entity``, with a column per reported tag containing its name or null."""
    return pivot_presence(
        filter_cluster_assignments(assignments), "entity", "tagname", REPORTED_TAGS
    )


def build_tags_report(assignments: DataFrame) -> DataFrame:
    """Build the tag matrix with the cluster name split into ``Cluster`` and ``extra2``."""
    return build_tag_matrix(assignments).select(
        base_name("entity").alias("Cluster"),
        *REPORTED_TAGS,
        name_suffix("entity").alias("extra2")
    )


def get_exclusive_tag(tag_pair: tuple[str, str]) -> Column:
    """Return whichever of the two tags is set on a tag matrix row, or null if both or neither are set."""
    first, second = tag_pair
    return when(isnull(first) != isnull(second), coalesce(first, second))


def get_cluster_labels(assignments: DataFrame) -> DataFrame:
    """Return ``zone_tag`` and ``os_tag`` per ``cluster_name``; each is null if missing or ambiguous."""
    return build_tag_matrix(
        assignments.filter(col("tagname").isin(*REPORTED_TAGS))
    ).select(
        col("entity").alias("cluster_name"),
        get_exclusive_tag(ZONE_TAGS).alias("zone_tag"),
        get_exclusive_tag(OS_TAGS).alias("os_tag"),
    )


def get_cluster_zones(assignments: DataFrame) -> DataFrame:
    """Return ``cluster_name`` and ``zone_tag`` for clusters with exactly one of the two zone tags."""
    return (
        get_cluster_labels(assignments)
        .select("cluster_name", "zone_tag")
        .filter(all_not_null("zone_tag"))
    )


def in_zone(zone: str) -> Column:
    """Check whether ``zone_tag`` equals ``zone``, returning false for a null tag."""
    return null_to_false(col("zone_tag") == zone)


def build_zone_count_aggs() -> list[Column]:
    """Build aggregate expressions that count cluster rows by ``zone_tag``."""
    return [
        count_if(in_zone(FZ1)).alias("fz1_clusters"),
        count_if(in_zone(FZ2)).alias("fz2_clusters"),
        count_if(isnull("zone_tag")).alias("unzoned_clusters"),
    ]
