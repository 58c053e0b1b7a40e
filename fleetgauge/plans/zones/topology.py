"""Graph analysis of clusters that share arrays. Traversals use cluster-array edges and never build cluster pairs."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, isnull, when

from fleetgauge.functions.predicates import all_not_null
from fleetgauge.operators.graph import (
    is_pruning_step,
    find_nearest_sources,
    with_component,
)
from fleetgauge.operators.joins import lookup, union_by_name
from fleetgauge.plans.compute.tags import in_zone
from fleetgauge.policy import FZ1, FZ2
from fleetgauge.workspace import AppendOnlyTable, materialize

_VOTE_COLUMN_ZONES = {"fz1_votes": FZ1, "fz2_votes": FZ2}


def find_failure_domains(links: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each linked cluster's failure domain: its connected component in the cluster-array graph.

    Each cluster is represented by its first array (the anchor), with edges to its other arrays, so connected
    components are computed over arrays only.
    """
    links = _join_links_with_zones(links, zones)
    clusters = links.groupBy("cluster_name", "zone_tag").agg(
        F.min("array_alias").alias("anchor")
    )
    arrays = links.select(col("array_alias").alias("anchor")).distinct()
    edges = lookup(links, clusters.drop("zone_tag"), "cluster_name").select(
        "anchor", "array_alias"
    )

    members = materialize(
        with_component(union_by_name(clusters, arrays), "anchor", edges)
    )
    domains = members.groupBy("component").agg(
        F.min("cluster_name").alias("domain_name"),
        F.count("cluster_name").alias("domain_clusters"),
        count_if(isnull("cluster_name")).alias("domain_arrays"),
        (bool_or(in_zone(FZ1)) & bool_or(in_zone(FZ2))).alias("spans_zones"),
    )
    cluster_components = members.filter(all_not_null("cluster_name")).select(
        "cluster_name", "component"
    )
    return lookup(cluster_components, domains, "component").drop("component")


def compute_separation_hops(links: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each zoned, linked cluster's nearest cluster in the opposite zone and the distance in shared arrays."""
    links = _join_links_with_zones(links, zones)
    zoned_clusters = (
        links.filter(all_not_null("zone_tag"))
        .select("cluster_name", "zone_tag")
        .distinct()
    )
    distances = find_nearest_sources(
        links.select("cluster_name", "array_alias"), zoned_clusters
    )

    # A zoned cluster has one row at distance 0 for its own zone, and at most one row for the other zone.
    is_other_zone = col("hops") > 0
    clusters = distances.groupBy(col("member").alias("cluster_name")).agg(
        F.min(when(~is_other_zone, col("origin"))).alias("zone_tag"),
        F.min(when(is_other_zone, col("hops"))).alias("hops"),
        F.min(when(is_other_zone, col("nearest"))).alias("nearest_cluster"),
    )
    return clusters.filter(all_not_null("zone_tag"))


def infer_zones(links: DataFrame, zones: DataFrame) -> DataFrame:
    """Suggest a zone for each unzoned, linked cluster using label propagation.

    In each round, a cluster gets one vote per shared array from every zoned cluster and takes the majority zone;
    on a tie it stays undecided. Assignments are final, so earlier votes remain valid and only newly zoned clusters
    cast new ones. An undecided cluster's earlier votes are tied, so only its new votes matter, and each round writes
    only those. Iteration stops when a round produces no votes.
    """
    links = _join_links_with_zones(links, zones)
    unzoned_links = active_links = links.filter(isnull("zone_tag")).drop("zone_tag")
    voter_links = links.filter(all_not_null("zone_tag"))

    vote_margin = col("fz1_votes") - col("fz2_votes")
    majority_zone = when(vote_margin > 0, FZ1).when(vote_margin < 0, FZ2)
    vote_log = AppendOnlyTable(links.sparkSession)
    undecided_links = active_links
    for round_no in count(1):
        round_votes = vote_log.append(
            _propagate_votes(undecided_links, voter_links).withColumn(
                "round_no", when(vote_margin != 0, round_no)
            )
        )
        if round_votes.isEmpty():
            break
        newly_zoned = round_votes.filter(vote_margin != 0).select(
            "cluster_name", majority_zone.alias("zone_tag")
        )
        voter_links = lookup(active_links, newly_zoned, "cluster_name")
        undecided_links = lookup(
            active_links,
            vote_log.read().filter(vote_margin != 0),
            "cluster_name",
            "anti",
        )
        if is_pruning_step(round_no):
            active_links = undecided_links = materialize(undecided_links)

    vote_sums = (
        when(F.count("round_no") > 0, F.sum(column)).alias(column)
        for column in _VOTE_COLUMN_ZONES
    )
    totals = (
        union_by_name(unzoned_links, vote_log.read())
        .groupBy("cluster_name")
        .agg(F.max("round_no").alias("round_no"), *vote_sums)
    )
    return totals.select(
        "cluster_name",
        majority_zone.alias("suggested_zone"),
        "round_no",
        *_VOTE_COLUMN_ZONES
    )


def _propagate_votes(undecided_links: DataFrame, voter_links: DataFrame) -> DataFrame:
    """Count the votes per array, then sum them over each undecided cluster's arrays."""
    array_votes = voter_links.groupBy("array_alias").agg(
        *(
            count_if(in_zone(zone)).alias(column)
            for column, zone in _VOTE_COLUMN_ZONES.items()
        )
    )
    by_cluster = lookup(undecided_links, array_votes, "array_alias").groupBy(
        "cluster_name"
    )
    return by_cluster.agg(
        *(F.sum(column).alias(column) for column in _VOTE_COLUMN_ZONES)
    )


def _join_links_with_zones(links: DataFrame, zones: DataFrame) -> DataFrame:
    return materialize(lookup(links, zones, "cluster_name", "left"))
