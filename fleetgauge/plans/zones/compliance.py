"""Evaluate the compliance of each audited cluster using the compute and storage reports."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    when,
)

from fleetgauge.functions.names import cluster_site
from fleetgauge.functions.numbers import sum_or_zero
from fleetgauge.functions.predicates import null_to_false
from fleetgauge.operators.joins import lookup
from fleetgauge.plans.compute.inventory import get_audited_clusters
from fleetgauge.plans.compute.report import with_spare_hosts
from fleetgauge.plans.zones.exposure import compute_array_exposure
from fleetgauge.policy import DEFAULT_POLICY, Policy
from fleetgauge.workspace import materialize_all


def evaluate_compliance(
    audit: DataFrame, feed: DataFrame, labels: DataFrame, links: DataFrame
) -> DataFrame:
    """Run five checks per cluster and set ``compliant`` if all pass. A check fails if its data is missing.

    A cluster must have exactly one zone tag, exactly one OS tag, uniform hardware, a spare host according to
    every feed row for its base name, and no storage on an array that serves both zones.
    """
    clusters, links = materialize_all(get_audited_clusters(audit), links)
    link_exposure = lookup(links, compute_array_exposure(links, labels), "array_alias")
    cluster_exposure = link_exposure.groupBy("cluster_name").agg(
        bool_or("serves_both").alias("exposed")
    )
    labeled_clusters = lookup(
        with_spare_hosts(clusters, feed), labels, "cluster_name", "left"
    )
    checks = {
        "one_zone": isnotnull("zone_tag"),
        "one_os": isnotnull("os_tag"),
        "uniform_hardware": null_to_false(col("cluster_audit") == 1),
        "spare_host": null_to_false(col("spare_hosts") >= 1),
        "isolated_storage": null_to_false(~col("exposed")),
    }
    return lookup(labeled_clusters, cluster_exposure, "cluster_name", "left").select(
        "cluster_name",
        "zone_tag",
        "vm_count",
        *(check.alias(name) for name, check in checks.items()),
        reduce(and_, checks.values()).alias("compliant"),
    )


def rollup(compliance_results: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Count compliant clusters and at-risk VMs by site and zone, with subtotals labeled ``all``."""
    is_compliant = col("compliant")
    clusters = compliance_results.withColumns(
        {
            "site": cluster_site("cluster_name", policy.sites),
            "zone_tag": coalesce("zone_tag", lit("unzoned")),
        }
    )
    totals = clusters.cube("site", "zone_tag").agg(
        count("*").alias("clusters"),
        count_if(is_compliant).alias("compliant_clusters"),
        (count_if(is_compliant) / count("*")).alias("compliant_share"),
        F.sum("vm_count").alias("vms"),
        sum_or_zero(when(~is_compliant, col("vm_count"))).alias("vms_at_risk"),
    )
    return totals.fillna("all", ["site", "zone_tag"])
