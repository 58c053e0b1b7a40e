"""The compute report: the capacity feed, enriched with the audit and the tags.

The three sources are joined on base name, which is not unique. A base name with f feed rows, i audit rows and
t tag rows fans out to f * max(i, 1) * max(t, 1) report rows. Reports that only aggregate those rows should use
``with_spare_hosts``, which avoids the fan-out.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fleetgauge.functions.dates import COMPUTE_DATE_FORMAT, format_run_date
from fleetgauge.functions.names import cluster_site
from fleetgauge.functions.units import spare_hosts
from fleetgauge.operators.fanout import join_many
from fleetgauge.operators.grouping import distinct_non_null
from fleetgauge.operators.joins import lookup
from fleetgauge.plans.compute.feed import DENSITY, MEMORY_GB, STORAGE_GB
from fleetgauge.policy import DEFAULT_POLICY, OS_TAGS, ZONE_TAGS, Policy
from fleetgauge.workspace import materialize


def select_report_metrics(feed: DataFrame) -> DataFrame:
    """Select the report columns from the cleaned feed."""
    return feed.select(
        "Cluster",
        "FUNCTIONALITY",
        MEMORY_GB,
        STORAGE_GB,
        DENSITY,
        col("DATACENTER").alias("dc"),
    )


def feed_with_audit(feed: DataFrame, audit: DataFrame) -> DataFrame:
    """Left join the feed to the audit on base name. Clusters missing from the feed are dropped."""
    return join_many(
        select_report_metrics(feed), [materialize(audit)], "Cluster", "left"
    )


def with_tags(df: DataFrame, tags: DataFrame) -> DataFrame:
    """Left join ``df`` to the tags on base name."""
    return join_many(df, [materialize(tags)], "Cluster", "left")


def capacity_report(
    feed: DataFrame,
    audit: DataFrame,
    tags: DataFrame,
    run_date: date,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Report size, hardware, spare hosts, location and tags for each cluster in the feed. Each input is read twice."""
    return join_many(
        select_report_metrics(feed), [audit, tags], "Cluster", "left"
    ).select(
        cluster_site("Cluster", policy.sites).alias("Location"),
        "vcenter",
        "Cluster",
        "extra",
        "cluster_audit",
        "FUNCTIONALITY",
        "Model",
        "CPUModel",
        "MemorySize",
        "host_count",
        "vm_count",
        STORAGE_GB,
        MEMORY_GB,
        DENSITY,
        "EVC",
        spare_hosts(MEMORY_GB, "MemorySize").alias("extra_hosts"),
        *OS_TAGS,
        *ZONE_TAGS,
        format_run_date(run_date, COMPUTE_DATE_FORMAT),
        "dc",
    )


def with_spare_hosts(
    clusters: DataFrame, feed: DataFrame, at_least: int | None = None
) -> DataFrame:
    """Add ``spare_hosts``, the minimum ``extra_hosts`` across each audited cluster's report rows.

    If ``at_least`` is set, rows below that threshold are ignored. The value depends only on base name and host
    memory size, so it is computed once per combination rather than once per cluster.
    """
    keys = ["Cluster", "MemorySize"]
    pairs = lookup(
        distinct_non_null(feed, "Cluster", MEMORY_GB),
        distinct_non_null(clusters, *keys),
        "Cluster",
    )
    spare_count = spare_hosts(MEMORY_GB, "MemorySize")
    eligible_pairs = (
        pairs if at_least is None else pairs.filter(spare_count >= at_least)
    )
    return lookup(
        clusters,
        eligible_pairs.groupBy(*keys).agg(F.min(spare_count).alias("spare_hosts")),
        keys,
        "left",
    )
