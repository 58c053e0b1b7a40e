"""Reconcile the cluster and host names used as join keys across sources."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    count_distinct,
    greatest,
    lit,
    when,
)

from fleetgauge.functions.names import host_domain, short_host
from fleetgauge.functions.numbers import sum_or_zero
from fleetgauge.functions.predicates import all_not_null, is_non_empty
from fleetgauge.operators.grouping import distinct_non_null, count_by_key
from fleetgauge.operators.joins import lookup, union_by_name
from fleetgauge.operators.spelling import find_single_edit_pairs


def reconcile_cluster_names(
    audit: DataFrame, feed: DataFrame, tags: DataFrame
) -> DataFrame:
    """Count rows per base name in each compute report source and classify the join outcome."""
    sources = {"audit_rows": audit, "feed_rows": feed, "tag_rows": tags}
    combined = union_by_name(
        *(df.select("Cluster", lit(1).alias(name)) for name, df in sources.items())
    )
    grouped = combined.filter(all_not_null("Cluster")).groupBy(
        col("Cluster").alias("base_name")
    )
    counts = grouped.agg(*(count(name).alias(name) for name in sources))

    audit_rows, feed_rows, tag_rows = map(col, sources)
    report_rows = feed_rows * greatest(audit_rows, lit(1)) * greatest(tag_rows, lit(1))
    finding = (
        when(audit_rows + feed_rows == 0, "tags_only")
        .when(feed_rows == 0, "not_in_feed")
        .when(audit_rows == 0, "not_in_inventory")
        .when(report_rows > 1, "multiplied")
        .when(tag_rows == 0, "untagged")
        .otherwise("ok")
    )
    return counts.withColumns({"report_rows": report_rows, "finding": finding})


def reconcile_host_names(host_map: DataFrame, warehouse_hosts: DataFrame) -> DataFrame:
    """Summarize inventory and warehouse records per short host name and check for a one-to-one match."""
    inventory_hosts = host_map.groupBy("esxihost", "cluster").agg(
        count("*").alias("vm_rows")
    )
    combined = union_by_name(
        inventory_hosts.withColumns(
            {"short_name": short_host("esxihost"), "domain": host_domain("esxihost")}
        ),
        warehouse_hosts.select(short_host("name").alias("short_name"), "tk"),
    )
    counts = (
        combined.filter(all_not_null("short_name"))
        .groupBy("short_name")
        .agg(
            sum_or_zero("vm_rows").alias("vm_rows"),
            count_distinct("cluster").alias("clusters"),
            count_distinct("domain").alias("domains"),
            count("tk").alias("warehouse_hosts"),
        )
    )
    finding = (
        when(col("vm_rows") == 0, "warehouse_only")
        .when(col("warehouse_hosts") == 0, "inventory_only")
        .when(greatest("clusters", "domains", "warehouse_hosts") > 1, "ambiguous")
        .otherwise("matched")
    )
    return counts.withColumn("finding", finding)


def find_misplaced_hosts(host_map: DataFrame, hosts: DataFrame) -> DataFrame:
    """Find hosts whose cluster in the host map matches none of their clusters in the hardware inventory.

    Each mismatch attributes arrays to the wrong cluster and can make an array appear to serve both zones.
    """
    join_keys = ["short_name", "cluster"]
    mapped_hosts = count_by_key(
        host_map.withColumn("short_name", short_host("esxihost")), join_keys, "vm_rows"
    )
    listed_hosts = distinct_non_null(
        hosts, short_host("fullname").alias("short_name"), "cluster"
    )
    listed_clusters = listed_hosts.groupBy("short_name").agg(
        F.min("cluster").alias("listed_cluster")
    )
    mismatches = lookup(
        lookup(mapped_hosts, listed_hosts, join_keys, "anti"),
        listed_clusters,
        "short_name",
    )
    return mismatches.select(
        "short_name",
        col("cluster").alias("mapped_cluster"),
        "listed_cluster",
        "vm_rows",
    )


def find_fuzzy_host_matches(
    host_map: DataFrame, warehouse_hosts: DataFrame
) -> DataFrame:
    """Find pairs of unmatched inventory and warehouse host names that differ by a single edit."""
    inventory_bit, warehouse_bit = 1, 2
    combined = union_by_name(
        host_map.select(
            short_host("esxihost").alias("name"), lit(inventory_bit).alias("side")
        ),
        warehouse_hosts.select(
            short_host("name").alias("name"), lit(warehouse_bit).alias("side")
        ),
    )
    names = (
        combined.groupBy("name")
        .agg(bit_or("side").alias("sides"))
        .filter(is_non_empty("name"))
    )
    pairs = find_single_edit_pairs(
        names.filter(col("sides") == inventory_bit).select(
            col("name").alias("inventory_name")
        ),
        names.filter(col("sides") == warehouse_bit).select(
            col("name").alias("warehouse_name")
        ),
    )
    return lookup(
        pairs, count_by_key(pairs, ["inventory_name"], "candidates"), "inventory_name"
    )
