"""Storage by cluster. The inventory's host map is joined to the warehouse on short host name.

Hosts in a cluster share volumes and report identical metrics for them, so the report deduplicates
the metrics instead of summing them.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, try_divide

from fleetgauge.functions.dates import STORAGE_DATE_FORMAT, format_run_date
from fleetgauge.functions.names import base_name, name_suffix, short_host
from fleetgauge.functions.numbers import exact_sum
from fleetgauge.functions.predicates import all_not_null
from fleetgauge.functions.units import TB_DECIMALS
from fleetgauge.operators.grouping import distinct_non_null
from fleetgauge.operators.joins import lookup
from fleetgauge.plans.storage.warehouse import (
    Warehouse,
    select_host_names,
    get_volumes,
    with_snapshot_day,
)
from fleetgauge.policy import DEFAULT_POLICY, Policy

AMOUNT_COLUMNS = ("AllocatedTB", "UsedTB")
METRIC_COLUMNS = (*AMOUNT_COLUMNS, "Array", "Tier")

# Volume attributes that are stable across days. A hot cluster, array or pair spans many keys, which limits skew.
_VOLUME_KEYS = ("cluster_name", "Array", "AllocatedTB")


def get_cluster_hosts(host_map: DataFrame) -> DataFrame:
    """Return distinct pairs of raw ``cluster_name`` (nullable) and short ``ESXiHost``."""
    pairs = host_map.select(
        col("cluster").alias("cluster_name"), short_host("esxihost").alias("ESXiHost")
    )
    return pairs.filter(all_not_null("ESXiHost")).distinct()


def get_host_arrays(host_storage: DataFrame) -> DataFrame:
    """Return distinct non-null pairs of ``ESXiHost`` and ``array_alias``."""
    return distinct_non_null(
        host_storage, "ESXiHost", col("Array").alias("array_alias")
    )


def clustered_hosts(host_map: DataFrame, hosts: DataFrame) -> DataFrame:
    """Join each warehouse host to every ``cluster_name`` it has in the host map.

    The host map has one row per VM. Deduplicating it to host level and joining it to the host dimension
    avoids a fan-out between VMs and facts, and saves a separate fact table join for the clusters.
    """
    return lookup(select_host_names(hosts), get_cluster_hosts(host_map), "ESXiHost")


def cluster_storage(
    warehouse: Warehouse,
    cluster_hosts: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    by_day: bool = False,
) -> DataFrame:
    """Return distinct storage metrics per cluster, and per ``snapshot_day`` if ``by_day`` is set."""
    volumes = get_volumes(
        warehouse.facts, cluster_hosts, warehouse.arrays, policy, hosts_first=by_day
    )
    day_cols = []
    if by_day:
        volumes = with_snapshot_day(volumes, warehouse.dates)
        day_cols = ["snapshot_day"]
        # Co-locate a volume's near-identical daily rows for better shuffle compression. distinct() alone scatters them,
        # and its partial aggregation drops few duplicates because the join spreads a cluster's hosts across tasks.
        volumes = volumes.repartition(*_VOLUME_KEYS)
    metrics = volumes.select(*day_cols, "cluster_name", *METRIC_COLUMNS).distinct()
    return metrics.select(
        *day_cols,
        base_name("cluster_name").alias("Cluster"),
        name_suffix("cluster_name").alias("extra"),
        *METRIC_COLUMNS,
    )


def with_run_date(storage: DataFrame, run_date: date) -> DataFrame:
    """Append the formatted run date to produce the published report."""
    return storage.select("*", format_run_date(run_date, STORAGE_DATE_FORMAT))


def get_cluster_array_links(host_map: DataFrame, host_storage: DataFrame) -> DataFrame:
    """Pair each raw ``cluster_name`` with every ``array_alias`` on which it has storage."""
    joined = lookup(
        get_host_arrays(host_storage), get_cluster_hosts(host_map), "ESXiHost"
    )
    return distinct_non_null(joined, "cluster_name", "array_alias")


def compute_totals_by_array(storage: DataFrame) -> DataFrame:
    """Sum allocated and used TB per cluster, array and tier. Metrics shared by several hosts count once."""
    sum_exprs = (
        exact_sum(col(column), TB_DECIMALS).alias(column) for column in AMOUNT_COLUMNS
    )
    return storage.groupBy("Cluster", "extra", "Array", "Tier").agg(*sum_exprs)


def compute_tier_mix(storage: DataFrame) -> DataFrame:
    """Compute array count, capacity, utilization and share of the cluster's allocation per cluster and tier."""
    cluster_keys = ["Cluster", "extra"]
    allocated_sum = exact_sum(col("AllocatedTB"), TB_DECIMALS)
    tier_totals = storage.groupBy(*cluster_keys, "Tier").agg(
        count_distinct("Array").alias("array_count"),
        allocated_sum.alias("allocated_tb"),
        exact_sum(col("UsedTB"), TB_DECIMALS).alias("used_tb"),
    )
    cluster_totals = storage.groupBy(*cluster_keys).agg(
        allocated_sum.alias("cluster_tb")
    )
    return lookup(tier_totals, cluster_totals, cluster_keys, match_nulls=True).select(
        *tier_totals.columns,
        try_divide("used_tb", "allocated_tb").alias("fill_ratio"),
        try_divide("allocated_tb", "cluster_tb").alias("tier_share"),
    )
