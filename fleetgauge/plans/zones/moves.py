"""Detect VM moves between fault zones."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col

from fleetgauge.functions.predicates import all_not_null
from fleetgauge.operators.joins import lookup
from fleetgauge.operators.ordered import with_next_row
from fleetgauge.plans.compute.inventory import resolve_host_clusters
from fleetgauge.plans.compute.tags import in_zone
from fleetgauge.policy import FZ1, FZ2
from fleetgauge.workspace import materialize


def find_cross_zone_moves(
    hosts: DataFrame, vms: DataFrame, zones: DataFrame
) -> DataFrame:
    """Find pairs of consecutive placements of a VM that are in different zones.

    Few VMs ever appear in both zones, so a cheap aggregation pre-filters to them before sorting their history.
    """
    zoned_hosts = materialize(
        lookup(resolve_host_clusters(hosts), zones, "cluster_name")
    )
    records = vms.select("vmuuid", "recordedat", col("esxihost").alias("fullname"))
    records = records.filter(all_not_null(*records.columns))

    in_both_zones = (bool_or(in_zone(FZ1)) & bool_or(in_zone(FZ2))).alias(
        "visited_both"
    )
    vm_zone_flags = (
        lookup(records, zoned_hosts, "fullname").groupBy("vmuuid").agg(in_both_zones)
    )
    cross_zone_vms = materialize(vm_zone_flags.filter("visited_both").select("vmuuid"))
    placements = lookup(
        lookup(records, cross_zone_vms, "vmuuid", "semi").distinct(),
        zoned_hosts,
        "fullname",
        "left",
    )

    transitions = with_next_row(placements, ["vmuuid"], ["recordedat", "fullname"])
    return transitions.filter(col("zone_tag") != col("next.zone_tag")).select(
        "vmuuid",
        col("next.recordedat").alias("moved_at"),
        col("fullname").alias("from_host"),
        col("next.fullname").alias("to_host"),
        col("cluster_name").alias("from_cluster"),
        col("next.cluster_name").alias("to_cluster"),
        col("next.zone_tag").alias("to_zone"),
    )
