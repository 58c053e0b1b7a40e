"""Reports on fault zone isolation."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.fleet import Fleet
from fleetgauge.plans.compute.tags import get_cluster_labels
from fleetgauge.plans.zones import (
    compliance,
    exposure,
    moves,
    reach,
    remediation,
    topology,
)


def array_zone_exposure(spark: SparkSession, sources: str) -> DataFrame:
    """Report which fault zones each array serves, and whether its failure would affect both."""
    fleet = Fleet.open(spark, sources)
    return exposure.compute_array_exposure(fleet.links, fleet.zones)


def array_exposure_history(spark: SparkSession, sources: str) -> DataFrame:
    """Report the date range and number of days on which each array served both fault zones."""
    fleet = Fleet.open(spark, sources)
    return exposure.build_exposure_history(
        fleet["vm_cluster"], fleet.warehouse, fleet.zones, fleet.policy
    )


def array_blast_radius(spark: SparkSession, sources: str) -> DataFrame:
    """Report the hosts, clusters and VMs that each array's failure would affect."""
    fleet = Fleet.open(spark, sources)
    return reach.compute_blast_radius(fleet["vm_cluster"], fleet.host_storage)


def partial_array_mappings(spark: SparkSession, sources: str) -> DataFrame:
    """Find arrays mapped to only some of a cluster's hosts, which blocks failover within the cluster."""
    fleet = Fleet.open(spark, sources)
    return reach.find_partial_mappings(fleet["vm_cluster"], fleet.host_storage)


def cross_zone_vm_moves(spark: SparkSession, sources: str) -> DataFrame:
    """Find VM moves between clusters in different fault zones."""
    fleet = Fleet.open(spark, sources)
    return moves.find_cross_zone_moves(fleet["host_hw"], fleet["vm_inv"], fleet.zones)


def shared_failure_domains(spark: SparkSession, sources: str) -> DataFrame:
    """Find groups of clusters connected by shared arrays, and flag those that span both zones."""
    fleet = Fleet.open(spark, sources)
    return topology.find_failure_domains(fleet.links, fleet.zones)


def zone_separation_hops(spark: SparkSession, sources: str) -> DataFrame:
    """Count the shared-array hops from each zoned cluster to the opposite fault zone."""
    fleet = Fleet.open(spark, sources)
    return topology.compute_separation_hops(fleet.links, fleet.zones)


def infer_missing_zones(spark: SparkSession, sources: str) -> DataFrame:
    """Suggest a fault zone for each unzoned cluster, based on the clusters it shares arrays with."""
    fleet = Fleet.open(spark, sources)
    return topology.infer_zones(fleet.links, fleet.zones)


def zone_remediation_plan(spark: SparkSession, sources: str) -> DataFrame:
    """Plan the minimum storage to migrate, and its destinations, so that no array serves both fault zones."""
    fleet = Fleet.open(spark, sources)
    capacities = remediation.compute_array_capacities(
        fleet["storage_dimension"], fleet["array_capacity"]
    )
    return remediation.build_remediation_plan(
        fleet["vm_cluster"], fleet.host_storage, fleet.zones, capacities, fleet.policy
    )


def cluster_compliance_verdict(spark: SparkSession, sources: str) -> DataFrame:
    """Return each audited cluster's pass/fail status and the results of its five checks."""
    return _evaluate_fleet_compliance(Fleet.open(spark, sources))


def compliance_rollup(spark: SparkSession, sources: str) -> DataFrame:
    """Count compliant clusters and at-risk VMs by site and fault zone, with subtotals."""
    fleet = Fleet.open(spark, sources)
    return compliance.rollup(_evaluate_fleet_compliance(fleet), fleet.policy)


def _evaluate_fleet_compliance(fleet: Fleet) -> DataFrame:
    return compliance.evaluate_compliance(
        fleet.audit,
        fleet.feed,
        get_cluster_labels(fleet["tag_assignment"]),
        fleet.links,
    )
