"""Intermediate stages of the storage report, for debugging missing or misattributed hosts and volumes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lower

from fleetgauge.fleet import Fleet
from fleetgauge.functions.dates import TRIAL_DATE
from fleetgauge.functions.names import host_domain, short_host
from fleetgauge.functions.units import mb_to_tb
from fleetgauge.plans.storage import report, warehouse
from fleetgauge.sources.stored import run_extract


def volume_extract(spark: SparkSession, sources: str) -> DataFrame:
    """Extract the latest in-scope volumes by running a stored query on the warehouse source."""
    return run_extract(Fleet.open(spark, sources).source("warehouse"), "latest_volumes")


def latest_facts(spark: SparkSession, sources: str) -> DataFrame:
    """Return the facts from snapshots flagged as latest."""
    return Fleet.open(spark, sources).latest_snapshot.facts


def arrays_of_reported_families(spark: SparkSession, sources: str) -> DataFrame:
    """Return the arrays whose family is non-null and not excluded."""
    fleet = Fleet.open(spark, sources)
    return fleet["storage_dimension"].filter(warehouse.family_in_scope(fleet.policy))


def described_facts(spark: SparkSession, sources: str) -> DataFrame:
    """Inner join the facts to the date, host and array dimensions."""
    facts, hosts, arrays, dates = Fleet.open(spark, sources).warehouse
    dated_facts = warehouse.with_snapshot_day(facts, dates)
    return warehouse.with_dimensions(
        dated_facts,
        warehouse.select_host_names(hosts),
        warehouse.rename_array_columns(arrays),
    ).select(
        "snapshot_day",
        "ESXiHost",
        "Array",
        "Tier",
        "mappedbyvm",
        "provisionedcapacitymb",
        "usedcapacitymb",
    )


def facts_in_tb(spark: SparkSession, sources: str) -> DataFrame:
    """Convert each fact's provisioned and used capacity from MB to TB."""
    return Fleet.open(spark, sources)["chargeback_fact"].select(
        *warehouse.HOST_ARRAY_KEYS,
        "datetk",
        mb_to_tb("provisionedcapacitymb").alias("AllocatedTB"),
        mb_to_tb("usedcapacitymb").alias("UsedTB"),
    )


def lowered_host_names(spark: SparkSession, sources: str) -> DataFrame:
    """Return each distinct raw host name in the host map with its lowercase form."""
    host_names = Fleet.open(spark, sources)["vm_cluster"].select("esxihost").distinct()
    return host_names.withColumn("lowered", lower("esxihost"))


def host_name_parts(spark: SparkSession, sources: str) -> DataFrame:
    """Split each warehouse host name into its short name and domain."""
    hosts = Fleet.open(spark, sources)["host_dimension"]
    return hosts.withColumns(
        {"short_name": short_host("name"), "domain": host_domain("name")}
    )


def volumes_with_clusters(spark: SparkSession, sources: str) -> DataFrame:
    """Return each host's distinct volumes, joined to the host's clusters from the host map."""
    fleet = Fleet.open(spark, sources)
    snapshot = fleet.latest_snapshot
    volumes = warehouse.get_volumes(
        snapshot.facts, fleet.clustered_hosts, snapshot.arrays, fleet.policy
    )
    return volumes.select(
        "ESXiHost", "Array", "Tier", *report.AMOUNT_COLUMNS, "cluster_name"
    ).distinct()


def cluster_storage(spark: SparkSession, sources: str) -> DataFrame:
    """Return each cluster's storage metrics, deduplicated across hosts."""
    return Fleet.open(spark, sources).cluster_storage


def dated_cluster_storage(
    spark: SparkSession, sources: str, run_date: date = TRIAL_DATE
) -> DataFrame:
    """Return cluster storage metrics with the run date, as the storage job would stage them."""
    return report.with_run_date(cluster_storage(spark, sources), run_date)
