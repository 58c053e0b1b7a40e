"""Access to a fleet's source tables and the derived tables shared by most reports."""

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lower, when

from fleetgauge.errors import SourceError
from fleetgauge.plans.compute import feed, inventory, tags
from fleetgauge.plans.storage import report, warehouse
from fleetgauge.plans.storage.warehouse import Warehouse
from fleetgauge.policy import (
    CLUSTER_ENTITY,
    DEFAULT_POLICY,
    HOST_ENTITY,
    REPORTED_TAGS,
    VM_ENTITY,
    Policy,
)
from fleetgauge.schemas import SCHEMAS_BY_SYSTEM
from fleetgauge.sources.base import Source
from fleetgauge.sources.folder import FolderSource
from fleetgauge.sources.settings import Settings

_SYSTEM_BY_TABLE = {
    table: system for system, tables in SCHEMAS_BY_SYSTEM.items() for table in tables
}


class Fleet:
    """Source tables indexed by name, as in ``fleet["host_hw"]``. Tables are loaded lazily on first access."""

    def __init__(
        self,
        spark: SparkSession,
        sources: Mapping[str, Source],
        policy: Policy = DEFAULT_POLICY,
    ):
        self.spark = spark
        self.policy = policy
        self._sources = sources
        self._given: dict[str, DataFrame] = {}
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def open(cls, spark: SparkSession, sources: str) -> "Fleet":
        """Create a fleet from an ``.ini`` settings file or a directory containing every ``<table>.parquet``."""
        if str(sources).endswith(".ini"):
            settings = Settings(str(sources))
            return cls(spark, settings.sources(spark), settings.policy())
        return cls(
            spark, dict.fromkeys(SCHEMAS_BY_SYSTEM, FolderSource(spark, str(sources)))
        )

    def with_tables(self, **tables: DataFrame) -> "Fleet":
        """Return a new fleet with the given table overrides. Tables without an override are reloaded."""
        fleet = Fleet(self.spark, self._sources, self.policy)
        fleet._given = {**self._given, **tables}
        return fleet

    def source(self, system: str) -> Source:
        if system not in self._sources:
            raise SourceError(f"No source is configured for the {system}")
        return self._sources[system]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            df = (
                self._given[name]
                if name in self._given
                else self.source(_SYSTEM_BY_TABLE[name]).table(name)
            )
            self._opened[name] = self._normalized(name, df)
        return self._opened[name]

    @cached_property
    def occupied_hosts(self) -> DataFrame:
        """Hosts with at least one unique active VM, and their VM counts."""
        return inventory.occupied_hosts(self["host_hw"], self["vm_inv"], self.policy)

    @cached_property
    def audit(self) -> DataFrame:
        """Each cluster's size and hardware."""
        return inventory.cluster_audit(self["host_hw"], self["vm_inv"], self.policy)

    @cached_property
    def feed(self) -> DataFrame:
        """The current capacity feed after cleaning."""
        return feed.clean_feed(self["capacity_feed"])

    @cached_property
    def tags(self) -> DataFrame:
        """Each tagged cluster's zone and operating-system tags, keyed by base name."""
        return tags.build_tags_report(self["tag_assignment"])

    @cached_property
    def zones(self) -> DataFrame:
        """The cluster-to-fault-zone mapping, for clusters with exactly one zone."""
        return tags.get_cluster_zones(self["tag_assignment"])

    @cached_property
    def warehouse(self) -> Warehouse:
        """The storage fact table and its dimension tables."""
        names = (
            "chargeback_fact",
            "host_dimension",
            "storage_dimension",
            "date_dimension",
        )
        return Warehouse(*(self[name] for name in names))

    @cached_property
    def latest_snapshot(self) -> Warehouse:
        """The warehouse with its facts filtered to the latest reporting snapshot."""
        return self.warehouse.latest()

    @cached_property
    def host_storage(self) -> DataFrame:
        """Each host's volumes in the latest snapshot."""
        return warehouse.host_storage(self.latest_snapshot, self.policy)

    @cached_property
    def clustered_hosts(self) -> DataFrame:
        """Warehouse hosts joined to their inventory clusters."""
        return report.clustered_hosts(self["vm_cluster"], self["host_dimension"])

    @cached_property
    def cluster_storage(self) -> DataFrame:
        """The distinct storage metrics for each cluster."""
        return report.cluster_storage(
            self.latest_snapshot, self.clustered_hosts, self.policy
        )

    @cached_property
    def links(self) -> DataFrame:
        """The mapping between clusters and the storage arrays they use."""
        return report.get_cluster_array_links(self["vm_cluster"], self.host_storage)

    def _normalized(self, name: str, df: DataFrame) -> DataFrame:
        """Normalize name casing on read if the policy is case-insensitive, so all reports are consistent."""
        if not self.policy.ignore_case:
            return df
        if name == "host_hw":
            return df.withColumn("fullname", lower("fullname"))
        if name == "vm_inv":
            return df.withColumn("esxihost", lower("esxihost"))
        if name == "tag_assignment":
            entity_type = _normalise_case(
                "entitytype", (CLUSTER_ENTITY, HOST_ENTITY, VM_ENTITY)
            )
            entity = when(entity_type == HOST_ENTITY, lower("entity")).otherwise(
                col("entity")
            )
            tag = _normalise_case("tagname", REPORTED_TAGS)
            return df.withColumns(
                {"entity": entity, "tagname": tag, "entitytype": entity_type}
            )
        return df


def _normalise_case(column: str, canonical_values: Sequence[str]) -> Column:
    return coalesce(
        *(when(lower(column) == value.lower(), value) for value in canonical_values),
        col(column),
    )
