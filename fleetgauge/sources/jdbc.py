"""Read tables and run stored queries on SQL Server, MySQL, PostgreSQL or any other JDBC database."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from fleetgauge.sources.base import as_subquery, conform_to_schema

# Evenly distributed columns used to partition parallel reads of the large tables.
PARTITION_COLUMNS = {
    "host_hw": "fullname",
    "vm_inv": "vmuuid",
    "vm_cluster": "server",
    "tag_assignment": "entity",
    "capacity_history": "pulledat",
    "chargeback_fact": "hosttk",
    "host_dimension": "tk",
    "storage_dimension": "tk",
    "vm_storage": "server",
}

# Per-dialect SQL that hashes a string column to a partition number.
HASH_PARTITION_TEMPLATES = {
    "mysql": "CRC32({column}) % {shares}",
    "postgresql": "ABS(HASHTEXT({column}) % {shares})",
    "sqlserver": "ABS(CHECKSUM({column}) % {shares})",
}

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JdbcSource:
    """A database source. Its JDBC driver jar must be on Spark's classpath.

    ``options`` holds the credentials and any Spark JDBC options. ``tables`` maps declared table names to database
    table names where they differ. A split column partitions a read across ``connections`` tasks: by range for numeric,
    date or timestamp columns, and by hash for string columns if the dialect is in ``HASH_PARTITION_TEMPLATES``.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    tables: Mapping[str, str] = field(default_factory=dict)
    split_columns: Mapping[str, str] = field(default_factory=PARTITION_COLUMNS.copy)
    connections: int = 8

    @property
    def dialect(self) -> str:
        return self.url.removeprefix("jdbc:").partition(":")[0]

    def table(self, name: str) -> DataFrame:
        return conform_to_schema(
            name, self._read(self.tables.get(name, name), self.split_columns.get(name))
        )

    def query(self, sql: str, split_column: str | None = None) -> DataFrame:
        """Run a statement in the database's own dialect and collation."""
        return self._read(as_subquery(sql), split_column)

    def _read(self, relation: str, split_column: str | None) -> DataFrame:
        unpartitioned_df = self._load(relation)
        if not split_column or self.connections < 2:
            return unpartitioned_df
        (split_field,) = unpartitioned_df.select(split_column).schema
        read_partitioned = (
            self._by_hash
            if isinstance(split_field.dataType, StringType)
            else self._by_range
        )
        return read_partitioned(relation, split_column)

    def _by_hash(self, relation: str, column: str) -> DataFrame:
        if self.dialect not in HASH_PARTITION_TEMPLATES:
            log.warning(
                "Reading over one connection: %s cannot be split on the text column %s",
                self.dialect,
                column,
            )
            return self._load(relation)
        partition_expr = HASH_PARTITION_TEMPLATES[self.dialect].format(
            column=column, shares=self.connections
        )
        return self._load(
            relation,
            [
                f"COALESCE({partition_expr}, 0) = {index}"
                for index in range(self.connections)
            ],
        )

    def _by_range(self, relation: str, column: str) -> DataFrame:
        """Read in range partitions. The outer ranges are unbounded and the first includes nulls, so no row is lost."""
        lower, upper = self.query(
            f"SELECT MIN({column}) AS lowest, MAX({column}) AS highest FROM {relation}"
        ).first()
        if lower is None:
            return self._load(relation)
        range_options = {
            "partitionColumn": column,
            "lowerBound": lower,
            "upperBound": upper,
            "numPartitions": self.connections,
        }
        return self._load(relation, **range_options)

    def _load(
        self,
        relation: str,
        predicates: list[str] | None = None,
        **range_options: object,
    ) -> DataFrame:
        properties = {
            key: str(value)
            for key, value in {
                "fetchsize": 10_000,
                **self.options,
                **range_options,
            }.items()
        }
        return self.spark.read.jdbc(
            self.url, relation, predicates=predicates, properties=properties
        )
