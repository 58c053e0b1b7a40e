"""A file-based table store with atomic multi-table commits.

Spark's overwrite mode deletes existing data before writing, so a failed run leaves nothing to read. Instead, each
transaction writes plain Parquet or CSV files to a new folder, then commits a small versioned manifest that
lists each table's current folders::

    <root>/commits/00000007.json
    <root>/data/write-<id>/<table>/[part=<value>/]...

Readers use the latest manifest. Committed files are immutable, so concurrent readers are unaffected by
writes; ``Store.superseded_folders`` lists the folders a retention job may delete. A store supports only one
writer at a time.
"""

import json
import math
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from itertools import count
from os import PathLike
from statistics import median_low

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import expr, isnotnull, lit
from pyspark.sql.types import StructType

from fleetgauge.errors import StoreError
from fleetgauge.filesystem import Location, OwnFolder
from fleetgauge.sinks.delimited import read_csv, write_csv

# Initial bucket count for a new store's bucketed tables. Defaults to one per cluster core.
BUCKETS_SETTING = "spark.fleetgauge.buckets"
# Bucket size above which ``Transaction.upkeep`` increases the bucket count.
BUCKET_BYTES_SETTING = "spark.fleetgauge.bucketBytes"
DEFAULT_BUCKET_BYTES = 64 * 1024**2
# Maximum number of folders per partition after ``Transaction.upkeep``.
MAX_FOLDERS = 12

_PARTITION_COLUMN = "part"
_FILTERED_OUT_COLUMN = "sifted_out"
_UNPARTITIONED = ""
_SAMPLED_BUCKETS = 5
_TIMESTAMP_SETTING = "spark.sql.parquet.outputTimestampType"


@dataclass(frozen=True)
class Table:
    """A table's name, schema and storage layout.

    ``columns`` is a DDL string; if set, the table reads as empty before its first write. ``partition_by`` is
    a SQL expression returning a non-null date or integer. Partitions can be read and overwritten individually.
    If ``sort_by`` is set, their files are sorted by that column so that filters on it can skip pages.
    """

    name: str
    columns: str | None = None
    partition_by: str | None = None
    file_format: str = "parquet"
    sort_by: str | None = None


def bucket_partition_expr(column: str) -> str:
    """Return a ``partition_by`` expression that hashes a key into buckets. The bucket count grows with the store."""
    return f"pmod(xxhash64({column}), {{buckets}})"


def utc_day_partition_expr(column: str) -> str:
    """Return a ``partition_by`` expression for a timestamp's UTC date, regardless of the session time zone."""
    return f"date_from_unix_date(int(floor(unix_seconds({column}) / 86400)))"


def write_files(writer: DataFrameWriter, table: Table, target: Location) -> None:
    """Write files to a new folder in the table's format."""
    if table.file_format == "csv":
        write_csv(writer, str(target))
    elif table.file_format == "parquet":
        writer.parquet(str(target))
    else:
        raise StoreError(
            f"Unsupported format {table.file_format!r}; expected parquet or csv"
        )


@contextmanager
def _use_int64_timestamps(spark: SparkSession) -> Iterator[None]:
    """Temporarily write Parquet timestamps as INT64. Spark's default, INT96, has no statistics for page skipping."""
    previous_type = spark.conf.get(_TIMESTAMP_SETTING)
    spark.conf.set(_TIMESTAMP_SETTING, "TIMESTAMP_MICROS")
    try:
        yield
    finally:
        spark.conf.set(_TIMESTAMP_SETTING, previous_type)


class Snapshot:
    """A view of the tables as of one commit. ``labels`` holds writer metadata, such as the last streaming batch."""

    def __init__(self, spark: SparkSession, root: Location, manifest: dict):
        self.spark = spark
        self.labels = manifest["labels"]
        self._root = root
        self._tables = manifest["tables"]

    def names(self) -> list[str]:
        return sorted(self._tables)

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(self._entry(name)["schema"])

    def partitions(self, name: str) -> list[str]:
        """Return the values of the non-empty partitions as strings."""
        return sorted(self._tables[name]["folders"]) if name in self._tables else []

    def folders(self, name: str, partitions: Collection | None = None) -> list[str]:
        """Return the paths of the table's current data folders, for tools that read the files directly."""
        folders = self._entry(name)["folders"]
        selected_partitions = (
            folders.keys()
            if partitions is None
            else folders.keys() & set(map(str, partitions))
        )
        return [
            str(self._root / folder)
            for partition in sorted(selected_partitions)
            for folder in folders[partition]
        ]

    def read(
        self, table: Table | str, partitions: Collection | None = None
    ) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        table = Table(table) if isinstance(table, str) else table
        if table.name not in self._tables and table.columns:
            return self._empty(table.columns)
        return self._load(table.name, self.folders(table.name, partitions))

    def _load(self, name: str, folders: list[str]) -> DataFrame:
        schema = self.schema(name)
        if not folders:
            return self._empty(schema)
        if self._entry(name)["format"] == "csv":
            return read_csv(self.spark, folders, schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def _entry(self, name: str) -> dict:
        if name not in self._tables:
            raise StoreError(f"No table {name} has been published in {self._root}")
        return self._tables[name]

    def _empty(self, schema: StructType | str) -> DataFrame:
        fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        columns = (lit(None).cast(field.dataType).alias(field.name) for field in fields)
        return self.spark.range(0).select(*columns).filter(lit(False))


class Transaction(Snapshot):
    """A set of uncommitted changes. It reads its own writes, and may write different tables concurrently."""

    def __init__(
        self, spark: SparkSession, root: Location, manifest: dict, folder: OwnFolder
    ):
        super().__init__(spark, root, manifest)
        self._folder = f"data/{folder.name}"
        self._manifest = manifest

    def touched_by(self, table: Table, df: DataFrame) -> list:
        """Collect the distinct partition values of ``df``: at most one per day or bucket."""
        return [
            partition
            for (partition,) in df.select(self._partition(table)).distinct().collect()
        ]

    def replace(
        self, table: Table, df: DataFrame, partitions: Collection | None = None
    ) -> DataFrame:
        """Overwrite the whole table, or only the given partitions, and return the written rows."""
        new_folders = self._write(table, df)
        if partitions is None:
            self._tables.pop(table.name, None)
        elif unexpected_partitions := new_folders.keys() - set(map(str, partitions)):
            raise StoreError(
                f"Rows for {table.name} fall outside the replaced partitions: {sorted(unexpected_partitions)}"
            )
        folders = self._folders_of(table, df.schema)
        for partition in partitions or ():
            folders.pop(str(partition), None)
        folders.update(
            {partition: [folder] for partition, folder in new_folders.items()}
        )
        return self.read(table, new_folders)

    def replace_sifted(
        self, table: Table, df: DataFrame, reject_column: str
    ) -> DataFrame:
        """Overwrite an unpartitioned Parquet table with the rows where ``reject_column`` is null; return the rest."""
        folder = self._new_folder(table)
        write_files(
            df.withColumn(
                _FILTERED_OUT_COLUMN, isnotnull(reject_column)
            ).write.partitionBy(_FILTERED_OUT_COLUMN),
            table,
            self._root / folder,
        )
        valid_folder = f"{folder}/{_FILTERED_OUT_COLUMN}=false"
        rejected_path = self._root / f"{folder}/{_FILTERED_OUT_COLUMN}=true"
        self._tables.pop(table.name, None)
        folders = self._folders_of(table, df.drop(reject_column).schema)
        if (self._root / valid_folder).exists():
            folders[_UNPARTITIONED] = [valid_folder]
        return (
            self.spark.read.schema(df.schema).parquet(str(rejected_path))
            if rejected_path.exists()
            else self._empty(df.schema)
        )

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df`` to the table and return the written rows."""
        folders = self._folders_of(table, df.schema)
        new_folders = self._write(table, df)
        for partition, folder in new_folders.items():
            folders.setdefault(partition, []).append(folder)
        return self._load(
            table.name, [str(self._root / folder) for folder in new_folders.values()]
        )

    def merge(
        self,
        table: Table,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        summary: DataFrame | None = None,
    ) -> list:
        """Upsert by applying ``merge_fn`` to the union of existing and new rows. Return the rewritten partitions.

        ``df`` is evaluated twice, unless a smaller ``summary`` with a row in each affected partition is provided.
        """
        affected_partitions = self.touched_by(table, df if summary is None else summary)
        self.replace(
            table,
            merge_fn(self.read(table, affected_partitions).unionByName(df)),
            affected_partitions,
        )
        return affected_partitions

    def compact(self, name: str) -> None:
        """Compact each partition that spans multiple folders into a single folder."""
        self._gather(
            name,
            {
                partition: 0
                for partition, folders in self._entry(name)["folders"].items()
                if len(folders) > 1
            },
        )

    def upkeep(self) -> None:
        """Rebucket and compact tables as needed to keep incremental writes cheap as the tables grow.

        Rebucketing at least doubles the bucket count, and compaction merges a folder only with at least as many bytes
        of newer folders, so each row is rewritten a logarithmic number of times.
        """
        bucketed_tables = [
            name
            for name in self.names()
            if "{buckets}" in (self._declared(name).partition_by or "")
        ]
        max_bucket_bytes = int(
            self.spark.conf.get(BUCKET_BYTES_SETTING, str(DEFAULT_BUCKET_BYTES))
        )
        if (
            size_ratio := max(
                map(self._typical_bucket_bytes, bucketed_tables), default=0
            )
            / max_bucket_bytes
        ) > 1:
            self._manifest["buckets"] *= math.ceil(size_ratio)
            for name in bucketed_tables:
                self.replace(self._declared(name), self.read(name))
        for name in self.names():
            partitions = self._entry(name)["folders"].items()
            start_indexes = {
                partition: self._first_small(folders)
                for partition, folders in partitions
                if len(folders) > MAX_FOLDERS
            }
            self._gather(name, start_indexes)

    def _typical_bucket_bytes(self, name: str) -> int:
        """Return the median size of a sample of buckets, so that one hot key does not skew the estimate."""
        sampled_folders = (
            self.folders(name, [bucket])
            for bucket in range(min(_SAMPLED_BUCKETS, self._manifest["buckets"]))
        )
        return median_low(
            sum(Location(self.spark, folder).size() for folder in folders)
            for folders in sampled_folders
        )

    def _first_small(self, folders: list[str]) -> int:
        sizes = [(self._root / folder).size() for folder in folders]
        return next(
            (i for i in range(MAX_FOLDERS) if sizes[i] <= sum(sizes[i + 1 :])),
            MAX_FOLDERS - 1,
        )

    def _gather(self, name: str, start_indexes: dict[str, int]) -> None:
        """Compact each given partition's folders, from its start index onward, into a single folder."""
        folders = self._entry(name)["folders"]
        if paths := [
            str(self._root / folder)
            for partition, start in start_indexes.items()
            for folder in folders[partition][start:]
        ]:
            new_folders = self._write(self._declared(name), self._load(name, paths))
            for partition, start in start_indexes.items():
                folders[partition][start:] = [new_folders[partition]]

    def _declared(self, name: str) -> Table:
        entry = self._entry(name)
        return Table(
            name,
            partition_by=entry["partition_by"],
            file_format=entry["format"],
            sort_by=entry.get("sort_by"),
        )

    def _new_folder(self, table: Table) -> str:
        names = (
            f"{self._folder}/{table.name}{f'-{suffix}' if suffix else ''}"
            for suffix in count()
        )
        return next(name for name in names if not (self._root / name).exists())

    def _partition(self, table: Table) -> Column:
        return expr(table.partition_by.format(buckets=self._manifest["buckets"]))

    def _folders_of(self, table: Table, schema: StructType) -> dict[str, list[str]]:
        """Register the table if it is new, validate its schema and layout, and return its folders by partition."""
        layout = {"format": table.file_format, "partition_by": table.partition_by}
        entry = self._tables.setdefault(
            table.name, {**layout, "schema": schema.jsonValue(), "folders": {}}
        )
        schema_matches = self.schema(table.name).simpleString() == schema.simpleString()
        if not schema_matches or any(
            entry[key] != value for key, value in layout.items()
        ):
            raise StoreError(
                f"Table {table.name} was published with other columns, partitions or format"
            )
        if table.sort_by:
            entry["sort_by"] = table.sort_by
        return entry["folders"]

    def _write(self, table: Table, df: DataFrame) -> dict[str, str]:
        folder = self._new_folder(table)
        target = self._root / folder
        writer = df.write
        if table.partition_by:
            # Rebalance to avoid small files while still splitting large partitions across tasks.
            partitioned_df = df.withColumn(
                _PARTITION_COLUMN, self._partition(table)
            ).hint("rebalance", _PARTITION_COLUMN)
            if table.sort_by:
                partitioned_df = partitioned_df.sortWithinPartitions(
                    _PARTITION_COLUMN, table.sort_by
                )
            writer = partitioned_df.write.partitionBy(_PARTITION_COLUMN)
        with _use_int64_timestamps(df.sparkSession) if table.sort_by else nullcontext():
            write_files(writer, table, target)
        if not table.partition_by:
            return {_UNPARTITIONED: folder}
        return {
            child.partition("=")[2]: f"{folder}/{child}" for child in target.children()
        }


class Store:
    """A versioned collection of tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str | PathLike):
        self.spark = spark
        self.root = Location(spark, root)

    def version(self) -> int:
        """Return the number of commits, using binary search because streaming jobs create many of them."""
        upper_bound = 1
        while self._commit_file(upper_bound).exists():
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            key=lambda version: not self._commit_file(version).exists(),
        )

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest commit. Use a single snapshot for consistent reads across tables."""
        return Snapshot(self.spark, self.root, self._manifest(self.version()))

    def read(
        self, table: Table | str, partitions: Collection | None = None
    ) -> DataFrame:
        return self.snapshot().read(table, partitions)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits when the block exits and rolls back if it raises."""
        version = self.version()
        manifest = self._manifest(version)
        folder = (self.root / "data").new_folder("write")
        try:
            yield Transaction(self.spark, self.root, manifest, folder)
        except Exception:
            folder.remove()
            raise
        if not self._commit_file(version + 1).create(json.dumps(manifest)):
            folder.remove()
            raise StoreError(
                f"Another writer changed {self.root} meanwhile; nothing was committed"
            )

    def superseded_folders(self) -> list[str]:
        """Return the data folders referenced by earlier commits but not by the latest one."""
        latest_version = self.version()
        earlier_folders = set().union(
            *(self._all_folders(version) for version in range(1, latest_version))
        )
        return sorted(earlier_folders - self._all_folders(latest_version))

    def _all_folders(self, version: int) -> set[str]:
        snapshot = Snapshot(self.spark, self.root, self._manifest(version))
        return {
            folder for name in snapshot.names() for folder in snapshot.folders(name)
        }

    def _manifest(self, version: int) -> dict:
        if version:
            return json.loads(self._commit_file(version).read_text())
        num_buckets = (
            self.spark.conf.get(BUCKETS_SETTING, None)
            or self.spark.sparkContext.defaultParallelism
        )
        return {"buckets": int(num_buckets), "labels": {}, "tables": {}}

    def _commit_file(self, version: int) -> Location:
        return self.root / f"commits/{version:08d}.json"
