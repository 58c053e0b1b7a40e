"""The storage warehouse: a star schema of daily facts with host, array and snapshot date dimensions."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from fleetgauge.functions.names import short_host
from fleetgauge.functions.predicates import (
    all_not_null,
    contains_none,
    equals_none,
    is_set,
)
from fleetgauge.functions.units import mb_to_tb
from fleetgauge.operators.joins import broadcast_if_small, filter_by_keys, lookup
from fleetgauge.policy import DEFAULT_POLICY, Policy

# Foreign keys to the host and array dimensions. A pair can have several facts per day, one per volume.
HOST_ARRAY_KEYS = ("hosttk", "storagetk")


class Warehouse(NamedTuple):
    """The fact table and its three dimensions."""

    facts: DataFrame
    hosts: DataFrame
    arrays: DataFrame
    dates: DataFrame

    def snapshots(self, condition: Column) -> "Warehouse":
        """Filter snapshots by a condition on the date dimension. Facts from other snapshots are not read."""
        dates = self.dates.filter(condition)
        return self._replace(
            facts=filter_by_keys(self.facts, "datetk", dates.select("tk")), dates=dates
        )

    def latest(self) -> "Warehouse":
        """Filter to snapshots with the ``latest`` flag set, regardless of their date."""
        return self.snapshots(is_set("latest"))


def family_in_scope(policy: Policy) -> Column:
    """Return a predicate for arrays whose family is non-null and not excluded."""
    return equals_none("family", policy.excluded_families, policy.ignore_case)


def microcode_in_scope(policy: Policy) -> Column:
    """Return a predicate for arrays whose microcode version is non-null and contains no excluded substring."""
    return contains_none(
        "microcodeversion", policy.excluded_microcode_marks, policy.ignore_case
    )


def drop_placeholders(
    warehouse: Warehouse, policy: Policy = DEFAULT_POLICY
) -> Warehouse:
    """Drop hosts and arrays whose name is null or a placeholder."""
    has_valid_name = equals_none("name", policy.placeholder_names, policy.ignore_case)
    return warehouse._replace(
        hosts=warehouse.hosts.filter(has_valid_name),
        arrays=warehouse.arrays.filter(has_valid_name),
    )


def with_snapshot_day(
    facts: DataFrame, dates: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``snapshot_day`` to the facts from the date dimension."""
    date_lookup = dates.select(
        col("tk").alias("datetk"), col("fulldate").alias("snapshot_day")
    )
    return facts.join(broadcast_if_small(date_lookup), "datetk", how)


def get_daily_facts(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Return VM-mapped facts with non-null host and array keys, plus their day. No array scope filter is applied."""
    return with_snapshot_day(
        facts.filter(is_set("mappedbyvm") & all_not_null(*HOST_ARRAY_KEYS)), dates
    )


def select_host_names(hosts: DataFrame) -> DataFrame:
    """Select each host's key as ``hosttk`` and its short name as ``ESXiHost``."""
    return hosts.select(col("tk").alias("hosttk"), short_host("name").alias("ESXiHost"))


def rename_array_columns(arrays: DataFrame) -> DataFrame:
    """Rename array dimension columns to match the fact table's join key and the report column names."""
    return arrays.withColumnsRenamed(
        {"tk": "storagetk", "alias": "Array", "tier": "Tier"}
    )


def get_arrays_in_scope(
    arrays: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the in-scope arrays, with columns renamed for reporting."""
    return rename_array_columns(
        arrays.filter(family_in_scope(policy) & microcode_in_scope(policy))
    )


def with_dimensions(
    facts: DataFrame, hosts: DataFrame, arrays: DataFrame, hosts_first: bool = False
) -> DataFrame:
    """Join the facts to ``hosts`` on ``hosttk`` and to ``arrays`` on ``storagetk``.

    Both dimensions grow with the fleet, so neither is broadcast unless Spark finds it small enough. The first
    dimension's columns pass through the second join, so ``hosts_first`` is cheaper if fewer host columns are kept.
    """
    if hosts_first:
        return lookup(facts, hosts, "hosttk").join(arrays, "storagetk")
    return lookup(facts.join(arrays, "storagetk"), hosts, "hosttk")


def get_volumes(
    facts: DataFrame,
    hosts: DataFrame,
    arrays: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    hosts_first: bool = False,
) -> DataFrame:
    """Return VM-mapped facts for in-scope arrays, joined to ``hosts`` on ``hosttk``, with capacity in TB."""
    joined = with_dimensions(
        facts.filter(is_set("mappedbyvm")),
        hosts,
        get_arrays_in_scope(arrays, policy),
        hosts_first,
    )
    return joined.withColumns(
        {
            "AllocatedTB": mb_to_tb("provisionedcapacitymb"),
            "UsedTB": mb_to_tb("usedcapacitymb"),
        }
    )


def host_storage(warehouse: Warehouse, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return each host's volumes without deduplication or aggregation."""
    volumes = get_volumes(
        warehouse.facts, select_host_names(warehouse.hosts), warehouse.arrays, policy
    )
    return volumes.select("ESXiHost", "Array", "Tier", "AllocatedTB", "UsedTB")
