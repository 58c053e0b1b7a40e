"""Plan storage moves so that no array serves both fault zones.

An array that serves both must give up one zone's allocations, and that choice is independent for each array.
Keeping the zone with more allocated space therefore minimizes the data moved. Unzoned clusters are not moved.

Arrays that are full according to the asset register are excluded as targets. Moves are assigned round-robin, largest
first, to arrays in descending order of free space, followed by arrays of unknown capacity in ascending order of load.
This is a heuristic rather than exact bin packing, so each move reports its target's final free space.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    isnull,
    lit,
    struct,
    when,
)

from fleetgauge.functions.names import cluster_site
from fleetgauge.functions.numbers import exact_sum
from fleetgauge.functions.predicates import all_not_null, null_to_false
from fleetgauge.functions.units import TB_DECIMALS
from fleetgauge.operators.joins import lookup, union_by_name
from fleetgauge.operators.ordered import with_running_total
from fleetgauge.plans.compute.tags import in_zone
from fleetgauge.plans.storage.report import get_cluster_hosts
from fleetgauge.policy import DEFAULT_POLICY, FZ1, FZ2, Policy
from fleetgauge.workspace import materialize

# Target array pools in order of preference, with the columns on which an array must match the move.
_POOL_KEYS = {
    "same_site_and_tier": ("zone_tag", "site", "tier"),
    "same_site": ("zone_tag", "site"),
    "same_zone": ("zone_tag",),
}


def build_remediation_plan(
    host_map: DataFrame,
    host_storage: DataFrame,
    zones: DataFrame,
    capacities: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return one row per allocation to move.

    ``placement`` records how ``to_array`` was chosen: ``own_array`` if the cluster already uses it and it has the
    right tier and enough space, otherwise the best non-empty pool, or ``new_array`` if the zone has no array available.
    ``free_tb`` is the target's free space after all moves: negative if over capacity, null if its capacity is unknown.
    """
    cluster_allocations = lookup(
        _compute_cluster_allocations(host_map, host_storage),
        zones,
        "cluster_name",
        "left",
    )
    allocations = materialize(
        cluster_allocations.withColumn(
            "site", cluster_site("cluster_name", policy.sites)
        )
    )
    headroom = (col("capacity_tb") - col("load_tb")).alias("room_tb")
    arrays = materialize(
        lookup(
            _assign_array_zones(allocations), capacities, "array_alias", "left"
        ).select("*", headroom)
    )

    array_zones = arrays.select(
        "array_alias", "load_tb", "room_tb", col("zone_tag").alias("kept_zone")
    )
    zoned_allocations = lookup(
        allocations.filter(all_not_null("zone_tag")), array_zones, "array_alias"
    )
    zone_matches = col("zone_tag") == col("kept_zone")
    is_full = null_to_false(col("room_tb") <= 0)
    least_loaded = F.min(struct("load_tb", "array_alias", "room_tb")).alias("own")
    own_arrays = (
        zoned_allocations.filter(zone_matches & ~is_full)
        .groupBy("cluster_name", "tier")
        .agg(least_loaded)
    )
    to_move = lookup(
        zoned_allocations.filter(~zone_matches),
        own_arrays,
        ["cluster_name", "tier"],
        "left",
        match_nulls=True,
    )
    own_target = when(
        ~null_to_false(col("own.room_tb") < col("allocated_tb")), col("own.array_alias")
    )
    moves = materialize(
        to_move.withColumn("to_array", own_target).drop("own", "room_tb")
    )

    pool_moves = _assign_targets_round_robin(
        moves.filter(isnull("to_array")).drop("to_array"),
        arrays.filter(all_not_null("zone_tag") & ~is_full),
    )
    plan = materialize(
        union_by_name(
            moves.filter(all_not_null("to_array")).withColumn(
                "placement", lit("own_array")
            ),
            pool_moves,
        )
    )

    by_target = union_by_name(
        arrays.select(col("array_alias").alias("to_array"), "room_tb"), plan
    ).groupBy("to_array")
    free_tb = F.round(
        F.max("room_tb") - exact_sum(col("allocated_tb"), TB_DECIMALS), TB_DECIMALS
    )
    plan_with_free_tb = lookup(
        plan, by_target.agg(free_tb.alias("free_tb")), "to_array", "left"
    )
    move_columns = (
        "cluster_name",
        "zone_tag",
        col("array_alias").alias("from_array"),
        "to_array",
        "tier",
        "allocated_tb",
    )
    return plan_with_free_tb.select(*move_columns, "placement", "free_tb")


def compute_array_capacities(arrays: DataFrame, capacities: DataFrame) -> DataFrame:
    """Return total ``capacity_tb`` per ``array_alias``, or null unless all its arrays have a positive capacity."""
    valid_capacity = when(col("capacitytb") > 0, col("capacitytb"))
    aliases = arrays.select(
        col("tk").alias("storagetk"), col("alias").alias("array_alias")
    )
    by_alias = aliases.join(capacities, "storagetk", "left").groupBy("array_alias")
    return by_alias.agg(
        when(count(valid_capacity) == count("*"), F.sum(valid_capacity)).alias(
            "capacity_tb"
        )
    )


def _compute_cluster_allocations(
    host_map: DataFrame, host_storage: DataFrame
) -> DataFrame:
    """Return the allocated TB per cluster and array. Hosts share volumes, so the largest per-host total is used."""
    volumes = (
        host_storage.filter(all_not_null("Array"))
        .select("ESXiHost", "Array", "Tier", "AllocatedTB")
        .distinct()
    )
    host_totals = volumes.groupBy("ESXiHost", col("Array").alias("array_alias")).agg(
        F.min("Tier").alias("tier"),
        exact_sum(greatest("AllocatedTB", lit(0.0)), TB_DECIMALS).alias("tb"),
    )
    totals_with_cluster = lookup(
        host_totals,
        get_cluster_hosts(host_map).filter(all_not_null("cluster_name")),
        "ESXiHost",
    )
    return totals_with_cluster.groupBy("cluster_name", "array_alias").agg(
        F.min("tier").alias("tier"), F.max("tb").alias("allocated_tb")
    )


def _assign_array_zones(allocations: DataFrame) -> DataFrame:
    """Assign each array a ``zone_tag``, and return it with the array's tier, site and remaining ``load_tb``."""
    allocated_tb = col("allocated_tb")
    arrays = materialize(
        allocations.groupBy("array_alias").agg(
            F.min("tier").alias("tier"),
            F.max(struct("allocated_tb", "site"))["site"].alias("site"),
            F.min("zone_tag").alias("first_zone"),
            exact_sum(when(isnull("zone_tag"), allocated_tb), TB_DECIMALS).alias(
                "unzoned"
            ),
            *(
                exact_sum(when(in_zone(zone), allocated_tb), TB_DECIMALS).alias(zone)
                for zone in (FZ1, FZ2)
            ),
        )
    )
    zone_diff_tb = col(FZ1) - col(FZ2)
    zone = (
        when(zone_diff_tb > 0, FZ1)
        .when(zone_diff_tb < 0, FZ2)
        .otherwise(col("first_zone"))
    )

    # If one zone has no arrays, give it the cheapest one to reassign, provided the other zone keeps at least one.
    array_counts_by_zone = dict(arrays.groupBy(zone).count().collect())
    empty_zones = [name for name in (FZ1, FZ2) if name not in array_counts_by_zone]
    if len(empty_zones) == 1 and sum(array_counts_by_zone.values()) > 1:
        cheapest_array = (
            arrays.orderBy(F.abs(zone_diff_tb), "first_zone", "array_alias")
            .first()
            .array_alias
        )
        zone = when(col("array_alias") == cheapest_array, empty_zones[0]).otherwise(
            zone
        )

    remaining_tb = when(in_zone(FZ1), col(FZ1)).otherwise(col(FZ2)) + col("unzoned")
    zoned_arrays = arrays.withColumn("zone_tag", zone)
    return zoned_arrays.select(
        "array_alias", "tier", "site", "zone_tag", remaining_tb.alias("load_tb")
    )


def _assign_targets_round_robin(moves: DataFrame, arrays: DataFrame) -> DataFrame:
    """Match each move to its best non-empty pool, then distribute each pool's moves round-robin over its arrays."""
    pools = explode(
        array(*(_build_pool_struct(rank, name) for rank, name in enumerate(_POOL_KEYS)))
    ).alias("pool")
    pool_arrays = arrays.select(
        "room_tb", "load_tb", col("array_alias").alias("to_array"), pools
    )
    ranked_arrays = with_running_total(
        pool_arrays, ["pool"], [desc("room_tb"), "load_tb", "to_array"]
    )
    pool_sizes = pool_arrays.groupBy("pool").agg(count("*").alias("seats"))

    candidates = lookup(moves.select("*", pools), pool_sizes, "pool", "left")
    best_pool = F.min(when(all_not_null("seats"), struct("pool", "seats"))).alias(
        "best"
    )
    moves_with_pool = (
        candidates.groupBy(*moves.columns)
        .agg(best_pool)
        .select(*moves.columns, "best.*")
    )
    ranked_moves = with_running_total(
        moves_with_pool, ["pool"], [desc("allocated_tb"), "cluster_name", "array_alias"]
    )

    moves_with_slot = ranked_moves.withColumn(
        "running", (col("running") - 1) % col("seats") + 1
    )
    assigned_moves = lookup(
        moves_with_slot,
        ranked_arrays.select("pool", "running", "to_array"),
        ["pool", "running"],
        "left",
    )
    return assigned_moves.withColumn(
        "placement", coalesce("pool.name", lit("new_array"))
    )


def _build_pool_struct(rank: int, name: str) -> Column:
    return struct(
        lit(rank).alias("rank"),
        lit(name).alias("name"),
        array(*_POOL_KEYS[name]).alias("key"),
    )
