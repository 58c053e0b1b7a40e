"""Plan host moves that give under-provisioned clusters a spare host and make hardware uniform.

A host moves only within its *pool*: the clusters in the same fault zone and data centre whose modal (most common)
configuration matches the host's. A cluster donates hosts only if it retains a spare host's worth of memory.

1. Clusters that would have no spare host without their outliers receive hosts from their pool. Overcommitted
   clusters have priority, then smaller deficits, to help as many clusters as possible. Other clusters'
   outliers are assigned before surplus hosts, each in ascending order of VM count.
2. Each cluster that now has enough capacity moves its remaining outliers to the clusters with the least
   headroom in their pools.

The plan skips clusters that are unzoned, out of scope or missing a memory reading, and hosts whose
cluster or hardware is missing or ambiguous in the inventory. Every cluster that still has a problem after
the moves is listed with the reason.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_distinct,
    desc,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    stack,
    struct,
    when,
)

from fleetgauge.functions.names import base_name
from fleetgauge.functions.numbers import exact_sum
from fleetgauge.functions.predicates import (
    all_not_null,
    contains_none,
    is_null_or_not_in,
)
from fleetgauge.functions.units import GB_DECIMALS
from fleetgauge.operators.grouping import drop_non_unique_keys, count_by_key
from fleetgauge.operators.joins import lookup, union_by_name
from fleetgauge.operators.ordered import with_running_total
from fleetgauge.plans.capacity.hosts import (
    MODAL_CONFIG_COLUMNS,
    get_cluster_members,
    with_modal_config,
)
from fleetgauge.plans.compute.feed import MEMORY_GB
from fleetgauge.plans.compute.inventory import (
    CONFIG_COLUMNS,
    count_vms_per_host,
    filter_hosts_in_scope,
    drop_excluded_clusters,
)
from fleetgauge.policy import DEFAULT_POLICY, Policy
from fleetgauge.workspace import materialize

# Minimum number of hosts with the modal configuration that a donor cluster must retain.
MIN_HOSTS = 2

_LOCATION_COLUMNS = ("zone_tag", "datacenter")
_POOL_KEYS = (*_LOCATION_COLUMNS, *CONFIG_COLUMNS)


def build_rebalance_plan(
    hosts: DataFrame,
    vms: DataFrame,
    feed: DataFrame,
    zones: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Build the rebalance plan, with two row types distinguished by ``action``.

    A ``move`` row gives a host, the number of VMs to evacuate first and the purpose of the move. An ``unresolved``
    row gives a ``from_cluster``, its remaining ``problem`` (``mixed_hardware``, ``overcommitted`` or
    ``no_spare_host``) and the ``reason`` the plan could not fix it.
    """
    members = materialize(_get_eligible_hosts(hosts, vms, feed, zones, policy))
    by_pool = members.filter(~col("is_outlier")).groupBy(*_POOL_KEYS)
    pools = by_pool.agg(count_distinct("cluster_name").alias("pool_clusters"))
    movable_hosts = lookup(members, pools, _POOL_KEYS)
    clusters = materialize(_compute_cluster_surplus(movable_hosts))

    shortage_moves = materialize(_plan_shortage_moves(movable_hosts, clusters))
    outlier_moves = _plan_outlier_moves(movable_hosts, clusters, shortage_moves)
    moves = materialize(
        union_by_name(
            shortage_moves.withColumn("covers_shortage", lit(True)), outlier_moves
        )
    ).select(
        lit("move").alias("action"),
        "fullname",
        col("cluster_name").alias("from_cluster"),
        "to_cluster",
        *_POOL_KEYS,
        "active_vms",
        col("is_outlier").alias("removes_outlier"),
        isnotnull("covers_shortage").alias("covers_shortage"),
    )
    with_pools = lookup(members, pools, _POOL_KEYS, "left")
    return union_by_name(
        moves,
        _find_unresolved_clusters(
            _compute_cluster_outcomes(hosts, feed, zones, with_pools, moves), policy
        ),
    )


def _compute_cluster_outcomes(
    hosts: DataFrame,
    feed: DataFrame,
    zones: DataFrame,
    members: DataFrame,
    moves: DataFrame,
) -> DataFrame:
    """Compute the post-move state of every cluster in the inventory or feed, including skipped clusters."""
    unmoved, unmoved_eligible = (
        lookup(df, moves, "fullname", "anti")
        for df in (get_cluster_members(hosts, *CONFIG_COLUMNS), members)
    )
    config = struct(*CONFIG_COLUMNS).alias("config")
    memory_gb = col("memorysize")
    cluster_records = union_by_name(
        unmoved.select("cluster_name", config),
        unmoved_eligible.select(
            "cluster_name",
            "allocable_gb",
            "usual_memorysize",
            "is_outlier",
            "pool_clusters",
        ),
        moves.select(
            col("to_cluster").alias("cluster_name"), memory_gb.alias("gained_gb")
        ),
        moves.select(
            col("from_cluster").alias("cluster_name"), (-memory_gb).alias("gained_gb")
        ),
        feed.select(col("CL_NAME").alias("cluster_name"), MEMORY_GB, "DATACENTER"),
        zones,
    )
    post_move_gb = F.min("allocable_gb") + exact_sum(col("gained_gb"), GB_DECIMALS)
    return cluster_records.groupBy(col("cluster_name").alias("cluster")).agg(
        F.min("zone_tag").alias("zone_tag"),
        bool_or(all_not_null(MEMORY_GB, "DATACENTER")).alias("has_reading"),
        (F.min("config") != F.max("config")).alias("is_mixed"),
        coalesce(post_move_gb, F.min(MEMORY_GB)).alias("left_gb"),
        F.min("usual_memorysize").alias("host_gb"),
        bool_or("is_outlier").alias("keeps_outlier"),
        bool_or(col("is_outlier") & isnull("pool_clusters")).alias(
            "outlier_fits_nowhere"
        ),
    )


def _find_unresolved_clusters(outcomes: DataFrame, policy: Policy) -> DataFrame:
    in_scope = contains_none(
        "cluster", policy.excluded_cluster_marks, policy.ignore_case
    )
    skip_reason = (
        when(
            ~(
                in_scope
                & is_null_or_not_in(base_name("cluster"), policy.excluded_base_names)
            ),
            "out_of_scope",
        )
        .when(isnull("zone_tag"), "no_single_zone")
        .when(~col("has_reading"), "no_feed_reading")
        .when(isnull("host_gb"), "no_usable_host")
    )
    mixed_reason = (
        skip_reason.when(col("outlier_fits_nowhere"), "no_cluster_for_outlier")
        .when(col("keeps_outlier"), "needs_its_outliers")
        .otherwise("hosts_in_doubt")
    )
    shortage = when(col("left_gb") < 0, "overcommitted").when(
        col("left_gb") < col("host_gb"), "no_spare_host"
    )
    problems = stack(
        lit(2),
        when(col("is_mixed"), "mixed_hardware"),
        mixed_reason,
        shortage,
        skip_reason.otherwise("pool_exhausted"),
    )
    from_cluster = col("cluster").alias("from_cluster")
    action = lit("unresolved").alias("action")
    unpivoted = outcomes.select(
        action, from_cluster, "zone_tag", problems.alias("problem", "reason")
    )
    return unpivoted.filter(all_not_null("from_cluster", "problem"))


def _get_eligible_hosts(
    hosts: DataFrame, vms: DataFrame, feed: DataFrame, zones: DataFrame, policy: Policy
) -> DataFrame:
    """Return eligible hosts with their VM count and their cluster's location, memory and modal configuration."""
    unambiguous_hosts = drop_non_unique_keys(
        hosts.select("fullname", "cluster", *CONFIG_COLUMNS).distinct(), ["fullname"]
    )
    valid_hosts = unambiguous_hosts.filter(
        all_not_null("fullname", *CONFIG_COLUMNS) & (col("memorysize") > 0)
    )
    in_scope_hosts = drop_excluded_clusters(
        filter_hosts_in_scope(valid_hosts, policy), policy
    )

    min_reading = F.min(
        struct(
            col(MEMORY_GB).alias("allocable_gb"), col("DATACENTER").alias("datacenter")
        )
    )
    by_cluster = feed.filter(all_not_null(MEMORY_GB, "DATACENTER")).groupBy(
        col("CL_NAME").alias("cluster_name")
    )
    clusters = (
        by_cluster.agg(min_reading.alias("lowest"))
        .select("cluster_name", "lowest.*")
        .join(zones, "cluster_name")
    )

    members = lookup(
        with_modal_config(in_scope_hosts.withColumnRenamed("cluster", "cluster_name")),
        clusters,
        "cluster_name",
    )
    return lookup(members, count_vms_per_host(vms), "fullname", "left").fillna(
        {"active_vms": 0}
    )


def _compute_cluster_surplus(movable_hosts: DataFrame) -> DataFrame:
    """Return each cluster's pool keys and ``surplus``: hosts beyond one spare after its movable outliers are removed."""
    outlier_gb = exact_sum(when(col("is_outlier"), col("memorysize")), GB_DECIMALS)
    by_cluster = movable_hosts.groupBy(
        "cluster_name",
        "allocable_gb",
        "usual_hosts",
        *_LOCATION_COLUMNS,
        *MODAL_CONFIG_COLUMNS,
    )
    surplus = (col("allocable_gb") - outlier_gb) / col("usual_memorysize") - 1
    return by_cluster.agg(floor(surplus).alias("surplus")).withColumnsRenamed(
        dict(zip(MODAL_CONFIG_COLUMNS, CONFIG_COLUMNS))
    )


def _select_surplus_hosts(movable_hosts: DataFrame, clusters: DataFrame) -> DataFrame:
    """Select the outliers and surplus hosts that donor clusters can release."""
    spare_count = least("surplus", col("usual_hosts") - MIN_HOSTS).alias("spare")
    donor_hosts = lookup(
        movable_hosts,
        clusters.filter(col("surplus") >= 0).select("cluster_name", spare_count),
        "cluster_name",
    )
    ranked = with_running_total(
        donor_hosts, ["cluster_name", "is_outlier"], ["active_vms", "fullname"]
    )
    return ranked.filter(col("is_outlier") | (col("running") <= col("spare"))).select(
        *movable_hosts.columns
    )


def _plan_shortage_moves(movable_hosts: DataFrame, clusters: DataFrame) -> DataFrame:
    """Rank each pool's available hosts and assign consecutive rank ranges to its under-provisioned clusters."""
    host_order = [desc("is_outlier"), "active_vms", "fullname"]
    available_hosts = with_running_total(
        _select_surplus_hosts(movable_hosts, clusters), _POOL_KEYS, host_order
    )
    deficit_clusters = lookup(
        clusters.filter(col("surplus") < 0),
        count_by_key(available_hosts, _POOL_KEYS, "supply"),
        _POOL_KEYS,
    )
    demand = deficit_clusters.withColumn("need", -greatest("surplus", -col("supply")))
    priority_order = [
        col("allocable_gb") >= 0,
        desc("surplus"),
        "allocable_gb",
        "cluster_name",
    ]
    cumulative_demand = with_running_total(demand, _POOL_KEYS, priority_order, "need")

    first_rank = col("running") - col("need") + 1
    last_rank = least("running", "supply")
    host_rank = explode(
        when(first_rank <= last_rank, sequence(first_rank, last_rank))
    ).alias("running")
    return lookup(
        available_hosts,
        cumulative_demand.select(*_POOL_KEYS, _target_cluster_column(), host_rank),
        [*_POOL_KEYS, "running"],
    )


def _plan_outlier_moves(
    movable_hosts: DataFrame, clusters: DataFrame, shortage_moves: DataFrame
) -> DataFrame:
    """Assign remaining outliers round-robin within their pools, provided the source cluster retains a spare host."""
    gained_counts = count_by_key(
        shortage_moves.select(col("to_cluster").alias("cluster_name")),
        ["cluster_name"],
        "gained",
    )
    updated_clusters = lookup(clusters, gained_counts, "cluster_name", "left").fillna(
        {"gained": 0}
    )
    donors = updated_clusters.filter(col("surplus") + col("gained") >= 0)
    outliers = lookup(
        lookup(movable_hosts.filter("is_outlier"), donors, "cluster_name", "semi"),
        shortage_moves,
        "fullname",
        "anti",
    )

    ranked_targets = with_running_total(
        updated_clusters, _POOL_KEYS, [col("surplus") + col("gained"), "cluster_name"]
    )
    ranked_outliers = with_running_total(outliers, _POOL_KEYS, ["fullname"])
    assignments = ranked_outliers.withColumn(
        "running", (col("running") - 1) % col("pool_clusters") + 1
    )
    return lookup(
        assignments,
        ranked_targets.select(*_POOL_KEYS, "running", _target_cluster_column()),
        [*_POOL_KEYS, "running"],
    )


def _target_cluster_column() -> Column:
    return col("cluster_name").alias("to_cluster")
