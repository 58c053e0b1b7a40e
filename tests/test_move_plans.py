"""Simulate the storage and host move plans to check that they meet their goals and satisfy all constraints."""

from collections import Counter, defaultdict
from itertools import product

import pytest

from fleetgauge import Fleet
from fleetgauge.plans.capacity.queries import host_rebalance_plan
from fleetgauge.plans.capacity.rebalance import MIN_HOSTS
from fleetgauge.plans.zones.queries import zone_remediation_plan
from fleetgauge.policy import CLUSTER_ENTITY, ZONE_TAGS
from tests.compare import assert_rows_equal, collect_rows
from tests.fleets import GIB, build_linked_tables, write_fleet

FLEETS = ["sample_fleet", "messy_fleet", "empty_fleet"]


def build_storage_plan(spark, folder, links, tiers=None):
    """Build a zone remediation plan, assigning clusters whose names end in 1 or 2 to FZ1 or FZ2."""
    zones = {cluster: f"FZ{cluster[-1]}" for cluster, *_ in links}
    return zone_remediation_plan(
        spark, write_fleet(folder, **build_linked_tables(links, zones, tiers))
    )


@pytest.mark.parametrize("fleet", FLEETS)
def test_no_array_serves_both_zones_after_the_moves(spark, request, fleet):
    folder = request.getfixturevalue(fleet)
    links = set(collect_rows(Fleet.open(spark, folder).links))
    zones = dict(collect_rows(Fleet.open(spark, folder).zones))
    plan = zone_remediation_plan(spark, folder).collect()
    moves = {(move.cluster_name, move.from_array): move.to_array for move in plan}

    def find_cross_zone_arrays(pairs):
        fz1, fz2 = (
            {array for cluster, array in pairs if zones.get(cluster) == zone}
            for zone in ZONE_TAGS
        )
        return fz1 & fz2

    assert len(moves) == len(plan) and moves.keys() <= links
    assert {array for _, array in moves} == find_cross_zone_arrays(links)
    assert set(moves.values()) <= {array for _, array in links}
    assert not find_cross_zone_arrays(
        {(cluster, moves.get((cluster, array), array)) for cluster, array in links}
    )


def test_zone_assignment_minimizes_data_moved(spark, tmp_path):
    links = [
        ("a1", "p", 5),
        ("b2", "p", 2),
        ("c2", "p", 2),
        ("a1", "q", 1),
        ("b2", "q", 9),
        ("d1", "r", 3),
    ]
    links += [("c2", "r", 3), ("unzoned", "r", 50), ("d1", "s", 4)]
    assignments = (dict(zip("pqrs", zones)) for zones in product("12", repeat=4))
    min_moved_tb = min(
        sum(
            tb
            for name, array, tb in links
            if name[-1] not in ("d", zone_by_array[array])
        )
        for zone_by_array in assignments
    )
    assert (
        sum(
            move.allocated_tb
            for move in build_storage_plan(spark, tmp_path, links).collect()
        )
        == min_moved_tb
    )


@pytest.mark.usefixtures("as_if_large")
def test_moves_follow_placement_priority_and_spread_across_arrays(spark, tmp_path):
    links = [("KCbig1", "shared", 99), ("KCbig1", "slow", 99), ("KCtier2", "slow", 1)]
    links += [
        ("KCown2", "shared", 1),
        ("KCown2", "full", 30),
        ("KCother2", "roomy", 2),
        ("LSfar2", "far", 1),
    ]
    links += [
        ("KClarge2", "shared", 8),
        ("KCsmall2", "shared", 3),
        ("nowhere2", "shared", 1),
    ]
    plan_df = build_storage_plan(spark, tmp_path, links, tiers={"slow": "Bronze"})
    assert_rows_equal(
        plan_df.select("cluster_name", "from_array", "to_array", "placement"),
        [
            ("KCown2", "shared", "full", "own_array"),
            ("KClarge2", "shared", "roomy", "same_site_and_tier"),
            ("KCsmall2", "shared", "full", "same_site_and_tier"),
            ("KCtier2", "slow", "roomy", "same_site"),
            ("nowhere2", "shared", "far", "same_zone"),
        ],
    )


def test_zone_left_without_arrays_is_assigned_lowest_cost_array(spark, tmp_path):
    plan_df = build_storage_plan(
        spark,
        tmp_path,
        [("a1", "p", 9), ("b2", "p", 1), ("c1", "q", 3), ("d2", "q", 2)],
    )
    assert_rows_equal(
        plan_df.select("cluster_name", "from_array", "to_array"),
        [("b2", "p", "q"), ("c1", "q", "p")],
    )


def test_single_shared_array_requires_new_array(spark, tmp_path):
    plan_df = build_storage_plan(spark, tmp_path, [("a1", "p", 9), ("b2", "p", 1)])
    assert_rows_equal(
        plan_df, [("b2", "FZ2", "p", None, "Gold", 1.0, "new_array", None)]
    )


@pytest.mark.parametrize(("capacity", "free"), [(20, 3.0), (16, -1.0), (0, None)])
def test_moves_report_remaining_target_capacity(spark, tmp_path, capacity, free):
    links = [
        ("a1", "p", 99),
        ("b2", "p", 4),
        ("c2", "p", 2),
        ("d2", "q", 10),
        ("unzoned", "q", 1),
    ]
    tables = build_linked_tables(
        links, {cluster: f"FZ{cluster[-1]}" for cluster, *_ in links}
    )
    plan_df = zone_remediation_plan(
        spark, write_fleet(tmp_path, **tables, array_capacity=[(1, "North", capacity)])
    )
    assert_rows_equal(
        plan_df.select("cluster_name", "to_array", "free_tb"),
        [("b2", "q", free), ("c2", "q", free)],
    )


def test_moves_skip_full_arrays_and_prefer_free_capacity(spark, tmp_path):
    links = [
        ("a1", "p", 99),
        ("b2", "p", 4),
        ("b2", "q", 1),
        ("c2", "r", 1),
        ("d2", "s", 50),
    ]
    tables = build_linked_tables(
        links, {cluster: f"FZ{cluster[-1]}" for cluster, *_ in links}
    )
    capacities = [(1, "North", 3), (2, "North", 1), (3, "North", 60)]
    plan_df = zone_remediation_plan(
        spark, write_fleet(tmp_path, **tables, array_capacity=capacities)
    )
    assert_rows_equal(
        plan_df.select("cluster_name", "to_array", "free_tb"), [("b2", "s", 6.0)]
    )


def test_host_moves_cover_shortages_and_remove_outliers(spark, tmp_path):
    # Per cluster: zone, data centre, allocable GiB and host models. Every host has 100 GiB of memory.
    clusters = {
        "short": ("FZ1", "North", -50, "AA"),
        "hopeless": ("FZ1", "North", -(10**290), "AA"),
        "rich": ("FZ1", "North", 250, "AAAA"),
        "mixed": ("FZ1", "North", 200, "BBA"),
        "tight": ("FZ1", "North", 100, "CCB"),
        "helper": ("FZ1", "North", 900, "CCC"),
        "stuck": ("FZ1", "North", 100, "DDB"),
        "other_zone": ("FZ2", "North", 900, "AAAAB"),
        "other_place": ("FZ1", "South", 900, "AAAA"),
    }
    folder = write_fleet(
        tmp_path,
        host_hw=[
            ("vc", name, f"{name}{i}", model, "cpu", 100.0)
            for name, (*_, models) in clusters.items()
            for i, model in enumerate(models)
        ],
        vm_inv=[
            ("u0", "rich0", 1),
            ("u1", "rich1", 1),
            ("u2", "rich2", 0),
            ("u3", "mixed2", 1),
        ],
        capacity_feed=[
            (name, "", str(gb * GIB), "", "", datacenter)
            for name, (_, datacenter, gb, _) in clusters.items()
        ],
        tag_assignment=[
            (name, zone, CLUSTER_ENTITY) for name, (zone, *_) in clusters.items()
        ],
    )
    plan_df = host_rebalance_plan(spark, folder)
    assert_rows_equal(
        plan_df.filter("action = 'move'").select(
            "fullname", "to_cluster", "active_vms", "removes_outlier", "covers_shortage"
        ),
        [
            ("mixed2", "short", 1, True, True),
            ("rich2", "short", 0, False, True),
            ("helper0", "tight", 0, False, True),
            ("tight2", "mixed", 0, True, False),
        ],
    )
    assert_rows_equal(
        plan_df.filter("action != 'move'").select("from_cluster", "problem", "reason"),
        [
            ("hopeless", "overcommitted", "pool_exhausted"),
            ("stuck", "mixed_hardware", "needs_its_outliers"),
            ("other_zone", "mixed_hardware", "no_cluster_for_outlier"),
        ],
    )


def test_excluded_clusters_are_reported_with_reason(spark, tmp_path):
    hosts = [
        ("vc", name, f"{name}{model}", model, "cpu", 100.0)
        for name in ("NSX", "unzoned", "unread")
        for model in "AB"
    ]
    hosts += [
        ("vc", "doubt", "d1", "A", "cpu", 100.0),
        ("vc", "doubt", "d2", "A", "cpu", 0.0),
    ]
    allocable_gb = {
        "NSX": 900,
        "unzoned": -1,
        "hostless": -1,
        "doubt": 50,
        "healthy": 5,
    }
    folder = write_fleet(
        tmp_path,
        host_hw=hosts,
        capacity_feed=[
            (name, "", str(gb * GIB), "", "", "North")
            for name, gb in allocable_gb.items()
        ],
        tag_assignment=[
            (name, "FZ1", CLUSTER_ENTITY)
            for name in ("NSX", "unread", "hostless", "doubt")
        ],
    )
    assert_rows_equal(
        host_rebalance_plan(spark, folder).select("from_cluster", "problem", "reason"),
        [
            ("NSX", "mixed_hardware", "out_of_scope"),
            ("unzoned", "mixed_hardware", "no_single_zone"),
            ("unzoned", "overcommitted", "no_single_zone"),
            ("unread", "mixed_hardware", "no_feed_reading"),
            ("hostless", "overcommitted", "no_usable_host"),
            ("doubt", "mixed_hardware", "hosts_in_doubt"),
            ("doubt", "no_spare_host", "pool_exhausted"),
        ],
    )


@pytest.mark.parametrize("fleet", FLEETS)
def test_host_moves_satisfy_zone_hardware_and_spare_host_constraints(
    spark, request, fleet
):
    folder = request.getfixturevalue(fleet)
    tables = Fleet.open(spark, folder)
    zones = dict(collect_rows(tables.zones))
    readings = collect_rows(
        tables.feed.select("MEM_CAPACITY_ALLOCABLE_C", "DATACENTER", "CL_NAME").dropna()
    )
    allocable_gb = {name: gb for gb, _, name in sorted(readings, reverse=True)}
    datacenters = {
        name: datacenter for _, datacenter, name in sorted(readings, reverse=True)
    }

    host_rows = set(
        collect_rows(
            tables["host_hw"].select(
                "fullname", "cluster", "model", "cpumodel", "memorysize"
            )
        )
    )
    hostname_counts = Counter(host[0] for host in host_rows)
    config_counts = defaultdict(Counter)
    for host in host_rows:
        if hostname_counts[host[0]] == 1 and None not in host and host[4] > 0:
            config_counts[host[1]][host[2:]] += 1
    dominant_configs = {
        name: max(
            sorted(counts), key=lambda candidate: (counts[candidate], candidate[1:])
        )
        for name, counts in config_counts.items()
    }

    plan = host_rebalance_plan(spark, folder).filter("action = 'move'").collect()
    assert plan or fleet != "sample_fleet"
    assert len({move.fullname for move in plan}) == len(plan)
    for move in plan:
        source = move.from_cluster
        target = move.to_cluster
        config = (move.model, move.cpumodel, move.memorysize)
        assert (move.fullname, source, *config) in host_rows and source != target
        assert (
            (zones[source], datacenters[source])
            == (zones[target], datacenters[target])
            == (move.zone_tag, move.datacenter)
        )
        assert config == dominant_configs[target] and move.removes_outlier == (
            config != dominant_configs[source]
        )
        assert move.removes_outlier or move.covers_shortage
        for cluster, delta in ((source, -1), (target, 1)):
            allocable_gb[cluster] += delta * move.memorysize
            config_counts[cluster][config] += delta
    for move in plan:
        source = move.from_cluster
        assert allocable_gb[source] >= dominant_configs[source][2] - 1e-6
        assert (
            move.removes_outlier
            or config_counts[source][dominant_configs[source]] >= MIN_HOSTS
        )
