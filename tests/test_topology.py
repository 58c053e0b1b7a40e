"""Compare hop distances and inferred zones with brute-force results over cluster pairs."""

import random
from collections import Counter, defaultdict
from itertools import count

import pytest

from fleetgauge import Fleet
from fleetgauge.plans.zones.queries import (
    infer_missing_zones,
    shared_failure_domains,
    zone_separation_hops,
)
from tests.compare import assert_rows_equal, collect_rows
from tests.fleets import build_linked_tables, write_fleet

FLEETS = ["sample_fleet", "messy_fleet", "sparse_fleet", "empty_fleet"]


@pytest.fixture(scope="module")
def sparse_fleet(tmp_path_factory):
    """Build a sparse random graph, a chain with tied votes at its midpoint, and a tie broken in a later iteration."""
    rng = random.Random(3)
    links = [(f"c{rng.randrange(120)}", f"a{rng.randrange(90)}") for _ in range(170)]
    zones = {f"c{i}": rng.choice(["FZ1", "FZ2"]) for i in range(40)}
    links += [(f"chain{i}", f"link{i + offset}") for i in range(9) for offset in (0, 1)]
    zones |= {"chain0": "FZ1", "chain8": "FZ2"}
    links += [
        ("torn", "x"),
        ("one", "x"),
        ("two", "x"),
        ("two", "y"),
        ("late", "y"),
        ("late", "z"),
        ("torn", "z"),
    ]
    zones |= {"one": "FZ1", "two": "FZ2"}
    return write_fleet(
        tmp_path_factory.mktemp("sparse"), **build_linked_tables(links, zones)
    )


def get_arrays_and_zones(spark, fleet_dir):
    fleet = Fleet.open(spark, fleet_dir)
    arrays = defaultdict(set)
    for cluster, array in collect_rows(fleet.links):
        arrays[cluster].add(array)
    return arrays, {
        cluster: zone
        for cluster, zone in collect_rows(fleet.zones)
        if cluster in arrays
    }


@pytest.mark.parametrize("fleet", FLEETS)
def test_hops_match_breadth_first_search(spark, request, fleet):
    fleet_dir = request.getfixturevalue(fleet)
    arrays, zones = get_arrays_and_zones(spark, fleet_dir)

    def find_nearest_in_other_zone(start):
        visited = {start}
        for hops in count(1):
            reachable_arrays = set().union(*(arrays[cluster] for cluster in visited))
            frontier = {
                cluster for cluster in arrays if arrays[cluster] & reachable_arrays
            } - visited
            if not frontier:
                return None, None
            if other_zone_clusters := [
                cluster
                for cluster in frontier
                if zones.get(cluster, zones[start]) != zones[start]
            ]:
                return hops, min(other_zone_clusters)
            visited |= frontier

    assert_rows_equal(
        zone_separation_hops(spark, fleet_dir),
        [
            (name, zone, *find_nearest_in_other_zone(name))
            for name, zone in zones.items()
        ],
    )


@pytest.mark.parametrize("fleet", FLEETS)
def test_inferred_zones_match_brute_force_label_propagation(spark, request, fleet):
    fleet_dir = request.getfixturevalue(fleet)
    arrays, zones = get_arrays_and_zones(spark, fleet_dir)
    expected = {cluster: (None,) * 4 for cluster in arrays if cluster not in zones}
    for iteration in count(1):
        previous_zones = dict(zones)
        for cluster in arrays.keys() - previous_zones.keys():
            votes = Counter(
                zone
                for voter, zone in previous_zones.items()
                for _ in arrays[voter] & arrays[cluster]
            )
            if votes["FZ1"] != votes["FZ2"]:
                zones[cluster] = max(votes, key=votes.get)
                expected[cluster] = (
                    zones[cluster],
                    iteration,
                    votes["FZ1"],
                    votes["FZ2"],
                )
        if zones == previous_zones:
            break

    assert_rows_equal(
        infer_missing_zones(spark, fleet_dir),
        [(cluster, *result) for cluster, result in expected.items()],
    )
