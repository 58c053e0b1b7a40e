"""Tests for the fault-zone reports."""

from tests.by_hand.tables import (
    make_array,
    make_date_rows,
    make_date,
    make_host,
    make_one_vm_per_host,
    make_feed_row,
    tags,
)
from tests.fleets import timestamp_at, build_linked_tables

HOSTS = [
    make_host("KC1-good", "g1"),
    make_host("KC1-good", "g2"),
    make_host("KC3", "m1"),
    make_host("KC3", "m2", "other"),
    make_host("LS4", "s"),
]
HOSTS += [make_host("RV5", "u", model=None)]
LINKS = [
    ("KC1-good", "own"),
    ("KC3", "shared"),
    ("LS4", "shared"),
    ("both", "own"),
    ("alone", "far"),
]
FLEET_TABLES = build_linked_tables(LINKS, {}) | {
    "host_hw": HOSTS,
    "vm_inv": make_one_vm_per_host(HOSTS),
    "capacity_feed": [
        make_feed_row("KC1-good", 100),
        make_feed_row("KC1-x", None),
        make_feed_row("KC3", 500),
        make_feed_row("KC3-x", 99),
        make_feed_row("LS4", 100),
    ],
    "tag_assignment": tags(
        {
            "KC1-good": "FZ1,Linux",
            "KC3": "FZ1,Linux,Windows",
            "LS4": "FZ2,FZ2,Windows",
            "both": "FZ1,FZ2",
        }
    ),
}
MAPPING_TABLES = {
    "vm_cluster": [
        ("A", "H1.dc", "VM"),
        ("A", "h1", "vm"),
        ("A", "h2", "two"),
        ("A", "h3", None),
        ("A", "blind", "x"),
        (None, "h3", "y"),
    ],
    "host_dimension": [(key, f"h{key}") for key in range(1, 5)],
    "storage_dimension": [
        make_array(1, "all"),
        make_array(2, "some"),
        make_array(3, "spare"),
        make_array(4, None),
    ],
    "date_dimension": make_date_rows(1, latest=0),
    "chargeback_fact": [
        (*pair, 0, 1, 1, 1)
        for pair in [(1, 1), (1, 1), (2, 1), (3, 1), (2, 2), (4, 3), (1, 4)]
    ],
}


def test_array_zone_exposure(expect):
    expect(
        "array_zone_exposure",
        FLEET_TABLES,
        ("own", 1, 0, 1, False),
        ("shared", 1, 1, 0, True),
        ("far", 0, 0, 1, False),
    )


def test_compliance_check_fails_when_data_is_missing(expect):
    expect(
        "cluster_compliance_verdict",
        FLEET_TABLES,
        ("KC1-good", "FZ1", 2, True, True, True, True, True, True),
        ("KC3", "FZ1", 2, True, False, False, False, False, False),
        ("LS4", "FZ2", 1, True, True, True, True, False, False),
        ("RV5", None, 1, False, False, False, False, False, False),
    )


def test_compliance_subtotals(expect):
    kc_metrics = (2, 1, 0.5, 4, 2)
    ls_metrics = (1, 0, 0.0, 1, 1)
    other_metrics = (1, 0, 0.0, 1, 1)
    metrics_by_group = {
        ("KC", "FZ1"): kc_metrics,
        ("LS", "FZ2"): ls_metrics,
        ("other", "unzoned"): other_metrics,
    }
    expected_rows = [
        (*key, *metrics)
        for (site, zone), metrics in metrics_by_group.items()
        for key in ((site, zone), (site, "all"), ("all", zone))
    ]
    expect(
        "compliance_rollup",
        FLEET_TABLES,
        *expected_rows,
        ("all", "all", 4, 1, 0.25, 6, 4),
    )


def test_failure_domains(expect):
    expect(
        "shared_failure_domains",
        FLEET_TABLES,
        *((name, "KC1-good", 2, 1, False) for name in ("KC1-good", "both")),
        *((name, "KC3", 2, 1, True) for name in ("KC3", "LS4")),
        ("alone", "alone", 1, 1, False),
    )


def test_blast_radius(expect):
    expect(
        "array_blast_radius",
        MAPPING_TABLES,
        ("all", 3, 1, 3, 2),
        ("some", 1, 1, 1, 0),
        ("spare", 1, 0, 0, 0),
    )


def test_partial_mappings(expect):
    expect("partial_array_mappings", MAPPING_TABLES, ("A", "some", 3, 1, "h1"))


def test_exposure_requires_both_zones_on_the_same_day(expect):
    days_by_host_and_array = {
        (0, 0): [0, 1, 1, 2, 3],
        (1, 0): [1, 3],
        (0, 1): [0],
        (1, 1): [1],
    }
    tables = build_linked_tables(
        [("A-1", "often"), ("B-", "taking turns")], {"A-1": "FZ1", "B-": "FZ2"}
    ) | {
        "date_dimension": make_date_rows(5, latest=4),
        "chargeback_fact": [
            (*pair, date_key, 1, 1, 1)
            for pair, days in days_by_host_and_array.items()
            for date_key in days
        ],
    }
    expect(
        "array_exposure_history", tables, ("often", make_date(1), make_date(3), 2, 4)
    )


def test_cross_zone_vm_moves(expect):
    placements = [
        ("direct", "one", 0, timestamp_at(0)),
        *[("direct", "two", 1, timestamp_at(1))] * 2,
        ("tied", "two", 1, timestamp_at()),
        ("tied", "one", 1, timestamp_at()),
    ]
    placements += [
        ("detour", name, 1, timestamp_at(day_offset))
        for day_offset, name in enumerate(["one", "unknown", "two"])
    ]
    tables = {
        "host_hw": [
            make_host("A", "one"),
            make_host("B", "one"),
            make_host("B", "two"),
        ],
        "tag_assignment": tags({"A": "FZ1", "B": "FZ2"}),
        "vm_inv": [
            *placements,
            (None, "one", 1, timestamp_at(0)),
            (None, "two", 1, timestamp_at(1)),
            ("direct", "one", 1, None),
        ],
    }
    expected_move = ("one", "two", "A", "B", "FZ2")
    expect(
        "cross_zone_vm_moves",
        tables,
        ("direct", timestamp_at(1), *expected_move),
        ("tied", timestamp_at(), *expected_move),
    )
