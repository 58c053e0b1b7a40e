"""Tests for the capacity reports."""

from tests.by_hand.tables import make_host, make_one_vm_per_host, make_feed_row, tags

ZONED_TABLES = {
    "host_hw": [
        make_host("A", "a1"),
        make_host("A", "a1", memory=50.0),
        make_host("B", "b1"),
        make_host("C", "c1"),
        make_host("D", "d1"),
    ],
    "capacity_feed": [
        make_feed_row("A", 30),
        make_feed_row("A", 90),
        make_feed_row("B", 80),
        make_feed_row("C", None, "South"),
        make_feed_row("D", -5, "South"),
    ],
    "tag_assignment": tags(
        {"A": "FZ1", "B": "FZ2", "C": "FZ1", "D": "FZ2", "E": "FZ1", "vanished": "FZ2"}
    ),
}


def test_rollup_distinguishes_null_groups_from_subtotals(expect):
    feed = [
        *[make_feed_row("KC1", 10, storage_gb=1, density="1")] * 2,
        make_feed_row("KC3", -4, use=None, density="4"),
    ]
    expect(
        "capacity_rollup",
        {"capacity_feed": [*feed, make_feed_row(None, None, None, density="8")]},
        (3, "KC", "North", "Web", 2, 0, 20.0, 2.0, 1.0),
        (3, "KC", "North", None, 1, 1, -4.0, 0.0, 4.0),
        (3, "other", None, "Web", 1, 0, 0.0, 0.0, 8.0),
        (2, "KC", "North", None, 3, 1, 16.0, 2.0, 1.0),
        (2, "other", None, None, 1, 0, 0.0, 0.0, 8.0),
        (1, "KC", None, None, 3, 1, 16.0, 2.0, 1.0),
        (1, "other", None, None, 1, 0, 0.0, 0.0, 8.0),
        (0, None, None, None, 4, 1, 16.0, 2.0, 2.5),
    )


def test_zone_balance(expect):
    tables = ZONED_TABLES | {
        "capacity_feed": [
            *ZONED_TABLES["capacity_feed"],
            make_feed_row("other", 7, None),
            make_feed_row(None, 7),
        ]
    }
    expected_rows = [
        ("North", 1, 1, 0, 30.0, 80.0, 3 / 11),
        ("South", 1, 1, 0, 0.0, 0.0, None),
        (None, 0, 0, 1, 0.0, 0.0, None),
    ]
    expect("zone_capacity_balance", tables, *expected_rows)


def test_failover_is_not_confirmed_when_usage_is_unknown(expect):
    expect(
        "zone_failover_capacity",
        ZONED_TABLES,
        ("North", "FZ1", 1, 0, 70.0, 80.0, 0, True),
        ("North", "FZ2", 1, 0, 20.0, 30.0, 0, True),
        ("South", "FZ1", 1, 1, 0.0, 0.0, 0, None),
        ("South", "FZ2", 1, 0, 105.0, 0.0, 0, False),
    )


def test_zone_failover_is_null_when_cluster_is_missing_from_feed(expect):
    expect(
        "zone_failover_capacity",
        ZONED_TABLES
        | {
            "host_hw": [*ZONED_TABLES["host_hw"][:3], make_host("E", "e1")],
            "capacity_feed": ZONED_TABLES["capacity_feed"][:3],
        },
        ("North", "FZ1", 1, 0, 70.0, 80.0, 1, None),
        ("North", "FZ2", 1, 0, 20.0, 30.0, 0, True),
        (None, "FZ1", 1, 1, 0.0, 0.0, 1, None),
        (None, "FZ2", 0, 0, 0.0, 0.0, 0, True),
    )


def test_ranks_top_five_placement_candidates_by_min_spare_hosts(expect):
    spare_gb = {
        "LSa": 300,
        "LSb": 300,
        "LSc": 900,
        "LSd": 199,
        "LSe": 100,
        "LSf": 100,
        "LSg": 99,
        "LSh": 999,
    }
    hosts = [make_host(name, f"in {name}") for name in spare_gb]
    tables = {
        "host_hw": hosts,
        "vm_inv": make_one_vm_per_host(hosts),
        "capacity_feed": [
            *(make_feed_row(*pair) for pair in spare_gb.items()),
            make_feed_row("LSc", 400),
            make_feed_row("LSc", -1),
        ],
        "tag_assignment": tags(
            dict.fromkeys(spare_gb, "FZ1,Linux") | {"LSh": "FZ1,FZ2,Linux"}
        ),
    }
    top_candidates = [("LSc", 4), ("LSa", 3), ("LSb", 3), ("LSd", 1), ("LSe", 1)]
    expect(
        "placement_candidates",
        tables,
        *(
            ("LS", "FZ1", "Linux", rank, *row)
            for rank, row in enumerate(top_candidates, 1)
        ),
    )


def test_hardware_outliers_including_ties_for_most_common_config(expect):
    hosts = [
        make_host("A", "a1"),
        make_host("A", "a2"),
        *[make_host("A", "a3", cpu="Z")] * 3,
        make_host("A", "a4", model=None),
    ]
    hosts += [
        make_host("B", "b1", "M", "CPU-10"),
        make_host("B", "b2", "N", "CPU-9"),
        make_host("B", "b3", "M", "CPU-9"),
        make_host("C", "c"),
    ]
    expect(
        "hardware_outlier_hosts",
        {"host_hw": hosts},
        ("A", "a3", "M", "Z", 100.0, "M", "C", 100.0, 2),
        ("B", "b1", "M", "CPU-10", 100.0, "M", "CPU-9", 100.0, 1),
        ("B", "b2", "N", "CPU-9", 100.0, "M", "CPU-9", 100.0, 1),
    )


def test_load_imbalance(expect):
    vms_by_host = {"a": "xyz", "b": "uvww", "c": "t"}
    tables = {
        "host_hw": [
            *(make_host("A", name) for name in "abcdd"),
            make_host("B", "d"),
            make_host(None, "a"),
        ],
        "vm_inv": [
            *((vm, name, 1) for name, vms in vms_by_host.items() for vm in vms),
            (None, "c", 1),
            ("old", "d", 0),
        ],
    }
    expect(
        "host_load_imbalance",
        tables,
        ("A", 4, 0, 2.0, 3, "a", 3 / 7),
        ("B", 1, 0, 0.0, 0, "d", None),
    )


def test_evacuation_cost(expect):
    hosts = [
        make_host("A", "full", memory=1.0),
        make_host("A", "light", memory=2.0),
        make_host("A", "light", memory=1.0),
    ]
    hosts += [
        make_host("A", "idle", memory=0.9999),
        make_host("B", "vague", memory=None),
        make_host("B", "light", memory=1.0),
    ]
    tables = {
        "host_hw": hosts,
        "vm_inv": [
            ("big", "full", 1),
            *[("small", "light", 1)] * 2,
            ("odd", "vague", 1),
            ("new", "vague", 1),
            (None, "idle", 1),
        ],
        "vm_sizing": [("big", 8, 4_096), ("small", 0, 1_023), ("odd", 2, -1)],
    }
    expect(
        "host_evacuation_cost",
        tables,
        ("A", "full", 1, 0, 8, 4_096, 2_048, False),
        ("A", "light", 1, 0, 0, 1_023, 1_023, True),
        ("A", "idle", 0, 0, 0, 0, 1_025, True),
        ("B", "vague", 2, 2, 2, 0, 1, None),
        ("B", "light", 1, 0, 0, 1_023, 0, False),
    )
