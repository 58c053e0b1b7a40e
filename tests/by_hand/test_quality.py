"""Tests for the data-quality reports."""

from fleetgauge.plans.quality.queries import source_profile
from fleetgauge.policy import HOST_ENTITY, VM_ENTITY
from tests.by_hand.tables import (
    make_array,
    make_date_rows,
    make_date,
    make_host,
    make_one_vm_per_host,
    tags,
)
from tests.compare import assert_rows_equal
from tests.fleets import timestamp_at, write_fleet

INVENTORY_TABLES = {
    "host_hw": [
        make_host("A", "a"),
        make_host("NSX", "n"),
        *[make_host("B", "twice")] * 2,
        make_host("C-ESXC", "x"),
        make_host("Z", "idle", memory=1.0),
        make_host("Y", "idle", memory=None),
        make_host(None, "unused", memory=None),
        make_host("A", None),
    ],
    "vm_inv": [
        ("clone", "a", 1),
        ("clone", "a", 1),
        ("clone", "n", 1),
        ("", "twice", 1),
        (None, "a", 1),
        ("fine", "a", 1),
        ("fine", "x", 1),
        ("fine", "idle", 0, timestamp_at(1)),
        ("fine", "idle", None, timestamp_at(2)),
        ("lost", None, 1),
    ],
}


def test_duplicate_vm_audit(expect):
    expect(
        "duplicate_vm_audit",
        INVENTORY_TABLES,
        ("clone", 3, 2, 2, "A", "NSX"),
        ("", 2, 1, 1, "B", "B"),
    )


def test_drop_reasons_classify_each_record_once(expect):
    expect(
        "inventory_drop_reasons",
        INVENTORY_TABLES,
        ("inactive", 2, 1, 0.2),
        ("unknown_host", 1, 1, 0.1),
        ("out_of_scope", 1, 1, 0.1),
        ("duplicate", 4, 2, 0.4),
        ("no_uuid", 1, 0, 0.1),
        ("kept", 1, 1, 0.1),
    )


def test_idle_hosts(expect):
    expect(
        "idle_hosts",
        INVENTORY_TABLES,
        ("idle", "Y", 1.0, 2, timestamp_at(2)),
        ("unused", None, None, 0, None),
    )


def test_mode_conflicts(expect):
    hosts = [
        make_host("fine", "a"),
        make_host("fine", "b", mode=None),
        make_host("two", "c"),
        make_host("two", "c", mode=""),
        make_host("two", None),
    ]
    hosts += [
        make_host("none", "d", vcenter=None),
        *[make_host("none", "e", mode=None)] * 2,
        make_host(None, "f", mode=None),
    ]
    expected_rows = [
        ("two", "conflict", 2, 1, 2, 1, 0),
        ("none", "missing", 0, 1, 1, 2, 1),
    ]
    expect("cluster_mode_conflicts", {"host_hw": hosts}, *expected_rows)


def test_tag_audit(expect):
    tables = {
        "host_hw": [
            make_host("A", "a1"),
            make_host("A", "a1"),
            make_host("A", "a2"),
            make_host("B", "b"),
            make_host("C", None),
        ],
        "tag_assignment": tags(
            {
                "A": "FZ1,FZ1,Linux,Windows",
                "B": "FZ1,FZ2,Linux",
                "C": "fz1,fz1, Linux,Backup",
                "D": "FZ1",
            }
        )
        + tags({"a1": "FZ1,FZ2", "a2": "FZ1", "b": "FZ2", "C": "FZ2"}, HOST_ENTITY),
    }
    expected_rows = [
        ("A", "FZ1", "both", 0, 1),
        ("B", "both", "Linux", 0, None),
        ("C", "none", "none", 2, None),
    ]
    expect("cluster_tag_audit", tables, *expected_rows)


def test_os_mismatches_include_mismatch_type(expect):
    tables = {
        "vm_cluster": [
            (cluster, "h", "tux")
            for cluster in ("lin", "win", "win", "both", "bare", None)
        ]
        + [("win", "h", "dual")],
        "tag_assignment": tags(
            {"lin": "Linux", "win": "Windows", "both": "Linux,Windows", "bare": "FZ1"}
        )
        + tags({"tux": "Linux", "dual": "Linux,Windows"}, VM_ENTITY),
    }
    expect(
        "vm_os_mismatches",
        tables,
        ("win", "tux", "Windows", "Linux", "opposite_os"),
        ("both", "tux", None, "Linux", "cluster_has_both"),
        ("bare", "tux", None, "Linux", "cluster_has_none"),
    )


def test_cluster_source_reconciliation(expect):
    hosts = [
        make_host(cluster, f"in {cluster}")
        for cluster in ("ok", "many-a", "many-b", "bare", "unfed")
    ]
    tables = {
        "host_hw": hosts,
        "vm_inv": make_one_vm_per_host(hosts),
        "capacity_feed": [
            (name,) for name in ("ok", "many", "many", "bare", "new", "", None)
        ],
        "tag_assignment": tags(
            {"ok": "FZ1,Linux", "many-a": "FZ1", "many-c": "Backup", "gone": "FZ2"}
        ),
    }
    expect(
        "cluster_source_reconcile",
        tables,
        ("ok", 1, 1, 1, 1, "ok"),
        ("many", 2, 2, 2, 8, "multiplied"),
        ("bare", 1, 1, 0, 1, "untagged"),
        ("unfed", 1, 0, 0, 0, "not_in_feed"),
        ("new", 0, 1, 0, 1, "not_in_inventory"),
        ("gone", 0, 0, 1, 0, "tags_only"),
    )


def test_host_source_reconciliation(expect):
    host_mappings = [
        ("A", "H1.DC"),
        ("A", "h1.dc"),
        (None, "h1"),
        ("A", "h2.x"),
        ("A", "h2.y"),
        ("A", " h1"),
        ("A", None),
    ]
    expect(
        "host_source_reconcile",
        {
            "vm_cluster": host_mappings,
            "host_dimension": [(1, "h1.san"), (2, "H2"), (3, ""), (4, None)],
        },
        ("h1", 3, 1, 1, 1, "matched"),
        ("h2", 2, 1, 2, 1, "ambiguous"),
        (" h1", 1, 1, 0, 0, "inventory_only"),
        ("", 0, 0, 0, 1, "warehouse_only"),
    )


def test_detects_hosts_mapped_to_conflicting_clusters(expect):
    tables = {
        "host_hw": [
            make_host("B", "H1.dc"),
            make_host("A", "h1.other"),
            make_host(None, "h2"),
        ],
        "vm_cluster": [
            ("B", "h1"),
            ("C", "h1.dc"),
            ("C", "H1"),
            (None, "h1"),
            ("C", "h2"),
        ],
    }
    expect("host_cluster_conflicts", tables, ("h1", "C", "A", 2))


def test_near_matches_differ_by_one_character(expect):
    tables = {
        "vm_cluster": [
            ("A", name) for name in ("ABCD.dc", "abcd", "known", "x", "", None)
        ],
        "host_dimension": list(
            enumerate(["bcd", "abcdé", "abXd.san", "bacd", "known", "knowm", "", "y"])
        ),
    }
    expect(
        "host_name_near_matches",
        tables,
        ("abcd", "bcd", 3),
        ("abcd", "abcdé", 3),
        ("abcd", "abxd", 3),
        ("x", "y", 1),
    )


def test_fact_checks(expect):
    tables = {
        "date_dimension": make_date_rows(2, latest=0),
        "host_dimension": [(1, "h")],
        "storage_dimension": [make_array(1, "A")],
        "chargeback_fact": [
            *[(None, 1, 0, 1, None, -1, timestamp_at(0, 1_439))] * 3,
            (1, 9, 0, 0, 5, 6, timestamp_at(1)),
            (1, 1, None, 1, 5, 5, timestamp_at(9)),
        ],
    }
    expect(
        "storage_fact_checks",
        tables,
        (0, make_date(0), 4, 3, 1, 3, 3, 1, 1, 2),
        (1, make_date(1), 0, 0, 0, 0, 0, 0, 0, 0),
        (None, None, 1, 0, 0, 0, 0, 0, 0, 0),
    )


def test_excluded_storage_reports_first_matching_reason(expect):
    arrays = [
        make_array(1, "A", family="SVC", microcode="ONTAP"),
        make_array(2, None, microcode=None),
        make_array(3, "C", family="svc"),
    ]
    facts = [
        (1, 1, 0, None, 1, 1),
        *[(1, 1, 0, 1, 10, None)] * 2,
        (1, 2, 0, 1, 7, 3),
        (1, 3, 0, 1, 9, 9),
    ]
    expect(
        "excluded_storage_report",
        {
            "date_dimension": make_date_rows(2, latest=0),
            "host_dimension": [(1, "h")],
            "storage_dimension": arrays,
            "chargeback_fact": [*facts, (9, 1, 0, 1, 99, 99), (1, 1, 1, 1, 99, 99)],
        },
        (1, "not_vm_mapped", "A", 1, 1, 1, 1),
        (1, "family", "A", 2, 1, 20, 0),
        (2, "microcode", None, 1, 1, 7, 3),
    )


def test_source_profile(spark, tmp_path):
    profile = source_profile(
        spark,
        write_fleet(
            tmp_path,
            host_dimension=list(enumerate(["É😀", " é😀", "É😀", "", " ", None])),
        ),
    )
    assert_rows_equal(
        profile.filter("row_count > 0"),
        [("host_dimension", "name", 6, 1, 1, 2, 4, 2, 3)],
    )
    assert_rows_equal(
        profile.filter("table_name = 'vm_inv'"),
        [("vm_inv", name, *[0] * 6, None) for name in ("vmuuid", "esxihost")],
    )
