"""Tests for the storage reports."""

from tests.by_hand.tables import make_array, make_date_rows
from tests.fleets import MB_PER_TB as TB

VM_TABLES = {
    "vm_cluster": [
        ("KC1-a", "H1.dc", "Über"),
        ("KC1-a", "h1.other", "über"),
        ("KC1-a", "h2", "UPPER"),
        ("LS2", "h3", None),
        (None, "h1", "lone"),
    ],
    "vm_storage": [
        ("über", 1.0),
        ("über", 1.0),
        ("über", None),
        ("UPPER", 8.0),
        (None, 4.0),
        ("lone", 0.5),
        ("gone", None),
    ],
}
WAREHOUSE_TABLES = {
    "vm_cluster": VM_TABLES["vm_cluster"][:4],
    "date_dimension": make_date_rows(2, latest=1),
    "host_dimension": [
        (1, "H1.san"),
        (2, "h2"),
        (3, "h3"),
        (4, "N/A"),
        (5, "n/a"),
        (6, None),
    ],
    "storage_dimension": [
        make_array(1, "A"),
        make_array(2, "B", "gold", name="N/A"),
        make_array(3, None, None, name="N/A "),
    ],
    "chargeback_fact": [
        (1, 1, 1, 1, 2 * TB, TB),
        (1, 1, 1, 1, 2 * TB, TB),
        (2, 1, 1, 1, 2 * TB, TB),
        (2, 1, 1, 1, TB, None),
        (1, 2, 1, 1, TB, TB // 4),
        (3, 3, 1, 1, None, None),
        (1, 1, 0, 1, 9 * TB, 0),
        *((placeholder, 1, 1, 1, TB, 0) for placeholder in (4, 5, 6)),
    ],
}


def test_allocation_join_fans_out_and_matches_only_lowercase_names(expect):
    matched_rows = [("KC1-a", "h1", "über", amount) for amount in (1.0, 1.0, None)] * 2
    other_rows = [
        ("KC1-a", "h2", "upper", None),
        ("LS2", "h3", None, None),
        (None, "h1", "lone", 0.5),
    ]
    expect("join_vm_storage", VM_TABLES, *matched_rows, *other_rows)


def test_host_totals_include_duplicates_and_are_never_null(expect):
    expect(
        "sum_vm_storage_by_host",
        VM_TABLES,
        ("KC1-a", "h1", 4.0),
        ("KC1-a", "h2", 0.0),
        ("LS2", "h3", 0.0),
    )


def test_orphaned_allocations(expect):
    expected_rows = [
        ("UPPER", 1, 8.0, "wrong_case"),
        (None, 1, 4.0, "unknown_vm"),
        ("gone", 1, 0.0, "unknown_vm"),
    ]
    expect("orphaned_vm_storage", VM_TABLES, *expected_rows)


def test_array_totals_deduplicate_shared_capacity(expect):
    expect(
        "sum_storage_by_array",
        WAREHOUSE_TABLES,
        ("KC1", "a", "A", "Gold", 3.0, 1.0),
        ("KC1", "a", "B", "gold", 1.0, 0.25),
        ("LS2", None, None, None, 0.0, 0.0),
    )


def test_placeholder_filter_drops_only_exact_matches(expect):
    expect(
        "filter_placeholder_names",
        WAREHOUSE_TABLES,
        *[("h1", "A", "Gold", 2.0, 1.0)] * 2,
        ("h2", "A", "Gold", 2.0, 1.0),
        ("h2", "A", "Gold", 1.0, None),
        ("h3", None, None, None, None),
        ("n/a", "A", "Gold", 1.0, 0.0),
    )


def test_tier_mix(expect):
    expect(
        "cluster_tier_mix",
        WAREHOUSE_TABLES,
        ("KC1", "a", "Gold", 1, 3.0, 1.0, 1 / 3, 0.75),
        ("KC1", "a", "gold", 1, 1.0, 0.25, 0.25, 0.25),
        ("LS2", None, None, 0, 0.0, 0.0, None, None),
    )


def test_overcommit(expect):
    expect(
        "host_storage_overcommit",
        WAREHOUSE_TABLES
        | VM_TABLES
        | {"vm_cluster": [*VM_TABLES["vm_cluster"], ("LS2", "h9", "lone")]},
        ("h1", 4.0, 3.0, 4 / 3),
        ("h2", 0.0, 3.0, 0.0),
        ("h3", 0.0, 0.0, None),
        ("h9", 0.5, None, None),
        ("n/a", None, 1.0, None),
    )
