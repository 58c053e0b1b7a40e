"""Check the capacity and storage reports against hand-calculated results for a small synthetic fleet."""

from datetime import date

import pytest

from fleetgauge import Fleet, Policy
from fleetgauge.plans.compute.report import capacity_report
from fleetgauge.plans.storage.report import with_run_date
from fleetgauge.policy import CLUSTER_ENTITY, HOST_ENTITY
from fleetgauge.schemas import SCHEMAS_BY_SYSTEM
from fleetgauge.sources.folder import FolderSource
from tests.compare import assert_rows_equal
from tests.fleets import FIRST_SNAPSHOT_DATE, timestamp_at, write_fleet

RUN_DATE = date(2024, 1, 31)

TABLES = {
    "host_hw": [
        (
            "vc1",
            "KC1-prod",
            "H1.example.com",
            "M2",
            "CPU-9",
            512.0,
            "evc-a",
        ),  # not selected: tie broken by model
        (
            "vc1",
            "KC1-prod",
            "H2.example.com",
            "M1",
            "CPU-9",
            512.0,
            "evc-a",
        ),  # selected as the representative host
        (
            "vc1",
            "KC1-prod",
            "H3.example.com",
            "M1",
            "CPU-10",
            768.0,
            "evc-a",
        ),  # not selected: lexicographic ordering
        (
            "vc1",
            "KC1-prod",
            "H4.example.com",
            "M3",
            "CPU-9",
            1024.0,
            "evc-a",
        ),  # has no unique VM
        ("vc2", "LS1-db-east", "H5.example.com", "M1", "CPU-10", 256.0, "evc-b"),
        (
            "vc2",
            "LS1",
            "H6.example.com",
            "M1",
            "CPU-10",
            0.0,
            "evc-b",
        ),  # shares a base name
        (
            "vc1",
            "NSX-edge",
            "H7.example.com",
            "M1",
            "CPU-10",
            256.0,
            "evc-a",
        ),  # excluded by base name
        (
            "vc1",
            "KC3-ESXC",
            "H8.example.com",
            "M1",
            "CPU-10",
            256.0,
            "evc-a",
        ),  # excluded by name substring
        (
            "vc1",
            "KC4",
            "H9.example.com",
            "M1",
            "CPU-10",
            256.0,
            None,
        ),  # no EVC mode, so no audit row
    ],
    "vm_inv": [
        ("u1", "H1.example.com", 1),
        ("u2", "H1.example.com", 1),
        ("u3", "H2.example.com", 1),
        (
            None,
            "H3.example.com",
            1,
        ),  # a single null UUID adds to the host count but not the VM count
        ("dup", "H4.example.com", 1),
        (
            "dup",
            "H7.example.com",
            1,
        ),  # a duplicate in a cluster excluded by base name still drops both rows
        ("u1", "H4.example.com", 0),  # an inactive duplicate is ignored
        (
            "u2",
            "H8.example.com",
            1,
        ),  # a duplicate in a cluster excluded by name substring is ignored
        ("u5", "H5.example.com", 1),
        ("u6", "H6.example.com", 1),
        ("u7", "H7.example.com", 1),
        ("u9", "H9.example.com", 1),
    ],
    "capacity_feed": [
        (
            "KC1-prod",
            "General",
            "1099511627775",
            "134217728",
            "3.5",
            "DC1",
        ),  # one byte under 1024 GiB
        ("LS1-db-east", "Database", "-68719476736", "402653184", "", "DC2"),
        ("NSX-edge", "", "1073741824", "", "1", "DC1"),
        ("kc9", "General", "", "1073741824", "2", "DC3"),
    ],
    "tag_assignment": [
        ("KC1-prod", "FZ1", CLUSTER_ENTITY),
        ("KC1-prod", "Linux", CLUSTER_ENTITY),
        ("KC1-prod", "FZ2", HOST_ENTITY),
        ("LS1-db-east", "FZ2", CLUSTER_ENTITY),
        ("LS1", "Backup", CLUSTER_ENTITY),
        ("NSX-edge", "Windows", CLUSTER_ENTITY),
    ],
    "vm_cluster": [
        ("KC1-prod", "H1.example.com", "VM1"),
        ("KC1-prod", "H1.example.com", "VM2"),
        ("KC1-prod", "H2.example.com", "VM3"),
        ("LS1-db-east", "H5.example.com", "VM5"),
        ("LS1", "H6.example.com", "VM6"),
    ],
    "host_dimension": [
        (1, "h1.SAN.example.com"),
        (2, "H2"),
        (5, "h5.example.com"),
        (99, "h99"),
    ],
    "storage_dimension": [
        (1, "ARR1", "Gold", "FamA", "v1"),
        (2, "ARR2", "Gold", "SVC", "v1"),
        (3, "ARR3", "Gold", "FamA", "v9 ONTAP x"),
        (4, "ARR4", "Gold", "FamA", "v8 7-Mode"),
        (5, "ARR5", "Gold", None, "v1"),
        (6, "ARR6", None, "FamB", "v2"),
    ],
    "date_dimension": [
        (1, 1, FIRST_SNAPSHOT_DATE),
        (2, 0, date(2024, 1, 23)),
    ],  # the latest flag overrides date order
    "chargeback_fact": [
        (*fact, timestamp_at())
        for fact in [
            (1, 1, 1, 1, 2097152, 1048576),
            (
                2,
                1,
                1,
                1,
                2097152,
                1048577,
            ),  # same TB values as the first row after rounding to four decimals
            (1, 1, 2, 1, 4194304, 0),
            (1, 1, 1, 0, 8388608, 0),
            *((1, array, 1, 1, 1048576, 0) for array in (2, 3, 4, 5)),
            (5, 6, 1, 1, 524288, 32768),  # 0.03125 rounds up
            (99, 1, 1, 1, 1048576, 0),  # host with no matching cluster
        ]
    ],
}


@pytest.fixture(scope="module")
def fleet(spark, tmp_path_factory):
    return Fleet.open(spark, write_fleet(tmp_path_factory.mktemp("example"), **TABLES))


def test_audit(fleet):
    assert_rows_equal(
        fleet.audit,
        [
            ("vc1", "KC1", 3, "prod", "M1", "CPU-9", 512.0, 3, 3, "evc-a"),
            ("vc2", "LS1", 1, None, "M1", "CPU-10", 0.0, 1, 1, "evc-b"),
            ("vc2", "LS1", 1, "db-east", "M1", "CPU-10", 256.0, 1, 1, "evc-b"),
        ],
    )


def test_cleaned_feed(fleet):
    assert_rows_equal(
        fleet.feed,
        [
            ("KC1-prod", "General", 1024.0, 0.12, 3.5, "DC1", "KC1", "prod"),
            ("LS1-db-east", "Database", -64.0, 0.38, None, "DC2", "LS1", "db-east"),
            ("NSX-edge", None, 1.0, None, 1.0, "DC1", "NSX", "edge"),
            ("kc9", "General", None, 1.0, 2.0, "DC3", "kc9", None),
        ],
    )


def test_tags(fleet):
    assert_rows_equal(
        fleet.tags,
        [
            ("KC1", "FZ1", None, "Linux", None, "prod"),
            ("LS1", None, "FZ2", None, None, "db-east"),
            ("LS1", None, None, None, None, None),
            ("NSX", None, None, None, "Windows", "edge"),
        ],
    )


def test_capacity_report(fleet):
    run_date = "2024-01-31"
    kc1 = (
        "KC",
        "vc1",
        "KC1",
        "prod",
        3,
        "General",
        "M1",
        "CPU-9",
        512.0,
        3,
        3,
        0.12,
        1024.0,
        3.5,
        "evc-a",
        2,
    )
    ls1_east = (
        "LS",
        "vc2",
        "LS1",
        "db-east",
        1,
        "Database",
        "M1",
        "CPU-10",
        256.0,
        1,
        1,
        0.38,
        -64.0,
        None,
        "evc-b",
        -1,
    )
    ls1 = (
        "LS",
        "vc2",
        "LS1",
        None,
        1,
        "Database",
        "M1",
        "CPU-10",
        0.0,
        1,
        1,
        0.38,
        -64.0,
        None,
        "evc-b",
        None,
    )
    nsx = (
        "other",
        None,
        "NSX",
        None,
        None,
        None,
        None,
        None,
        None,
        None,
        None,
        None,
        1.0,
        1.0,
        None,
        None,
    )
    kc9 = (
        "other",
        None,
        "kc9",
        None,
        None,
        "General",
        None,
        None,
        None,
        None,
        None,
        1.0,
        None,
        2.0,
        None,
        None,
    )
    assert_rows_equal(
        capacity_report(fleet.feed, fleet.audit, fleet.tags, RUN_DATE),
        [
            (*kc1, "Linux", None, "FZ1", None, run_date, "DC1"),
            (*ls1_east, None, None, None, "FZ2", run_date, "DC2"),
            (*ls1_east, None, None, None, None, run_date, "DC2"),
            (*ls1, None, None, None, "FZ2", run_date, "DC2"),
            (*ls1, None, None, None, None, run_date, "DC2"),
            (*nsx, None, "Windows", None, None, run_date, "DC1"),
            (*kc9, None, None, None, None, run_date, "DC3"),
        ],
    )


def test_host_storage(fleet):
    assert_rows_equal(
        fleet.host_storage,
        [
            ("h1", "ARR1", "Gold", 2.0, 1.0),
            ("h2", "ARR1", "Gold", 2.0, 1.0),
            ("h5", "ARR6", None, 0.5, 0.0313),
            ("h99", "ARR1", "Gold", 1.0, 0.0),
        ],
    )


def test_cluster_storage(fleet):
    assert_rows_equal(
        with_run_date(fleet.cluster_storage, RUN_DATE),
        [
            ("KC1", "prod", 2.0, 1.0, "ARR1", "Gold", "01.31.2024"),
            ("LS1", "db-east", 0.5, 0.0313, "ARR6", None, "01.31.2024"),
        ],
    )


def test_ignore_case_matches_case_insensitive_collation(spark, tmp_path):
    fleet_dir = write_fleet(
        tmp_path,
        host_hw=[
            ("vc", "KC1", "H1", "M", "C", 1.0, "e"),
            ("vc", "KC5-esxc", "H2", "M", "C", 1.0, "e"),
        ],
        vm_inv=[("u1", "h1", 1), ("u2", "H2", 1)],
        tag_assignment=[("KC1", "fz1", CLUSTER_ENTITY.upper())],
        host_dimension=[(1, "h1")],
        storage_dimension=[
            (1, "A", "Gold", "svc", "v1"),
            (2, "B", "Gold", "FamA", "ontap"),
        ],
        date_dimension=[(1, 1, FIRST_SNAPSHOT_DATE)],
        chargeback_fact=[(1, array, 1, 1, 0, 0, timestamp_at()) for array in (1, 2)],
    )
    case_sensitive = Fleet.open(spark, fleet_dir)
    case_insensitive = Fleet(
        spark,
        dict.fromkeys(SCHEMAS_BY_SYSTEM, FolderSource(spark, fleet_dir)),
        Policy(ignore_case=True),
    )

    assert_rows_equal(case_sensitive.audit.select("Cluster"), [("KC5",)])
    assert_rows_equal(case_insensitive.audit.select("Cluster"), [("KC1",)])
    assert_rows_equal(case_sensitive.zones, [])
    assert_rows_equal(case_insensitive.zones, [("KC1", "FZ1")])
    assert (
        case_sensitive.host_storage.count(),
        case_insensitive.host_storage.count(),
    ) == (2, 0)
