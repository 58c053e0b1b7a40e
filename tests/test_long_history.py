"""Test the history reports on many months of data with gaps; the sample fleets span only one month."""

import random
from datetime import timedelta

import pytest

from fleetgauge.catalog import REPORTS
from fleetgauge.definitions import load_definition
from tests.compare import assert_matches_sql
from tests.fleets import FIRST_SNAPSHOT_DATE, GIB, timestamp_at, write_fleet


@pytest.fixture(scope="module")
def long_fleet(tmp_path_factory):
    rng = random.Random(0)
    days = [day for day in range(-200, 200) if rng.random() < 0.97]
    facts = []
    for host in range(12):
        allocations_mb, no_change_probability = [100], rng.choice([0.8, 0.99, 1])
        for day in days:
            if rng.random() > no_change_probability:
                allocations_mb = rng.choices(
                    [None, 0, 100, 200, 300], k=rng.randrange(4)
                )
            facts += [
                (
                    host,
                    host % 3,
                    day,
                    1,
                    mb,
                    500 + day + rng.choice([0] * 30 + [900]),
                    timestamp_at(day),
                )
                for mb in allocations_mb
            ]
    return write_fleet(
        tmp_path_factory.mktemp("long"),
        date_dimension=[
            (day, int(day == days[-9]), FIRST_SNAPSHOT_DATE + timedelta(days=day))
            for day in days
        ],
        chargeback_fact=facts,
        host_hw=[("vc", f"KC{host % 3}", f"h{host}") for host in range(8)],
        vm_inv=[
            (
                f"u{rng.randrange(9)}",
                f"h{rng.randrange(10)}",
                1,
                timestamp_at(rng.uniform(-260, 260)),
            )
            for _ in range(150)
        ],
        capacity_history=[
            (
                f"KC{cluster}",
                "",
                str((900 - cluster * day + rng.randrange(9)) * GIB),
                "",
                "",
                "",
                timestamp_at(day),
            )
            for cluster in range(3)
            for day in days
        ],
    )


@pytest.mark.parametrize(
    "name",
    [
        "storage_allocation_history",
        "array_daily_growth",
        "storage_usage_anomalies",
        "cluster_daily_vm_counts",
        "array_growth_forecast",
        "memory_exhaustion_forecast",
    ],
)
def test_report_matches_its_sql(spark, long_fleet, name):
    result = REPORTS[name](spark, long_fleet)
    assert not result.isEmpty()
    assert_matches_sql(result, load_definition(name), long_fleet)
