"""Tests for sketch accuracy against exact results, and for stratified host sampling."""

import math
import random
import statistics
from collections import defaultdict
from datetime import timedelta

import pytest

from fleetgauge import Fleet
from fleetgauge.plans.capacity.hosts import sample_hosts_per_cluster
from fleetgauge.plans.capacity.queries import host_audit_sample
from fleetgauge.plans.history.queries import (
    approx_fill_quantiles,
    approx_hosts_per_tier,
)
from tests.compare import assert_rows_equal, collect_rows, run_sql
from tests.fleets import (
    FIRST_SNAPSHOT_DATE,
    timestamp_at,
    create_dataframe,
    write_fleet,
)

FLEETS = ["sample_fleet", "messy_fleet", "wide_fleet", "empty_fleet"]


@pytest.fixture(scope="module")
def wide_fleet(tmp_path_factory):
    """Write a single-tier fleet with far more hosts and fill ratios than a sketch can represent exactly."""
    rng = random.Random(0)
    return write_fleet(
        tmp_path_factory.mktemp("wide"),
        chargeback_fact=[
            (
                rng.randrange(90_000),
                1,
                rng.randrange(2),
                1,
                10**6,
                int(rng.expovariate(3e-6)),
                timestamp_at(),
            )
            for _ in range(120_000)
        ],
        storage_dimension=[(1, "ARR", "Gold")],
        date_dimension=[
            (key, 0, FIRST_SNAPSHOT_DATE + timedelta(days=key)) for key in range(2)
        ],
    )


def query_tiered_facts(fleet_dir):
    statement = """
        SELECT tier, fulldate, hosttk, provisionedcapacitymb, usedcapacitymb
        FROM chargeback_fact, storage_dimension device, date_dimension dates
        WHERE device.tk = storagetk AND dates.tk = datetk AND mappedbyvm = 1
    """
    return collect_rows(run_sql(statement, fleet_dir))


@pytest.mark.parametrize("fleet", FLEETS)
def test_approx_host_counts_are_within_five_percent(spark, request, fleet):
    fleet_dir = request.getfixturevalue(fleet)
    hosts_by_group = defaultdict(set)
    for tier, day, host, *_ in query_tiered_facts(fleet_dir):
        period_starts = {
            "day": day,
            "week": day - timedelta(days=day.weekday()),
            "month": day.replace(day=1),
        }
        for period in period_starts.items() if host is not None else ():
            hosts_by_group[(tier, *period)].add(host)

    estimates = {
        row[:3]: row[3] for row in collect_rows(approx_hosts_per_tier(spark, fleet_dir))
    }
    assert estimates.keys() == hosts_by_group.keys()
    for group, estimate in estimates.items():
        assert estimate == pytest.approx(len(hosts_by_group[group]), rel=0.05)


@pytest.mark.parametrize("fleet", FLEETS)
def test_fill_quantile_rank_error_is_within_half_a_percent(spark, request, fleet):
    fleet_dir = request.getfixturevalue(fleet)
    fill_ratios = defaultdict(list)
    for tier, day, _, provisioned, used in query_tiered_facts(fleet_dir):
        if None not in (provisioned, used) and provisioned > 0 and used >= 0:
            fill_ratios[tier, day].append(used / provisioned)

    estimates = collect_rows(approx_fill_quantiles(spark, fleet_dir))
    assert {row[:3] for row in estimates} == {
        (*group, len(values)) for group, values in fill_ratios.items()
    }
    for tier, day, fact_count, *quantiles in estimates:
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert estimate in fill_ratios[tier, day]
            assert (
                sum(ratio < estimate for ratio in fill_ratios[tier, day])
                <= (probability + 0.005) * fact_count
            )
            assert (
                sum(ratio <= estimate for ratio in fill_ratios[tier, day])
                >= (probability - 0.005) * fact_count
            )


@pytest.mark.parametrize("fleet", ["sample_fleet", "messy_fleet"])
def test_sample_selects_ten_percent_per_cluster_without_bias(spark, request, fleet):
    fleet_dir = request.getfixturevalue(fleet)
    hosts_by_cluster = defaultdict(list)
    sampled_positions = defaultdict(list)
    for cluster, host in sorted(
        set(
            collect_rows(
                Fleet.open(spark, fleet_dir)["host_hw"]["cluster", "fullname"].dropna()
            )
        )
    ):
        hosts_by_cluster[cluster].append(host)
    for cluster, host, cluster_size in collect_rows(
        host_audit_sample(spark, fleet_dir)
    ):
        assert cluster_size == len(hosts_by_cluster[cluster])
        sampled_positions[cluster].append(
            (hosts_by_cluster[cluster].index(host) + 0.5) / cluster_size
        )

    for cluster, hosts in hosts_by_cluster.items():
        assert (
            len(set(sampled_positions[cluster]))
            == len(sampled_positions[cluster])
            == math.ceil(len(hosts) / 10)
        )
    positions = [position for group in sampled_positions.values() for position in group]
    assert abs(statistics.mean(positions) - 0.5) <= 1.5 / math.sqrt(len(positions))


@pytest.mark.usefixtures("as_if_large")
def test_sample_is_deterministic_for_a_given_seed(spark):
    hosts = [("vc", "hot" if i < 301 else "small", f"host{i}") for i in range(311)]
    sampled_rows = collect_rows(
        sample_hosts_per_cluster(create_dataframe(spark, hosts, "host_hw"))
    )

    assert len(sampled_rows) == 31 + 1
    assert_rows_equal(
        sample_hosts_per_cluster(
            create_dataframe(
                spark, hosts[::-1] + hosts[:50] * 9, "host_hw"
            ).repartition(5)
        ),
        sampled_rows,
    )
    assert set(
        collect_rows(
            sample_hosts_per_cluster(create_dataframe(spark, hosts, "host_hw"), seed=1)
        )
    ) != set(sampled_rows)
