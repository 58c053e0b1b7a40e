"""Tests for column expressions against exact Python arithmetic and explicit edge cases."""

import math
import random
import statistics
from datetime import date, datetime, timezone
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql.functions import arrays_zip, col

from fleetgauge.functions import dates, names, numbers, predicates, series, units
from tests.compare import assert_rows_equal, collect_rows
from tests.fleets import create_dataframe


def evaluate_expression(spark, data_type, values, expression):
    """Evaluate the expression over ``values`` as column ``x`` and return the results in order."""
    return [
        value
        for (value,) in collect_rows(
            create_dataframe(
                spark, [(value,) for value in values], f"x {data_type}"
            ).select(expression)
        )
    ]


def test_cluster_names_split_on_first_hyphen_and_round_trip(spark):
    cases = [
        ("a-b-c", "a", "b-c"),
        ("a", "a", None),
        ("a-", "a", ""),
        ("-a", "", "a"),
        ("", "", None),
        (None,) * 3,
    ]
    split_df = create_dataframe(spark, cases, "raw string").withColumns(
        {"Cluster": names.base_name("raw"), "extra": names.name_suffix("raw")}
    )
    assert_rows_equal(
        split_df.withColumn("again", names.build_cluster_name()),
        [(*case, case[0]) for case in cases],
    )


def test_hostname_parsing(spark):
    hosts = ["HV1.DC.Example", " hv2", "ÜBER.x", ".x", "hv3.", None]
    assert evaluate_expression(spark, "string", hosts, names.short_host("x")) == [
        "hv1",
        " hv2",
        "über",
        "",
        "hv3",
        None,
    ]
    assert evaluate_expression(spark, "string", hosts, names.host_domain("x")) == [
        "dc.example",
        None,
        "x",
        "x",
        "",
        None,
    ]


def test_sites_are_case_sensitive(spark):
    sites = evaluate_expression(
        spark,
        "string",
        ["KC1", "LS", "kc1", "K-C", "", None],
        names.cluster_site("x", ["KC", "LS"]),
    )
    assert sites == ["KC", "LS", "other", "other", "other", "other"]


@pytest.mark.parametrize(
    ("condition", "kept"),
    [
        (lambda: predicates.contains_none("x", ["SV", "%"]), ["svc", ""]),
        (lambda: predicates.contains_none("x", ["SV"], ignore_case=True), [""]),
        (lambda: predicates.contains_none("x", []), ["SVC", "svc", ""]),
        (lambda: predicates.equals_none("x", ["SVC"]), ["svc", ""]),
        (lambda: predicates.equals_none("x", []), ["SVC", "svc", ""]),
        (lambda: predicates.is_null_or_not_in(col("x"), ["SVC"]), ["svc", "", None]),
    ],
)
def test_predicate_null_handling(spark, condition, kept):
    df = create_dataframe(spark, [("SVC",), ("svc",), ("",), (None,)], "x string")
    assert_rows_equal(df.filter(condition()), [(value,) for value in kept])


def test_number_parsing(spark):
    valid = {
        "12": 12.0,
        " -1.5 ": -1.5,
        "+.5": 0.5,
        "5.": 5.0,
        "1E+3": 1000.0,
        "1e-999": 0.0,
        "0" * 5000: 0.0,
    }
    missing = [None, "", "nan", " NaN "]
    malformed = [
        " ",
        "1d",
        "1f",
        "12,5",
        "0x10",
        "Infinity",
        "1e999",
        ".",
        "e5",
        "1\n",
        "\t1",
        "١",
        "1 2",
        "-nan",
    ]
    texts = [*valid, *missing, *malformed]

    assert evaluate_expression(spark, "string", texts, numbers.parse_number("x")) == [
        valid.get(text) for text in texts
    ]
    assert evaluate_expression(
        spark, "string", texts, numbers.is_malformed_number("x")
    ) == [text in malformed for text in texts]


def test_integer_parsing(spark):
    cases = {
        " +7 ": 7,
        "007": 7,
        str(-(2**63)): -(2**63),
        str(2**63): None,
        "1.0": None,
        "1e2": None,
        "": None,
    }
    assert evaluate_expression(
        spark, "string", cases, numbers.parse_integer("x")
    ) == list(cases.values())


def test_rounding_is_exact_at_and_near_ties(spark):
    rng = random.Random(0)
    ties = [
        (rng.randrange(10**digits) + 0.5) / 100
        for digits in range(19)
        for _ in range(300)
    ]
    near_ties = [
        math.nextafter(tie, direction) for tie in ties for direction in (0, math.inf)
    ]
    values = [
        sign * value
        for value in [*ties, *near_ties, 0.0, 5e-324, 2.0**46, 1.7e308]
        for sign in (1, -1)
    ]

    rounded = evaluate_expression(
        spark, "double", values, numbers.round_to_hundredths(col("x"))
    )
    assert rounded == [float(round(Fraction(value), 2)) for value in values]
    assert "-0.0" not in map(repr, rounded)


def test_byte_unit_conversion(spark):
    sizes = create_dataframe(
        spark, [(134217728.0,), (-402653184.0,), (1.005,), (None,)], "x double"
    )
    assert collect_rows(
        sizes.select(
            *(units.bytes_to("x", unit).alias(unit) for unit in units.BYTE_UNITS)
        )
    ) == [
        (134217728.0, 131072.0, 128.0, 0.12, 0.0),
        (-402653184.0, -393216.0, -384.0, -0.38, 0.0),
        (1.005, 0.0, 0.0, 0.0, 0.0),
        (None,) * 5,
    ]


def test_unknown_unit_raises(spark):
    with pytest.raises(ValueError, match="Unknown unit 'PB'"):
        units.bytes_to("x", "PB")


def test_mb_to_tb_rounds_half_away_from_zero(spark):
    rng = random.Random(0)
    sizes = [
        rng.randrange(10**digits) * 32768 + offset
        for digits in range(9)
        for offset in (-1, 0, 1)
        for _ in range(50)
    ]
    sizes += [-size for size in sizes]
    expected_scaled = [
        math.copysign(
            math.floor(Fraction(abs(size) * 10**4, 2**20) + Fraction(1, 2)), size
        )
        for size in sizes
    ]

    assert evaluate_expression(spark, "bigint", sizes, units.mb_to_tb("x")) == [
        value / 10**4 for value in expected_scaled
    ]
    assert evaluate_expression(
        spark, "bigint", [-(2**63), None], units.mb_to_tb("x")
    ) == [-(2.0**43), None]


def test_spare_hosts(spark):
    cases = [
        (1024.0, 512.0, 2),
        (-64.0, 256.0, -1),
        (5.0, 0.0, None),
        (5.0, -0.0, None),
        (None, 1.0, None),
    ]
    overflow_cases = [
        (1e300, 1.0, None),
        (-1e300, 1e-300, None),
        (2.0**63, 1.0, None),
        (-(2.0**63), 1.0, -(2**63)),
    ]
    df = create_dataframe(spark, cases + overflow_cases, "gb double, host double")
    assert_rows_equal(
        df.withColumn("spare", units.spare_hosts("gb", "host")), cases + overflow_cases
    )


def test_exact_sum_has_no_rounding_drift(spark):
    amounts = create_dataframe(
        spark, [(0.1,)] * 1000 + [(None,)], "x double"
    ).repartition(7)
    assert amounts.agg(numbers.exact_sum(col("x"), 2)).first()[0] == 100.0


def test_utc_day_ignores_session_timezone(spark):
    timestamps = [
        datetime(2024, 1, 2, tzinfo=timezone.utc),
        datetime(1969, 12, 31, 23, 59, 59, 999999, timezone.utc),
    ]
    assert evaluate_expression(spark, "timestamp", timestamps, dates.utc_day("x")) == [
        date(2024, 1, 2),
        date(1969, 12, 31),
    ]


def test_series_statistics(spark):
    rng = random.Random(0)
    cases = [
        (sorted(rng.sample(range(60), n)), [rng.uniform(-9, 9) for _ in range(n)])
        for n in range(2, 12)
    ]
    slopes = [
        [(y2 - y1) / (x2 - x1) for (x1, y1), (x2, y2) in combinations(zip(x, y), 2)]
        for x, y in cases
    ]
    df = create_dataframe(spark, cases, "x array<int>, y array<double>").withColumn(
        "points", arrays_zip("x", "y")
    )

    assert collect_rows(
        df.select(
            series.array_median(col("y")), series.median_slope("points", "x", "y")
        )
    ) == [
        (statistics.median(y), statistics.median(pairwise_slopes))
        for (_, y), pairwise_slopes in zip(cases, slopes)
    ]
