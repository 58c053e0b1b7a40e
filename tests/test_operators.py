"""Test the DataFrame operators against plain Spark joins, window functions and brute-force implementations."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lead,
    lit,
    nullif,
    spark_partition_id,
    struct,
)

from fleetgauge.operators import graph, grouping, joins, ordered, spelling
from fleetgauge.operators.fanout import join_many
from tests.compare import (
    assert_rows_equal,
    get_executed_plan,
    collect_rows,
    count_rows_per_task,
)
from tests.fleets import create_dataframe


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame: half of the rows share one key, a sixth have a null key, and other groups are tiny."""
    rng = random.Random(0)
    keys = ["hot"] * 300 + [None] * 100 + [f"k{rng.randrange(90)}" for _ in range(200)]
    rows = [
        (key, position, rng.randrange(-3, 40))
        for key, position in zip(keys, rng.sample(range(600), 600))
    ]
    return create_dataframe(spark, rows, "key string, place int, amount int")


@pytest.mark.parametrize("match_nulls", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_matches_plain_join(spark, how, match_nulls):
    left_df = create_dataframe(
        spark, [("a", 1), ("a", 1), ("", 2), (None, 3), ("b", 4)], "key string, x int"
    )
    right_df = create_dataframe(
        spark, [("a", 5), ("a", 6), (None, 7), ("c", 8)], "key string, y int"
    )
    join_condition = (
        left_df.key.eqNullSafe(right_df.key)
        if match_nulls
        else left_df.key == right_df.key
    )
    expected_df = left_df.join(right_df, join_condition, how).drop(right_df.key)
    assert_rows_equal(
        joins.lookup(left_df, right_df, "key", how, match_nulls),
        collect_rows(expected_df),
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("cell_rows", [2, 20, 1000])
def test_join_many_matches_plain_joins(spark, how, cell_rows):
    first_df = create_dataframe(
        spark, [("a", 1)] * 5 + [(None, 3), ("b", 4), ("c", 2)] * 3, "key string, x int"
    )
    second_df = create_dataframe(
        spark,
        [("a", 5), ("a", 5), ("a", None), (None, 7), ("c", 8), ("d", 9)] * 2,
        "key string, y int",
    )
    third_df = create_dataframe(
        spark, [("a", 1), ("a", 2), ("a", 3), ("b", 4)], "key string, z int"
    )
    expected = collect_rows(
        first_df.join(second_df, "key", how).join(third_df, "key", how)
    )
    assert_rows_equal(
        join_many(first_df, [second_df, third_df], "key", how, cell_rows), expected
    )


@pytest.fixture
def hot_rows(spark, configure):
    """Return a DataFrame where a third of the rows share one key, and configure AQE to treat that as skew."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    return spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS x"
    )


def test_lookup_splits_a_hot_key_where_a_plain_join_does_not(hot_rows):
    counts_df = hot_rows.groupBy("key").count()

    def uses_skew_join(joined_df):
        return "skew=true" in get_executed_plan(
            joined_df.groupBy("key").agg(F.max("x"), F.max("count"))
        )

    assert uses_skew_join(joins.lookup(hot_rows, counts_df, "key"))
    assert not uses_skew_join(hot_rows.join(counts_df, "key"))


def test_join_many_splits_a_hot_key_on_the_right(spark, hot_rows):
    keys_df = spark.range(1000).toDF("key")
    assert (
        max(
            count_rows_per_task(
                join_many(keys_df, [hot_rows], "key", "left", cell_rows=500)
            )
        )
        < 4_000
    )
    assert max(count_rows_per_task(keys_df.join(hot_rows, "key", "left"))) >= 20_000


@pytest.mark.parametrize("max_pushed", [1, 1000])
@pytest.mark.parametrize("keys", [[], [1, 3, 3, None]])
def test_filter_by_keys_returns_same_rows_with_pushdown_or_join(
    spark, keys, max_pushed
):
    df = create_dataframe(spark, [(1,), (1,), (2,), (3,), (None,)], "x int")
    filtered_df = joins.filter_by_keys(
        df, "x", create_dataframe(spark, [(key,) for key in keys], "k int"), max_pushed
    )
    assert_rows_equal(filtered_df, [(1,), (1,), (3,)] if keys else [])


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("rows", "is_broadcast"), [(5, True), (6, False)])
def test_broadcast_if_small_respects_row_limit(spark, rows, is_broadcast):
    joined_df = spark.range(100).join(
        joins.broadcast_if_small(spark.range(rows), max_rows=5), "id"
    )
    assert ("BroadcastHashJoin" in get_executed_plan(joined_df)) == is_broadcast


def test_drop_non_unique_keys_removes_all_occurrences(spark):
    df = create_dataframe(
        spark,
        [("a", 1), ("a", 1), (None, 1), (None, 3), ("", 1), ("b", 2)],
        "key string, n int",
    )
    assert_rows_equal(grouping.drop_non_unique_keys(df, ["key"]), [("", 1), ("b", 2)])
    assert_rows_equal(grouping.drop_non_unique_keys(df, ["key"], copies="n"), [("",)])


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("amount", [None, "amount"])
def test_running_total_across_partitions(skewed, amount):
    weight = col(amount) if amount else lit(1)
    window = Window.partitionBy("key")
    expected_df = skewed.select(
        "*",
        F.sum(weight).over(window.orderBy(desc("place"))),
        F.sum(weight).over(window),
    )
    assert_rows_equal(
        ordered.with_running_total(skewed, ["key"], [desc("place")], amount),
        collect_rows(expected_df),
    )


@pytest.mark.usefixtures("as_if_large")
def test_next_row_across_partitions(skewed):
    next_row = lead(struct("place", "amount")).over(
        Window.partitionBy("key").orderBy("place")
    )
    expected_df = skewed.withColumn("next", next_row).select("place", "next.*")
    assert_rows_equal(
        ordered.with_next_row(skewed, ["key"], ["place"]).select("place", "next.*"),
        collect_rows(expected_df),
    )


@pytest.mark.usefixtures("as_if_large")
def test_running_total_distributes_hot_key_across_tasks(skewed):
    numbered_df = ordered.with_running_total(skewed, ["key"], ["place"]).withColumn(
        "task", spark_partition_id()
    )
    assert len({row.task for row in numbered_df.collect() if row.key == "hot"}) > 1


@pytest.mark.usefixtures("as_if_large")
def test_exact_median_across_partitions(skewed):
    amounts_by_key = defaultdict(list)
    for key, _, amount in collect_rows(skewed):
        amounts_by_key[key].append(amount)
    medians_df = ordered.exact_median(
        skewed.groupBy("key", "amount").count(), ["key"], "amount", "count", "median"
    )
    assert_rows_equal(
        medians_df,
        [
            (key, float(statistics.median(values)))
            for key, values in amounts_by_key.items()
        ],
    )


@pytest.mark.parametrize("edges_per_batch", ["7", "10000"])
def test_connected_components_converge_quickly_on_long_chains(
    spark, configure, monkeypatch, edges_per_batch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": edges_per_batch})
    chains = [(node, node + 1) for node in range(999) if node != 499]
    star = [(2000, leaf) for leaf in range(2001, 2100)]
    edges_df = create_dataframe(
        spark, [*chains, *star, *star, (3000, 3000), (None, 5)], "a bigint, b bigint"
    )
    nodes = [*range(1000), *range(2000, 2100), 3000, 3001]
    materialized_dfs = []
    original_materialize = graph.materialize
    monkeypatch.setattr(
        graph,
        "materialize",
        lambda df: materialized_dfs.append(df) or original_materialize(df),
    )

    nodes_by_component = defaultdict(set)
    for node, component in collect_rows(
        graph.with_component(
            create_dataframe(spark, [(n,) for n in nodes], "n bigint"), "n", edges_df
        )
    ):
        nodes_by_component[component].add(node)

    expected = [
        set(range(500)),
        set(range(500, 1000)),
        set(range(2000, 2100)),
        {3000},
        {3001},
    ]
    assert sorted(nodes_by_component.values(), key=min) == expected
    assert len(materialized_dfs) < 40


def test_find_single_edit_pairs_matches_brute_force(spark):
    words = [
        "".join(letters)
        for length in range(5)
        for letters in product("aü😀", repeat=length)
    ]
    left, right = words[::2], words[::3]

    def get_deletion_variants(word):
        return {word[:i] + word[i + 1 :] for i in range(len(word))}

    def is_one_edit_apart(a, b):
        is_substitution = (
            len(a) == len(b) and Counter(x == y for x, y in zip(a, b))[False] == 1
        )
        return (
            is_substitution
            or a in get_deletion_variants(b)
            or b in get_deletion_variants(a)
        )

    pairs_df = spelling.find_single_edit_pairs(
        create_dataframe(spark, [(word,) for word in [*left, *left, None]], "a string"),
        create_dataframe(spark, [(word,) for word in [*right, None]], "b string"),
    )
    assert_rows_equal(
        pairs_df, [(a, b) for a in left for b in right if is_one_edit_apart(a, b)]
    )


@pytest.mark.parametrize("task_rows", [20, 1_000])
def test_daily_max_matches_plain_group_by(skewed, task_rows):
    df = skewed.withColumns(
        {"day": nullif(col("place") % 5, lit(0)), "amount": nullif("amount", lit(7))}
    )
    expected = collect_rows(df.groupBy("key", "day").agg(F.max("amount")))
    assert_rows_equal(
        grouping.daily_max(df, ["key"], "day", "amount", task_rows), expected
    )


@pytest.mark.parametrize("rows_per_core", [2_000, 10_000])
def test_daily_max_scales_task_count_with_input_size(spark, rows_per_core):
    total_rows = rows_per_core * spark.sparkContext.defaultParallelism
    df = spark.range(total_rows).selectExpr(
        "id div 4 AS key", "id % 4 AS day", "id AS amount"
    )
    rows_per_task = count_rows_per_task(
        grouping.daily_max(df, ["key"], "day", "amount", task_rows=1_000)
    )
    assert sum(rows_per_task) == total_rows and max(rows_per_task) < 1_500


def test_daily_max_pre_aggregates_hot_key_before_repartitioning(skewed):
    df = skewed.withColumn("day", col("place") % 5)
    plan = get_executed_plan(
        grouping.daily_max(df, ["key"], "day", "amount", task_rows=200)
    )
    assert "partial_max" in plan.partition("REPARTITION_BY_NUM")[2]
