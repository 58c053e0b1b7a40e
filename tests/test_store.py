"""Test the output store's transactions, partitioning and CSV round trip."""

from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from fleetgauge.errors import StoreError
from fleetgauge.sinks.store import (
    BUCKET_BYTES_SETTING,
    BUCKETS_SETTING,
    MAX_FOLDERS,
    Store,
    Table,
    bucket_partition_expr,
)
from tests.compare import assert_rows_equal
from tests.fleets import create_dataframe

SCHEMA = "day int, amount bigint"
UNPARTITIONED_TABLE = Table("plain")
PARTITIONED_TABLE = Table("by_day", SCHEMA, partition_by="day")


@pytest.fixture
def store(spark, tmp_path):
    store = Store(spark, tmp_path / "store")
    with store.transaction() as txn:
        txn.replace(UNPARTITIONED_TABLE, create_dataframe(spark, [(1, 10)], SCHEMA))
        txn.replace(
            PARTITIONED_TABLE,
            create_dataframe(spark, [(1, 10), (2, 20), (3, 30)], SCHEMA),
        )
    return store


def list_files(store):
    return {path for path in Path(str(store.root)).rglob("*") if path.is_file()}


def test_unwritten_table_reads_as_empty_only_with_declared_schema(spark, tmp_path):
    store = Store(spark, tmp_path)
    assert store.read(PARTITIONED_TABLE).dtypes == [
        ("day", "int"),
        ("amount", "bigint"),
    ]
    assert_rows_equal(store.read(PARTITIONED_TABLE), [])
    with pytest.raises(StoreError, match="No table plain"):
        store.read("plain")


def test_changes_are_visible_only_after_commit(spark, store):
    with store.transaction() as txn:
        txn.replace(UNPARTITIONED_TABLE, create_dataframe(spark, [(5, 50)], SCHEMA))
        assert_rows_equal(txn.read(UNPARTITIONED_TABLE), [(5, 50)])
        assert_rows_equal(store.read(UNPARTITIONED_TABLE), [(1, 10)])
    assert_rows_equal(store.read(UNPARTITIONED_TABLE), [(5, 50)])


def test_failed_transaction_rolls_back(spark, store):
    files_before = list_files(store)
    with pytest.raises(Exception, match="disk full"), store.transaction() as txn:
        txn.replace(UNPARTITIONED_TABLE, create_dataframe(spark, [(5, 50)], SCHEMA))
        txn.append(
            PARTITIONED_TABLE,
            create_dataframe(spark, [(5, 50)], SCHEMA).filter(
                raise_error("disk full").isNull()
            ),
        )
    assert list_files(store) == files_before
    assert_rows_equal(store.read(UNPARTITIONED_TABLE), [(1, 10)])


def test_replace_preserves_existing_files_and_snapshots(spark, store):
    files_before = list_files(store)
    old_snapshot = store.snapshot()
    with store.transaction() as txn:
        txn.replace(UNPARTITIONED_TABLE, create_dataframe(spark, [], "other string"))
    assert list_files(store) > files_before
    assert_rows_equal(old_snapshot.read(UNPARTITIONED_TABLE), [(1, 10)])
    assert_rows_equal(store.read(UNPARTITIONED_TABLE).select("other"), [])
    assert store.superseded_folders() == old_snapshot.folders("plain")


def test_concurrent_write_conflict_raises(spark, store):
    with pytest.raises(
        StoreError, match="Another writer"
    ), store.transaction() as stale_txn:
        stale_txn.replace(
            UNPARTITIONED_TABLE, create_dataframe(spark, [(5, 50)], SCHEMA)
        )
        with store.transaction() as concurrent_txn:
            concurrent_txn.replace(
                UNPARTITIONED_TABLE, create_dataframe(spark, [(6, 60)], SCHEMA)
            )
    assert_rows_equal(store.read(UNPARTITIONED_TABLE), [(6, 60)])


def test_replace_overwrites_only_specified_partitions(spark, store):
    unaffected_folders = store.snapshot().folders("by_day", [3])
    with store.transaction() as txn:
        txn.replace(
            PARTITIONED_TABLE, create_dataframe(spark, [(1, 11)], SCHEMA), [1, 2]
        )
    assert_rows_equal(store.read(PARTITIONED_TABLE), [(1, 11), (3, 30)])
    assert store.snapshot().folders("by_day", [3]) == unaffected_folders


def test_merge_rewrites_only_affected_partitions(spark, store):
    unaffected_folders = store.snapshot().folders("by_day", [2, 3])
    with store.transaction() as txn:
        updates_df = create_dataframe(spark, [(1, 5), (-4, 40)], SCHEMA)
        txn.merge(
            PARTITIONED_TABLE,
            updates_df,
            lambda df: df.groupBy("day").agg(F.sum("amount").alias("amount")),
        )
    assert_rows_equal(
        store.read(PARTITIONED_TABLE), [(1, 15), (2, 20), (3, 30), (-4, 40)]
    )
    assert store.snapshot().folders("by_day", [2, 3]) == unaffected_folders


def test_first_commit_determines_bucket_count(spark, tmp_path, configure):
    store = Store(spark, tmp_path)
    bucketed_table = Table("keyed", "id bigint", bucket_partition_expr("id"))
    for num_buckets in ("3", "5"):
        configure({BUCKETS_SETTING: num_buckets})
        with store.transaction() as txn:
            txn.merge(bucketed_table, spark.range(100), lambda df: df.distinct())
    assert store.snapshot().partitions("keyed") == ["0", "1", "2"]
    assert store.read(bucketed_table).count() == 100


def test_compaction_preserves_rows(spark, store):
    with store.transaction() as txn:
        txn.append(PARTITIONED_TABLE, create_dataframe(spark, [(1, 10)], SCHEMA))
    assert len(store.snapshot().folders("by_day")) == 4
    with store.transaction() as txn:
        txn.compact("by_day")
    assert len(store.snapshot().folders("by_day")) == 3
    assert_rows_equal(
        store.read(PARTITIONED_TABLE), [(1, 10), (1, 10), (2, 20), (3, 30)]
    )


def test_upkeep_limits_folder_count_without_rewriting_large_folders(spark, tmp_path):
    store = Store(spark, tmp_path)
    for num_rows in [200_000] + [1] * 30:
        with store.transaction() as txn:
            txn.append(UNPARTITIONED_TABLE, spark.range(num_rows, numPartitions=1))
            txn.upkeep()
        if num_rows > 1:
            large_folders = txn.folders("plain")
        assert (
            len(txn.folders("plain")) <= MAX_FOLDERS
            and txn.folders("plain")[:1] == large_folders
        )
    assert store.read(UNPARTITIONED_TABLE).count() == 200_030


def test_upkeep_splits_oversized_buckets(spark, tmp_path, configure):
    configure({BUCKETS_SETTING: "2", BUCKET_BYTES_SETTING: "20000"})
    store = Store(spark, tmp_path)
    bucketed_table = Table("keyed", "id bigint", bucket_partition_expr("id"))
    bucket_counts = []
    for num_rows in (100, 50_000, 1):
        with store.transaction() as txn:
            affected_partitions = txn.merge(
                bucketed_table, spark.range(num_rows), lambda df: df.distinct()
            )
            txn.upkeep()
        bucket_counts.append(len(txn.partitions("keyed")))
    assert (
        bucket_counts[0] == 2
        and 8 <= bucket_counts[1] == bucket_counts[2]
        and len(affected_partitions) == 1
    )
    assert store.read(bucketed_table).count() == 50_000


@pytest.mark.parametrize(
    "mistake",
    [
        lambda txn, df: txn.replace(PARTITIONED_TABLE, df, [2]),
        lambda txn, df: txn.append(PARTITIONED_TABLE, df.drop("amount")),
        lambda txn, df: txn.append(Table("by_day", partition_by="amount"), df),
        lambda txn, df: txn.replace(Table("sheet", file_format="xlsx"), df),
    ],
)
def test_invalid_writes_are_rejected(spark, store, mistake):
    with pytest.raises(StoreError), store.transaction() as txn:
        mistake(txn, create_dataframe(spark, [(1, 10)], SCHEMA))
    assert store.version() == 1


def test_resolves_latest_version_after_each_commit(spark, tmp_path):
    store = Store(spark, tmp_path)
    for version in range(1, 20):
        with store.transaction() as txn:
            txn.labels["number"] = version
        assert (store.version(), store.snapshot().labels) == (
            version,
            {"number": version},
        )


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    fragments = [
        "",
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\r\n",
        "\t",
        "#",
        "NULL",
        "é😀",
        "\ufeff",
        "\0",
        "\u2028",
    ]
    texts = sorted({"".join(parts) for parts in product(fragments, repeat=3)}) + [None]
    rows = [(text, 0.0001, text) for text in texts]
    with Store(spark, tmp_path).transaction() as txn:
        written_df = txn.replace(
            Table("export", file_format="csv"),
            create_dataframe(spark, rows, "a string, x double, b string"),
        )
    assert_rows_equal(written_df, [(a or None, x, b or None) for a, x, b in rows])


def test_writes_standard_csv_with_header(spark, tmp_path):
    df = create_dataframe(
        spark,
        [('say "hi", twice', "", None, 1.5)],
        "a string, b string, c string, d double",
    ).coalesce(1)
    with Store(spark, tmp_path).transaction() as txn:
        txn.replace(Table("export", file_format="csv"), df)
    (csv_path,) = Path(*txn.folders("export")).glob("*.csv")
    assert csv_path.read_text() == 'a,b,c,d\n"say ""hi"", twice",,,1.5\n'
