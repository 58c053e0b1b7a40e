"""Compare streaming jobs with brute-force batch results, including out-of-order input and crash recovery."""

from collections import defaultdict
from dataclasses import replace
from datetime import timedelta
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fleetgauge import Fleet, Store
from fleetgauge.catalog import STREAMS
from fleetgauge.errors import SourceError, StoreError
from fleetgauge.plans.compute.feed import clean_feed, find_invalid_rows
from fleetgauge.plans.compute.inventory import compute_cluster_totals
from fleetgauge.schemas import TABLE_SCHEMAS
from fleetgauge.sinks.store import BUCKETS_SETTING, Transaction
from fleetgauge.streaming import facts, feed, inventory, lake
from fleetgauge.streaming.runner import (
    process_available_files,
    read_landing_stream,
    start_stream,
)
from tests.compare import assert_rows_equal, collect_rows, count_scanned_rows
from tests.fleets import (
    FIRST_SNAPSHOT_DATE,
    GIB,
    MB_PER_TB,
    create_arrow_table,
    timestamp_at,
    build_linked_tables,
    write_fleet,
)
from tests.lake_files import EDGE_CASE_FILES, parse_reference


class StreamHarness:
    """Test harness that runs a streaming job with its own landing and output directories."""

    def __init__(self, job, fleet, folder):
        self.job, self.fleet = job, fleet
        self.landing = folder / "landing"
        self.output = folder / "output"
        self.store = Store(fleet.spark, self.output)
        self.landing.mkdir()

    def land(self, rows):
        file_index = len(list(self.landing.iterdir()))
        pq.write_table(
            create_arrow_table(rows, TABLE_SCHEMAS[self.job.arriving]),
            self.landing / f"{file_index}.parquet",
        )

    def run(self):
        return process_available_files(self.job, self.landing, self.fleet, self.output)

    def deliver(self, rows):
        self.land(rows)
        return self.run()


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups.items()


def get_cleaned_feed_rows(fleet):
    columns = (
        "CL_NAME",
        "pulledat",
        "MEM_CAPACITY_ALLOCABLE_C",
        "STG_CAPACITY_ALLOCABLE_C",
        "VCPU_DENSITY",
    )
    return [
        row
        for row in collect_rows(clean_feed(fleet["capacity_history"]).select(*columns))
        if row[0]
    ]


def expected_daily_totals(fleet):
    dates_by_key = {key: day for key, _, day in collect_rows(fleet["date_dimension"])}
    distinct_facts = {
        fact
        for fact in collect_rows(fleet["chargeback_fact"])
        if fact[3] == 1 and fact[2] in dates_by_key
    }
    for (array, day), group in group_rows(
        distinct_facts, lambda fact: (fact[1], dates_by_key[fact[2]])
    ):
        *_, provisioned, used, load_times = zip(*group)
        if array is not None:
            late_count = sum(load_time.date() > day for load_time in load_times)
            yield array, day, len(group), late_count, sum(
                filter(None, provisioned)
            ), sum(filter(None, used)), max(load_times)


def expected_sessions(fleet):
    valid_facts = [
        fact for fact in collect_rows(fleet["chargeback_fact"]) if fact[1] is not None
    ]
    for array, group in group_rows(
        sorted(valid_facts, key=lambda fact: fact[6]), lambda fact: fact[1]
    ):
        sessions = [[group[0]]]
        for previous, fact in zip(group, group[1:]):
            if fact[6] - previous[6] > timedelta(minutes=30):
                sessions.append([])
            sessions[-1].append(fact)
        for session in sessions:
            yield array, session[0][6], session[-1][6], len(session), len(
                {fact[2] for fact in session} - {None}
            ) > 1


def expected_latest(fleet):
    for _, rows in group_rows(get_cleaned_feed_rows(fleet), lambda row: row[0]):
        yield min(
            rows,
            key=lambda row: (
                -row[1].timestamp(),
                [(value is None, value) for value in row[2:]],
            ),
        )


def expected_alerts(fleet):
    for cluster, rows in group_rows(
        (row for row in get_cleaned_feed_rows(fleet) if row[2] is not None),
        lambda row: row[0],
    ):
        readings = sorted(
            (timestamp, min(row[2] for row in group))
            for timestamp, group in group_rows(rows, lambda row: row[1])
        )
        runs = [
            list(run) for _, run in groupby(readings, lambda reading: reading[1] < 0)
        ]
        for run, next_run in zip(runs, [*runs[1:], [(None, None)]]):
            if run[0][1] < 0:
                yield cluster, run[0][0], next_run[0][0], len(run), min(
                    gb for _, gb in run
                )


def expected_ledger(fleet):
    for path, *file_fields in collect_rows(fleet["lake_files"]):
        outcome, rows, rejected_count = parse_reference(*file_fields)
        yield path, outcome, len(rows), rejected_count


EXPECTED = {
    "cluster_storage": lambda fleet: collect_rows(fleet.cluster_storage),
    "array_daily_totals": expected_daily_totals,
    "load_sessions": expected_sessions,
    "feed_latest": expected_latest,
    "headroom_alerts": expected_alerts,
    "cluster_vm_counts": lambda fleet: collect_rows(
        compute_cluster_totals(fleet.occupied_hosts).select(
            "cluster", "vm_count", "host_count"
        )
    ),
    "lake_ingest": expected_ledger,
}


@pytest.fixture
def fleet(spark, messy_fleet):
    return Fleet.open(spark, messy_fleet)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_with_out_of_order_rows_and_crashes(fleet, tmp_path, name):
    job = STREAMS[name]
    stream = StreamHarness(job, fleet, tmp_path)
    rows = collect_rows(fleet[job.arriving])
    stream.deliver(rows[0::3])

    # Simulate a crash after the tables are committed, but before Spark commits the batch to its checkpoint.
    for commit_file in (stream.output / "checkpoint" / "commits").iterdir():
        commit_file.unlink()
    stream.run()
    assert stream.store.version() == 1

    def crash_before_commit(batch, txn):
        job.step(batch, txn)
        raise InterruptedError("stopped")

    stream.land(rows[1::3])
    with pytest.raises(StreamingQueryException, match="stopped"):
        process_available_files(
            replace(job, step=crash_before_commit), stream.landing, fleet, stream.output
        )

    assert_rows_equal(stream.deliver(rows[2::3]), EXPECTED[name](fleet))
    assert stream.store.version() == 3


@pytest.mark.parametrize("name", STREAMS)
def test_empty_input_returns_empty_result_with_declared_schema(fleet, tmp_path, name):
    stream = StreamHarness(STREAMS[name], fleet, tmp_path)
    no_files_df = stream.run()
    empty_file_df = stream.deliver([])
    assert empty_file_df.dtypes == no_files_df.dtypes
    assert_rows_equal(empty_file_df, [])


def test_running_stream_processes_backlog_in_bounded_batches(spark, fleet, tmp_path):
    stream = StreamHarness(facts.LOAD_SESSIONS_JOB, fleet, tmp_path)
    for minute in range(3):
        stream.land([(1, 1, 1, 1, 0, 0, timestamp_at(minutes=minute))])
    source_df = read_landing_stream(
        spark, "chargeback_fact", stream.landing, batch_bytes=1
    )
    query = start_stream(
        stream.job, source_df, fleet, stream.output, interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert stream.store.snapshot().labels == {"stream": {"id": query.id, "batch": 2}}
    assert_rows_equal(
        stream.job.read_result(spark, stream.output),
        [(1, timestamp_at(), timestamp_at(minutes=2), 3, False)],
    )


def test_rejects_tables_written_with_another_checkpoint(fleet, tmp_path):
    stream = StreamHarness(facts.LOAD_SESSIONS_JOB, fleet, tmp_path)
    with stream.store.transaction() as txn:
        txn.labels["stream"] = {"id": "an earlier checkpoint", "batch": 0}
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        stream.deliver([(1, 1, 1, 1, 0, 0, timestamp_at())])


def test_invalid_landing_directory_raises_source_error(spark, fleet, tmp_path):
    with pytest.raises(SourceError, match="does not exist"):
        read_landing_stream(spark, "vm_inv", tmp_path / "landing")
    StreamHarness(facts.LOAD_SESSIONS_JOB, fleet, tmp_path).land([])
    with pytest.raises(SourceError, match="lacks the columns vmuuid"):
        read_landing_stream(spark, "vm_inv", tmp_path / "landing")


def test_missing_column_in_later_file_fails_stream(fleet, tmp_path):
    stream = StreamHarness(facts.LOAD_SESSIONS_JOB, fleet, tmp_path)
    fact = (1, 1, 1, 1, 0, 0, timestamp_at())
    stream.deliver([fact])
    pq.write_table(
        create_arrow_table([fact], TABLE_SCHEMAS["chargeback_fact"]).drop_columns(
            "datetk"
        ),
        stream.landing / "1.parquet",
    )
    with pytest.raises(
        (StreamingQueryException, SourceError), match="lacks the columns datetk"
    ):
        stream.run()
    assert stream.store.version() == 1


def test_cluster_storage_is_recomputed_when_latest_flag_changes(spark, tmp_path):
    def write_with_latest_date(latest_key):
        dates = [
            (key, int(key == latest_key), FIRST_SNAPSHOT_DATE + timedelta(days=key))
            for key in (1, 2)
        ]
        return write_fleet(
            tmp_path / "fleet",
            **build_linked_tables([("KC1", "ARR")], {}) | {"date_dimension": dates},
        )

    stream = StreamHarness(
        facts.CLUSTER_STORAGE_JOB,
        Fleet.open(spark, write_with_latest_date(1)),
        tmp_path,
    )
    fact_rows = [
        (0, 0, key, 1, key * MB_PER_TB, 0, timestamp_at(key)) for key in (1, 2)
    ]
    assert_rows_equal(stream.deliver(fact_rows).select("AllocatedTB"), [(1.0,)])
    write_with_latest_date(2)
    with pytest.raises(StoreError, match="name the landing folder"):
        start_stream(
            stream.job,
            read_landing_stream(spark, "chargeback_fact", stream.landing),
            stream.fleet,
            stream.output,
        )
    assert_rows_equal(stream.run().select("AllocatedTB"), [(2.0,)])


@pytest.mark.parametrize(
    ("name", "state", "row_of"),
    [
        (
            "cluster_storage",
            facts.CLUSTER_STORAGE_TABLE,
            lambda i: (0, i, 1, 1, MB_PER_TB, 0, timestamp_at()),
        ),
        (
            "cluster_vm_counts",
            inventory.VM_OCCURRENCES_TABLE,
            lambda i: (f"u{i}", "host", 1),
        ),
        ("lake_ingest", lake.INGEST_LOG_TABLE, lambda i: (f"file{i}",)),
    ],
)
def test_single_row_batch_reads_one_state_bucket(
    spark, tmp_path, configure, monkeypatch, name, state, row_of
):
    configure({BUCKETS_SETTING: "16"})
    tables = build_linked_tables([("KC1", f"ARR{i}") for i in range(200)], {})
    fleet = Fleet.open(
        spark,
        write_fleet(tmp_path / "fleet", **tables, host_hw=[("vc", "KC1", "host")]),
    )
    stream = StreamHarness(STREAMS[name], fleet, tmp_path)
    stream.deliver([row_of(i) for i in range(200)])
    state_paths = set(stream.store.snapshot().folders(state.name))
    read_paths = set()
    original_load = Transaction._load

    monkeypatch.setattr(
        Transaction,
        "_load",
        lambda txn, table, paths: read_paths.update(paths)
        or original_load(txn, table, paths),
    )
    stream.deliver([row_of(7)])
    assert len(state_paths) == 16 and len(read_paths & state_paths) == 1


def test_late_fact_merges_load_sessions_across_midnight(fleet, tmp_path):
    def make_fact(minutes, date_key):
        return 1, 7, date_key, 1, 0, 0, timestamp_at(minutes=minutes)

    stream = StreamHarness(facts.LOAD_SESSIONS_JOB, fleet, tmp_path)
    assert (
        stream.deliver(
            [make_fact(-20, 1), make_fact(40, 2), make_fact(70.001, 2)]
        ).count()
        == 3
    )
    assert_rows_equal(
        stream.deliver([make_fact(10, None)]),
        [
            (7, timestamp_at(minutes=-20), timestamp_at(minutes=40), 3, True),
            (7, timestamp_at(minutes=70.001), timestamp_at(minutes=70.001), 1, False),
        ],
    )


def test_daily_totals_deduplicate_facts_and_preserve_other_partitions(spark, tmp_path):
    second_day = FIRST_SNAPSHOT_DATE + timedelta(days=1)
    fleet = Fleet.open(
        spark,
        write_fleet(
            tmp_path / "fleet",
            date_dimension=[(1, 0, FIRST_SNAPSHOT_DATE), (2, 1, second_day)],
        ),
    )
    stream = StreamHarness(facts.ARRAY_DAILY_TOTALS_JOB, fleet, tmp_path)
    fact = (None, 7, 1, 1, 10, None, timestamp_at())
    stream.deliver([fact, (1, 7, 2, 1, 5, 5, timestamp_at(1))])
    second_day_paths = stream.store.snapshot().folders(
        facts.DAILY_TOTALS_TABLE.name, [second_day]
    )

    totals_df = stream.deliver([fact, (*fact[:6], timestamp_at(4))])
    assert_rows_equal(
        totals_df,
        [
            (7, FIRST_SNAPSHOT_DATE, 2, 1, 20, 0, timestamp_at(4)),
            (7, second_day, 1, 0, 5, 5, timestamp_at(1)),
        ],
    )
    assert (
        stream.store.snapshot().folders(facts.DAILY_TOTALS_TABLE.name, [second_day])
        == second_day_paths
    )


@pytest.fixture
def totals_stream(spark, tmp_path):
    fleet = Fleet.open(
        spark,
        write_fleet(tmp_path / "fleet", date_dimension=[(1, 1, FIRST_SNAPSHOT_DATE)]),
    )
    return StreamHarness(facts.ARRAY_DAILY_TOTALS_JOB, fleet, tmp_path)


def test_daily_totals_find_affected_partitions_without_reading_stored_facts(
    totals_stream, monkeypatch
):
    input_files = []
    original_touched_by = Transaction.touched_by

    def record_input_files(txn, table, df):
        input_files.extend(df.inputFiles())
        return original_touched_by(txn, table, df)

    monkeypatch.setattr(Transaction, "touched_by", record_input_files)
    totals_stream.deliver([(1, 7, 1, 1, 1, 1, timestamp_at())])
    assert input_files and not any(
        f"/{facts.SEEN_FACTS.name}/" in file for file in input_files
    )


@pytest.mark.parametrize("compacted", [False, True])
def test_daily_totals_prune_stored_facts_by_load_time(
    spark, totals_stream, configure, monkeypatch, compacted
):
    configure({"parquet.page.row.count.limit": "100"})
    fact_rows = [
        (host, 7, 1, 1, 1, 1, timestamp_at(minutes=host / 4)) for host in range(4_000)
    ]
    totals_stream.deliver(fact_rows[0::2])
    totals_stream.deliver(fact_rows[1::2])
    if compacted:
        with totals_stream.store.transaction() as txn:
            txn.compact(facts.SEEN_FACTS.name)

    lookup_inputs, original_lookup = [], facts.lookup
    monkeypatch.setattr(
        facts,
        "lookup",
        lambda df, *args, **kwargs: lookup_inputs.append(df)
        or original_lookup(df, *args, **kwargs),
    )
    assert_rows_equal(
        totals_stream.deliver([fact_rows[1_000], fact_rows[3_000]]).select("facts"),
        [(4_000,)],
    )
    assert 0 < count_scanned_rows(lookup_inputs[0]) < 1_000
    assert spark.conf.get("spark.sql.parquet.outputTimestampType") == "INT96"


def test_daily_totals_deduplicate_edge_cases_in_sorted_and_unsorted_files(
    totals_stream, monkeypatch
):
    microsecond = timedelta(microseconds=1)
    sparse_times = [
        timestamp_at(minutes=90 * i) for i in range(facts.MAX_PUSHDOWN_GAPS + 3)
    ]
    fact_rows = [
        (None, 7, 1, 1, 1, None, load_time)
        for load_time in (
            timestamp_at(-30_000) - microsecond,
            timestamp_at() - microsecond,
            *sparse_times,
        )
    ]
    invalid_rows = [
        (1, None, 1, 1, 1, 1, timestamp_at()),
        (1, 7, None, 1, 1, 1, timestamp_at()),
        (1, 7, 1, None, 1, 1, timestamp_at()),
    ]
    with monkeypatch.context() as patch:
        patch.setattr(facts, "SEEN_FACTS", replace(facts.SEEN_FACTS, sort_by=None))
        totals_stream.deliver(fact_rows[0::2] * 2)
    totals_stream.deliver([*fact_rows, *invalid_rows])
    totals_stream.deliver(fact_rows)

    late_count = sum(load_time >= timestamp_at(1) for load_time in sparse_times)
    expected = [
        (
            7,
            FIRST_SNAPSHOT_DATE,
            len(fact_rows),
            late_count,
            len(fact_rows),
            0,
            sparse_times[-1],
        ),
        (8, FIRST_SNAPSHOT_DATE, 1, 0, 1, 1, None),
    ]
    assert_rows_equal(totals_stream.deliver([(1, 8, 1, 1, 1, 1, None)] * 2), expected)


def test_late_readings_split_and_merge_alerts(fleet, tmp_path):
    def process_readings(readings):
        return stream.deliver(
            [
                ("KC1", "", str(gb * GIB), "", "", "", timestamp_at(day))
                for day, gb in readings.items()
            ]
        )

    stream = StreamHarness(feed.HEADROOM_ALERTS_JOB, fleet, tmp_path)
    assert_rows_equal(
        process_readings({0: 5, 1: -1, 3: -3}),
        [("KC1", timestamp_at(1), None, 2, -3.0)],
    )
    assert_rows_equal(
        process_readings({2: 0, 4: 1}),
        [
            ("KC1", timestamp_at(1), timestamp_at(2), 1, -1.0),
            ("KC1", timestamp_at(3), timestamp_at(4), 1, -3.0),
        ],
    )
    assert_rows_equal(
        process_readings({2: -9}), [("KC1", timestamp_at(1), timestamp_at(4), 3, -9.0)]
    )


def test_invalid_feed_rows_are_quarantined(fleet, tmp_path):
    stream = StreamHarness(feed.FEED_LATEST_JOB, fleet, tmp_path)
    history_df = fleet["capacity_history"]
    stream.deliver(collect_rows(history_df))
    assert_rows_equal(
        stream.store.read(feed.QUARANTINE_TABLE).drop("faults"),
        collect_rows(find_invalid_rows(history_df).drop("faults")),
    )


def test_late_duplicate_retracts_vm_and_removes_empty_cluster(spark, tmp_path):
    hosts = [("vc", "A", "h1"), ("vc", "B", "h2")]
    fleet = Fleet.open(spark, write_fleet(tmp_path / "fleet", host_hw=hosts))
    stream = StreamHarness(inventory.CLUSTER_VM_COUNTS_JOB, fleet, tmp_path)

    assert_rows_equal(
        stream.deliver([("u1", "h1", 1), ("u2", "h2", 1)]), [("A", 1, 1), ("B", 1, 1)]
    )
    assert_rows_equal(
        stream.deliver([("u1", "h2", 1), ("u2", "h2", 1), (None, "h2", 1)]),
        [("B", 0, 1)],
    )
    assert_rows_equal(stream.deliver([("u1", "h1", 1), (None, "h1", 1)]), [])


def test_lake_ingest_is_idempotent(fleet, tmp_path):
    stream = StreamHarness(lake.LAKE_INGEST_JOB, fleet, tmp_path)
    stream.deliver(EDGE_CASE_FILES[:5] * 2)
    assert_rows_equal(stream.deliver(EDGE_CASE_FILES), expected_ledger(fleet))

    parsed_files = [
        (path, file_format, parse_reference(file_format, text))
        for path, file_format, text in EDGE_CASE_FILES
    ]
    for table, formats in (
        (lake.VMS_TABLE, ["csv"]),
        (lake.HOSTS_TABLE, ["tsv", None]),
    ):
        expected = [
            (path, *row)
            for path, file_format, result in parsed_files
            if file_format in formats
            for row in result.rows
        ]
        assert_rows_equal(stream.store.read(table), expected)
    rejected_count = sum(
        result.rejected + (result.outcome != "loaded") for *_, result in parsed_files
    )
    assert (
        stream.store.read(lake.QUARANTINE).filter("reason IS NOT NULL").count()
        == rejected_count
    )
