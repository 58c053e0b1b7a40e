"""Streaming jobs that process warehouse facts."""

from datetime import date, timedelta
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    floor,
    lit,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

from fleetgauge.fleet import Fleet
from fleetgauge.functions.dates import utc_day
from fleetgauge.functions.numbers import sum_or_zero
from fleetgauge.functions.predicates import all_not_null, null_to_false, is_set
from fleetgauge.operators.joins import lookup
from fleetgauge.plans.storage.warehouse import with_snapshot_day
from fleetgauge.sinks.store import (
    Table,
    Transaction,
    bucket_partition_expr,
    utc_day_partition_expr,
)
from fleetgauge.streaming.runner import StreamJob
from fleetgauge.workspace import materialize

# A longer gap between a storage array's consecutive facts starts a new load session.
SESSION_GAP = timedelta(minutes=30)
# Only the longest gaps between a batch's load times are excluded from the scan, to keep the pushdown filter small.
MAX_PUSHDOWN_GAPS = 32

CLUSTER_STORAGE_TABLE = Table(
    "cluster_storage",
    "Cluster string, extra string, AllocatedTB double, UsedTB double, Array string, Tier string",
    # Facts are loaded one storage array at a time.
    partition_by=bucket_partition_expr("Array"),
)
SEEN_FACTS = Table(
    "seen_facts",
    "datetk bigint, hosttk bigint, storagetk bigint, provisionedcapacitymb bigint, usedcapacitymb bigint, "
    "loadedat timestamp, snapshot_day date",
    partition_by=utc_day_partition_expr("loadedat"),
    sort_by="loadedat",
)
DAILY_TOTALS_TABLE = Table(
    "array_daily_totals",
    "storagetk bigint, snapshot_day date, facts bigint, late_facts bigint, provisioned_mb bigint, used_mb bigint, "
    "last_loaded timestamp",
    partition_by="snapshot_day",
)
SESSIONS_TABLE = Table(
    "load_sessions",
    "storagetk bigint, first_loaded timestamp, last_loaded timestamp, facts bigint, mixed_snapshots boolean, "
    "datetk bigint",
    partition_by=utc_day_partition_expr("last_loaded"),
)


def add_cluster_figures(fleet: Fleet, change: Transaction) -> None:
    """Run the storage report on the batch, and append the rows that are not already in the table."""
    report_df = materialize(fleet.cluster_storage)
    existing_df = change.read(
        CLUSTER_STORAGE_TABLE, change.touched_by(CLUSTER_STORAGE_TABLE, report_df)
    )
    change.append(
        CLUSTER_STORAGE_TABLE,
        lookup(report_df, existing_df, report_df.columns, "anti", match_nulls=True),
    )


def _get_latest_snapshot_keys(fleet: Fleet) -> list[int]:
    return sorted(
        key
        for (key,) in fleet["date_dimension"]
        .filter(is_set("latest"))
        .select("tk")
        .collect()
    )


def _select_distinct_hosts(host_map: DataFrame) -> DataFrame:
    return host_map.select("cluster", "esxihost").distinct()


def add_daily_totals(fleet: Fleet, change: Transaction) -> None:
    """Deduplicate incoming facts and add the new ones to the totals per storage array and snapshot day.

    A redelivered fact keeps its load time, so the duplicate check only needs facts loaded in the same minute.
    """
    mapped_df = fleet["chargeback_fact"].filter(
        is_set("mappedbyvm") & all_not_null("storagetk")
    )
    facts_df = with_snapshot_day(mapped_df, fleet["date_dimension"]).drop("mappedbyvm")
    minute = floor(unix_seconds("loadedat") / 60).alias("minute")
    minutes_df = materialize(facts_df.groupBy(minute, "snapshot_day").count())
    seen_df = lookup(
        _read_facts_covering_minutes(change, minutes_df).select("*", minute),
        minutes_df.select("minute"),
        "minute",
        "semi",
    )
    # The join sorts by its keys, so putting the load time first does most of the sorting that the table needs.
    join_keys = ["loadedat", *facts_df.drop("loadedat").columns]
    new_facts_df = change.append(
        SEEN_FACTS,
        lookup(facts_df.distinct(), seen_df, join_keys, "anti", match_nulls=True),
    )

    increments_df = new_facts_df.select(
        "storagetk",
        "snapshot_day",
        lit(1).alias("facts"),
        (utc_day("loadedat") > col("snapshot_day")).cast("int").alias("late_facts"),
        col("provisionedcapacitymb").alias("provisioned_mb"),
        col("usedcapacitymb").alias("used_mb"),
        col("loadedat").alias("last_loaded"),
    )
    change.merge(
        DAILY_TOTALS_TABLE, increments_df, _aggregate_daily_totals, summary=minutes_df
    )


def _read_facts_covering_minutes(change: Transaction, minutes: DataFrame) -> DataFrame:
    """Read the stored facts for each given ``minute``, using literal filters to allow predicate pushdown.

    The result may also include facts from the minutes in between.
    """
    by_hour = minutes.filter(all_not_null("minute")).groupBy(floor(col("minute") / 60))
    intervals = sorted(
        (first, last + 1)
        for _, first, last in by_hour.agg(F.min("minute"), F.max("minute")).collect()
    )
    seen_df = change.read(
        SEEN_FACTS,
        {date(1970, 1, 1) + timedelta(minutes=start) for start, _ in intervals},
    )
    if not intervals:
        return seen_df
    gaps = [(end, start) for (_, end), (start, _) in pairwise(intervals) if end < start]
    for gap in nlargest(
        MAX_PUSHDOWN_GAPS, gaps, key=lambda bounds: bounds[1] - bounds[0]
    ):
        seen_df = seen_df.filter(~_loaded_during(*gap))
    return seen_df.filter(_loaded_during(intervals[0][0], intervals[-1][1]))


def _loaded_during(start_minute: int, end_minute: int) -> Column:
    start, end = (
        timestamp_seconds(lit(60 * minute)) for minute in (start_minute, end_minute)
    )
    return (col("loadedat") >= start) & (col("loadedat") < end)


def _aggregate_daily_totals(totals: DataFrame) -> DataFrame:
    sums = (
        sum_or_zero(name).alias(name)
        for name in ("facts", "late_facts", "provisioned_mb", "used_mb")
    )
    return totals.groupBy("storagetk", "snapshot_day").agg(
        *sums, F.max("last_loaded").alias("last_loaded")
    )


def extend_sessions(fleet: Fleet, change: Transaction) -> None:
    """Merge the batch into each storage array's load sessions. A late fact can extend a session or merge two.

    Facts in the same tumbling window of length ``SESSION_GAP`` always share a session, so they are pre-aggregated to
    one span per window. That leaves at most 48 spans to sort per array per day, regardless of the number of facts.
    Sessions that ended well before the batch's earliest fact are neither read nor rewritten.
    """
    facts_df = fleet["chargeback_fact"].filter(all_not_null("storagetk"))
    fact_spans_df = facts_df.select(
        "storagetk",
        col("loadedat").alias("first_loaded"),
        col("loadedat").alias("last_loaded"),
        lit(1).alias("facts"),
        lit(False).alias("mixed_snapshots"),
        "datetk",
        floor(unix_seconds("loadedat") / SESSION_GAP.total_seconds()).alias("span"),
    )
    batch_spans_df = materialize(_merge_session_spans(fact_spans_df))
    batch_days = change.touched_by(SESSIONS_TABLE, batch_spans_df)
    if not batch_days:
        return
    stored_days = map(date.fromisoformat, change.partitions(SESSIONS_TABLE.name))
    candidate_days = [day for day in stored_days if (min(batch_days) - day).days <= 1]
    spans_df = change.read(SESSIONS_TABLE, candidate_days).unionByName(batch_spans_df)

    window = Window.partitionBy("storagetk").orderBy("first_loaded", "last_loaded")
    prev_max_end = F.max(unix_micros("last_loaded")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = unix_micros(
        "first_loaded"
    ) - prev_max_end > SESSION_GAP // timedelta(microseconds=1)
    sessionized_df = spans_df.withColumn("span", count_if(is_new_session).over(window))
    change.replace(
        SESSIONS_TABLE,
        _merge_session_spans(sessionized_df),
        [*batch_days, *candidate_days],
    )


def _merge_session_spans(spans_df: DataFrame) -> DataFrame:
    """Aggregate to one row per array and ``span``. Keeping one ``datetk`` is enough to detect mixed snapshots later."""
    return (
        spans_df.groupBy("storagetk", "span")
        .agg(
            F.min("first_loaded").alias("first_loaded"),
            F.max("last_loaded").alias("last_loaded"),
            F.sum("facts").alias("facts"),
            (
                bool_or("mixed_snapshots")
                | null_to_false(F.min("datetk") != F.max("datetk"))
            ).alias("mixed_snapshots"),
            F.min("datetk").alias("datetk"),
        )
        .drop("span")
    )


CLUSTER_STORAGE_JOB = StreamJob(
    "chargeback_fact",
    add_cluster_figures,
    CLUSTER_STORAGE_TABLE,
    reduced={"vm_cluster": _select_distinct_hosts},
    premise=_get_latest_snapshot_keys,
)
ARRAY_DAILY_TOTALS_JOB = StreamJob(
    "chargeback_fact", add_daily_totals, DAILY_TOTALS_TABLE
)
LOAD_SESSIONS_JOB = StreamJob(
    "chargeback_fact", extend_sessions, SESSIONS_TABLE, bookkeeping=("datetk",)
)
