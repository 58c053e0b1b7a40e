"""Merge job: incrementally maintain a table of the latest storage metrics per host and array."""

from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, struct, unix_micros

from fleetgauge.fleet import Fleet
from fleetgauge.plans.storage.warehouse import HOST_ARRAY_KEYS, get_daily_facts
from fleetgauge.sinks.store import Store, Table, bucket_partition_expr
from fleetgauge.workspace import materialize

DEFAULT_BATCHES = 3

# Ordering columns for selecting the latest fact, in order of precedence. Nulls sort lowest.
_RECENCY_COLUMNS = ("snapshot_day", "loadedat", "provisioned_mb", "used_mb")

# Facts are loaded one array at a time, so a late or restated load touches few buckets.
CURRENT_TABLE = Table(
    "current_storage",
    "hosttk bigint, storagetk bigint, snapshot_day date, loadedat timestamp, provisioned_mb bigint, used_mb bigint",
    partition_by=bucket_partition_expr("storagetk"),
)


def merge_load(facts: DataFrame, date_dim: DataFrame, store: Store) -> None:
    """Upsert a batch of facts by host and array in a single commit.

    The latest fact per key is always kept, so merges are idempotent and batches can be applied in any order.
    """
    _upsert_facts(
        materialize(_get_latest_facts(_prepare_facts(facts, date_dim))), store
    )


def run_merge_job(
    fleet: Fleet,
    output_dir: str,
    batches: int = DEFAULT_BATCHES,
    since: date | None = None,
) -> DataFrame:
    """Upsert the warehouse facts in ``batches`` equal load-time intervals and return the resulting table.

    With ``since``, only facts loaded on or after that UTC date are read. Overlapping an earlier run is safe.
    """
    store = Store(fleet.spark, output_dir)
    facts = fleet["chargeback_fact"]
    if since:
        facts = facts.filter(
            col("loadedat") >= datetime.combine(since, time(), timezone.utc)
        )
    min_micros, max_micros = facts.agg(
        unix_micros(F.min("loadedat")), unix_micros(F.max("loadedat"))
    ).first()
    if min_micros is not None:
        batch_expr = floor(
            (unix_micros("loadedat") - min_micros)
            / ((max_micros - min_micros) // batches + 1)
        )
        batched_facts = materialize(
            _get_latest_facts(
                _prepare_facts(facts, fleet["date_dimension"]).withColumn(
                    "batch", batch_expr
                )
            )
        )
        for batch_id in range(batches):
            _upsert_facts(
                batched_facts.filter(col("batch") == batch_id).drop("batch"), store
            )
    return store.read(CURRENT_TABLE)


def _prepare_facts(facts: DataFrame, date_dim: DataFrame) -> DataFrame:
    column_renames = {
        "provisionedcapacitymb": "provisioned_mb",
        "usedcapacitymb": "used_mb",
    }
    return (
        get_daily_facts(facts, date_dim)
        .withColumnsRenamed(column_renames)
        .select(*HOST_ARRAY_KEYS, *_RECENCY_COLUMNS)
    )


def _upsert_facts(updates_df: DataFrame, store: Store) -> None:
    with store.transaction() as txn:
        txn.merge(CURRENT_TABLE, updates_df, _get_latest_facts)
        txn.upkeep()


def _get_latest_facts(facts: DataFrame) -> DataFrame:
    keys = [column for column in facts.columns if column not in _RECENCY_COLUMNS]
    return (
        facts.groupBy(*keys)
        .agg(F.max(struct(*_RECENCY_COLUMNS)).alias("newest"))
        .select(*keys, "newest.*")
    )
