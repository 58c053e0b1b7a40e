"""Ingest each incoming lake file exactly once and record its outcome in an ingest log."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, isnull, lit, when

from fleetgauge.fleet import Fleet
from fleetgauge.operators.grouping import top_per_group
from fleetgauge.operators.joins import lookup, union_by_name
from fleetgauge.schemas import HOST_FILE_SCHEMA, VM_FILE_SCHEMA
from fleetgauge.sinks.store import Table, Transaction, bucket_partition_expr
from fleetgauge.sources.delimited import ParseResult
from fleetgauge.sources.lake import parse_files, find_unsupported_files
from fleetgauge.streaming.runner import StreamJob
from fleetgauge.workspace import run_concurrently, materialize, materialize_all

HOSTS_TABLE = Table("lake_hosts")
VMS_TABLE = Table("lake_vms")
QUARANTINE = Table("lake_quarantine")
INGEST_LOG_TABLE = Table(
    "lake_ledger",
    "filepath string, outcome string, accepted bigint, rejected bigint",
    bucket_partition_expr("filepath"),
)


def ingest_files(fleet: Fleet, change: Transaction) -> None:
    """Parse each new file once and append its valid rows, rejects and ingest log entry in one transaction.

    Paths already in the ingest log are skipped, so redelivering a file is a no-op.
    """
    files = _filter_new_files(materialize(fleet["lake_files"]), change)
    parse_results = (
        parse_files(files, "tsv", HOST_FILE_SCHEMA),
        parse_files(files, "csv", VM_FILE_SCHEMA),
    )
    hosts, vms = map(
        ParseResult, materialize_all(*(result.entries for result in parse_results))
    )

    entries = union_by_name(
        hosts.entries.drop("parsed"),
        vms.entries.drop("parsed"),
        find_unsupported_files(files),
    )
    rows_by_table = {
        HOSTS_TABLE: hosts.rows,
        VMS_TABLE: vms.rows,
        QUARANTINE: ParseResult(entries).rejects,
        INGEST_LOG_TABLE: _build_ingest_log(entries),
    }
    run_concurrently(
        fleet.spark,
        *(partial(change.append, table, rows) for table, rows in rows_by_table.items())
    )


def _filter_new_files(files: DataFrame, change: Transaction) -> DataFrame:
    """Drop already ingested files and deduplicate the rest. Both cases are detected by path, without reading contents."""
    path_counts = files.groupBy("filepath").count()
    ingested_paths = change.read(
        INGEST_LOG_TABLE, change.touched_by(INGEST_LOG_TABLE, files)
    ).select("filepath", "outcome")
    path_status = path_counts.join(ingested_paths, "filepath", "left")
    flagged_paths = materialize(
        path_status.filter(isnotnull("outcome") | (col("count") > 1))
    )
    duplicate_files = lookup(
        files, flagged_paths.filter(isnull("outcome")), "filepath", "semi"
    )
    deduplicated_files = top_per_group(
        duplicate_files, ["filepath"], ["file_format", "filetext"]
    ).drop("place")
    return union_by_name(
        lookup(files, flagged_paths, "filepath", "anti"), deduplicated_files
    )


def _build_ingest_log(entries: DataFrame) -> DataFrame:
    is_record = isnotnull("record_no")
    is_rejected = isnotnull("reason")
    return entries.groupBy("filepath").agg(
        coalesce(F.max(when(~is_record, col("reason"))), lit("loaded")).alias(
            "outcome"
        ),
        count_if(is_record & ~is_rejected).alias("accepted"),
        count_if(is_record & is_rejected).alias("rejected"),
    )


LAKE_INGEST_JOB = StreamJob("lake_files", ingest_files, INGEST_LOG_TABLE)
