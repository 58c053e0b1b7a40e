"""Lake import job that publishes parsed rows along with the rejected files and records."""

import logging

from pyspark.sql.functions import isnotnull, struct, when

from fleetgauge.sinks.store import Snapshot, Store, Table
from fleetgauge.sources.delimited import ParseResult

ROWS_TABLE = Table("lake_rows")
REJECTS_TABLE = Table("lake_rejects")

log = logging.getLogger(__name__)


def run_lake_import(parse_result: ParseResult, output_path: str) -> Snapshot:
    """Overwrite the valid rows and the rejected files and records in ``output_path`` in a single commit.

    The input is parsed once and valid rows are written once, because the same write separates out the rejects.
    """
    is_rejected = isnotnull("reason")
    reject_col = when(is_rejected, struct(*parse_result.rejects.columns)).alias(
        "_reject"
    )
    entries_df = parse_result.entries.filter(isnotnull("parsed") | is_rejected).select(
        *parse_result.place, "parsed.*", reject_col
    )
    with Store(entries_df.sparkSession, output_path).transaction() as txn:
        txn.replace(
            REJECTS_TABLE,
            txn.replace_sifted(ROWS_TABLE, entries_df, "_reject").select("_reject.*"),
        )
    if reject_count := txn.read(REJECTS_TABLE).count():
        log.warning(
            "%d lake files or records were refused; see %s",
            reject_count,
            REJECTS_TABLE.name,
        )
    return txn
