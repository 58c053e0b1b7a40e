"""Run streaming jobs with exactly-once semantics for each micro-batch."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.errors import SourceError, StoreError
from fleetgauge.filesystem import Location
from fleetgauge.fleet import Fleet
from fleetgauge.schemas import TABLE_SCHEMAS
from fleetgauge.sinks.store import Store, Table, Transaction
from fleetgauge.sources.base import validate_schema
from fleetgauge.sources.complete import fail_on_incomplete_files, with_sentinel_defaults
from fleetgauge.sources.folder import read_columnar
from fleetgauge.workspace import materialize, temporary_scratch

DEFAULT_BATCH_BYTES = 64 * 1024**3

# Store label that records the streaming query ID and the last committed batch ID.
_POSITION_LABEL = "stream"
# Store label that records the precondition under which the stored rows were computed.
_PRECONDITION_LABEL = "premise"


@dataclass(frozen=True)
class StreamJob:
    """A streaming job whose ``step`` applies one micro-batch, passed as the fleet's ``arriving`` table, to the store.

    ``result`` is the user-facing table; its ``bookkeeping`` columns are dropped on read. The fleet's other tables
    are reloaded for each batch, except the large ones in ``reduced``, which are reduced once at stream startup.
    The optional ``premise`` returns a precondition: values from those tables on which every result row depends.
    If it is set, ``step`` must be idempotent, as rows may be processed twice.
    """

    arriving: str
    step: Callable[[Fleet, Transaction], None]
    result: Table
    bookkeeping: tuple[str, ...] = ()
    reduced: Mapping[str, Callable[[DataFrame], DataFrame]] = field(
        default_factory=dict
    )
    premise: Callable[[Fleet], list] | None = None

    def read_result(self, spark: SparkSession, output: str) -> DataFrame:
        return Store(spark, output).read(self.result).drop(*self.bookkeeping)


def read_landing_stream(
    spark: SparkSession,
    table: str,
    landing: str,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files from a landing folder using the table's declared schema.

    A missing column raises an error: immediately for the first file, otherwise when the file's batch is processed.
    """
    folder = Location(spark, landing)
    if not folder.exists():
        raise SourceError(f"The landing folder {landing} does not exist")
    schema = validate_schema(
        table, folder.parquet_columns() or TABLE_SCHEMAS[table].names
    )
    reader = spark.readStream.schema(with_sentinel_defaults(schema)).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return fail_on_incomplete_files(table, reader.parquet(str(folder)))


def start_stream(
    job: StreamJob,
    stream_df: DataFrame,
    fleet: Fleet,
    output: str,
    interval: str | None = None,
    landing: str | None = None,
) -> StreamingQuery:
    """Start or resume the job. Trigger every ``interval`` if given; otherwise process all available data and stop.

    The checkpoint is also stored in ``output``. Spark replays any batch it has not recorded as complete, so
    the batch ID is committed with the tables, and batches that are already committed are skipped.

    The job's precondition (``premise``) is checked at startup and for each batch. If it has changed, the result is
    rebuilt from all files in ``landing``; if ``landing`` is not given, the stream fails instead.
    """
    spark = fleet.spark
    store = Store(fleet.spark, output)
    static_tables = {
        table: materialize(reduce_fn(fleet[table]))
        for table, reduce_fn in job.reduced.items()
    }

    def rebuild_if_stale(change: Transaction) -> None:
        precondition = job.premise(fleet.with_tables())
        if change.labels.setdefault(_PRECONDITION_LABEL, precondition) == precondition:
            return
        if landing is None:
            raise StoreError(
                f"{output} must be rebuilt for {precondition}; name the landing folder"
            )
        change.labels[_PRECONDITION_LABEL] = precondition
        change.replace(job.result, change.read(job.result, []))
        landing_df = read_columnar(spark, job.arriving, Location(spark, landing))
        job.step(
            fleet.with_tables(**static_tables, **{job.arriving: landing_df}), change
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        position = {
            "id": spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
            "batch": batch_id,
        }
        committed_position = store.snapshot().labels.get(_POSITION_LABEL)
        if committed_position == position:
            return
        if committed_position and committed_position["id"] != position["id"]:
            raise StoreError(
                f"{output} was filled under another checkpoint; reading on would count rows twice"
            )
        with temporary_scratch(spark), store.transaction() as change:
            if job.premise:
                rebuild_if_stale(change)
            job.step(
                fleet.with_tables(**static_tables, **{job.arriving: batch_df}), change
            )
            change.upkeep()
            change.labels[_POSITION_LABEL] = position

    stored_precondition = store.snapshot().labels.get(_PRECONDITION_LABEL)
    if (
        job.premise
        and stored_precondition is not None
        and stored_precondition != job.premise(fleet.with_tables())
    ):
        with temporary_scratch(spark), store.transaction() as change:
            rebuild_if_stale(change)
    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", str(store.root / "checkpoint")
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()


def process_available_files(
    job: StreamJob, landing: str, fleet: Fleet, output: str
) -> DataFrame:
    """Process the files that have landed since the last run, and return the job's result."""
    stream_df = read_landing_stream(fleet.spark, job.arriving, landing)
    start_stream(job, stream_df, fleet, output, landing=landing).awaitTermination()
    return job.read_result(fleet.spark, output)
