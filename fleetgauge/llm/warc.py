"""Read and write sharded WARC archives with byte-for-byte reproducible output.

Pages are range-partitioned by ``page_id`` using deterministic bounds. Each range is written by one task, with one
gzip member per record, to files that roll over at a compressed size limit. Each file is written under a temporary
name and then renamed to include its checksum, which makes task retries idempotent. The manifest lists the files and
is the source of truth for readers. It is committed last, also by rename.

Tasks open files through PyArrow, so the folder must be on a filesystem supported by both Spark and PyArrow.
"""

import gzip
import hashlib
import io
import math
import zlib
from collections.abc import Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_first,
    bitwise_not,
    col,
    first,
    get,
    length,
    lit,
    min_by,
    pmod,
    sha1,
    split,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fleetgauge.filesystem import Location
from fleetgauge.llm.relational import clean_text
from fleetgauge.llm.tasks import BATCH_BYTES, prepare_workers
from fleetgauge.llm.warc_format import (
    Record,
    WarcError,
    digest_label,
    build_warcinfo_record,
    build_page_record,
    parse_records,
)
from fleetgauge.operators.joins import lookup, union_by_name
from fleetgauge.workspace import materialize

MAX_SHARDS = 20_000
_SAMPLES_PER_SHARD = 32
_HEADER_BYTES = 500

_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "shard": pa.int32(),
        "part": pa.int32(),
        "records": pa.int64(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
        "first_page_id": pa.int64(),
        "last_page_id": pa.int64(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_digest": pa.string(),
        "refers_to_record": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class ArchiveSettings:
    """Options for writing an archive.

    ``date`` is used for every record, since pages have no capture timestamp. ``shard_bytes`` is an uncompressed size.
    """

    date: str = "1970-01-01T00:00:00Z"
    prefix: str = "pages"
    max_file_bytes: int = 1_000_000_000
    shard_bytes: int = 32 << 20
    compression_level: int = 6


def write_archive(
    pages: DataFrame, path: str, settings: ArchiveSettings = ArchiveSettings()
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``, and return the manifest.

    Payloads are deduplicated: the page with the largest id is written as a response and the others as revisits of
    it. Among rows with the same id and payload, the one with the smallest url is the original. Null html becomes an
    empty payload, a null or empty url becomes ``about:blank``, and null ids sort first. Empty input produces an empty
    manifest.

    A file can exceed ``max_file_bytes`` only if it holds a single oversized page. Shards grow beyond ``shard_bytes``
    if there would otherwise be more than ``MAX_SHARDS``. Raises ``WarcError`` if ``path`` already holds a committed
    archive; a partially written one is completed.
    """
    spark = pages.sparkSession
    prepare_workers(spark)
    folder = Location(spark, path)
    if (folder / "manifest").exists():
        raise WarcError(f"{path} already holds an archive")

    typed_pages = pages.select(
        col("page_id").cast("long"),
        clean_text("url").alias("url"),
        clean_text("html").cast("binary").alias("payload"),
    )
    records = typed_pages.withColumn("content", unhex(sha1("payload")))
    size = (length("payload") + _HEADER_BYTES).alias("size")
    page_metadata = materialize(records.select("page_id", "url", "content", size))
    bounds = _compute_shard_bounds(page_metadata, settings.shard_bytes)

    # Union the revisit references with the pages and match them within each shard, so payloads are shuffled only once.
    combined = union_by_name(records, _find_revisits(page_metadata)).withColumn(
        "shard", _assign_shard(bounds)
    )
    page_window = Window.partitionBy("shard", "page_id", "content").orderBy(
        asc_nulls_first("url")
    )
    sorted_pages = (
        combined.repartitionById(len(bounds) + 1, "shard")
        .withColumn("original", first("original").over(page_window))
        .where(col("url").isNotNull())
        .sortWithinPartitions("shard", "page_id", "content", "url")
    )
    staging_folder = folder.new_folder("_manifest")
    manifest = sorted_pages.mapInArrow(
        partial(_write_shards, folder.qualified(), settings),
        from_arrow_schema(_MANIFEST_SCHEMA),
    )
    manifest.write.mode("append").json(str(staging_folder))
    if not staging_folder.rename_to(folder / "manifest"):
        raise WarcError(f"Another job finished an archive at {path} meanwhile")
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the manifest: each file's name, shard, part, page count, first and last page id, size and SHA-256."""
    manifest_path = Location(spark, path) / "manifest"
    if not manifest_path.exists():
        raise WarcError(f"{path} holds no finished archive")
    return spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).json(
        str(manifest_path), mode="FAILFAST"
    )


def read_archive(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Stream response and revisit records file by file, validating them against their digests and the manifest.

    Revisits have ``refers_to_record`` instead of ``payload`` and ``payload_bytes``; see ``resolve_revisits``.
    """
    prepare_workers(spark)
    manifest = read_manifest(spark, path)
    num_shards = (manifest.agg(F.max("shard")).first()[0] or 0) + 1
    reader = partial(_read_files, Location(spark, path).qualified(), payloads)
    records = manifest.repartitionById(num_shards, "shard").mapInArrow(
        reader, from_arrow_schema(_RECORDS_SCHEMA)
    )
    return records if payloads else records.drop("payload")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's payload columns from its response, and add that response's page id as ``refers_to``."""
    records = materialize(records)
    payload_columns = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    responses, revisits = (
        records.where(col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    targets = responses.select("record_id", "page_id", *payload_columns).toDF(
        "refers_to_record", "refers_to", *payload_columns
    )
    return union_by_name(
        responses,
        lookup(revisits.drop(*payload_columns), targets, "refers_to_record", "left"),
    )


def _compute_shard_bounds(page_metadata: DataFrame, shard_bytes: int) -> np.ndarray:
    """Compute shard start ids as quantiles of a hash-based sample of pages, weighted by page size.

    Spark's built-in range partitioning resamples on each run, which would move pages between files.
    """
    total_bytes = page_metadata.agg(F.sum("size")).first()[0] or 0
    bytes_per_sample = math.ceil(
        max(shard_bytes, total_bytes / MAX_SHARDS) / _SAMPLES_PER_SHARD
    )
    sampled_pages = page_metadata.where(
        pmod(xxhash64("page_id"), lit(bytes_per_sample)) < col("size")
    )
    sampled_ids = np.sort(
        sampled_pages.select("page_id")
        .dropna()
        .distinct()
        .toArrow()["page_id"]
        .to_numpy()
    )
    return sampled_ids[_SAMPLES_PER_SHARD::_SAMPLES_PER_SHARD]


def _assign_shard(bounds: np.ndarray) -> Column:
    """Return the shard index: the number of bounds at or below ``page_id``, found by binary search."""
    bounds_array = split(lit(",".join(map(str, bounds))), ",").try_cast("array<bigint>")

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(bounds_array, index + step - 1) <= col("page_id"), index + step
        ).otherwise(index)

    return aggregate(
        lit([1 << bit for bit in range(len(bounds).bit_length(), -1, -1)]),
        lit(0),
        advance,
    )


def _find_revisits(page_metadata: DataFrame) -> DataFrame:
    """Find pages with duplicate payloads, setting ``original`` to the matching page with the largest id."""
    max_id_page = min_by(
        struct("page_id", "url"), struct(bitwise_not("page_id"), "url")
    )
    originals = (
        page_metadata.where(col("page_id").isNotNull())
        .groupBy("content")
        .agg(max_id_page.alias("original"))
    )
    references = lookup(
        page_metadata.select("page_id", "content"), originals, "content"
    )
    return references.where(~col("page_id").eqNullSafe(col("original.page_id")))


def _open_folder(uri: str) -> fs.FileSystem:
    filesystem, path = fs.FileSystem.from_uri(
        quote(uri.replace("s3a://", "s3://", 1), safe=":/@")
    )
    return fs.SubTreeFileSystem(path, filesystem)


class _ArchiveFileWriter:
    """Writes one archive file under a temporary name and renames it on commit."""

    def __init__(
        self, folder: fs.FileSystem, settings: ArchiveSettings, shard: int, part: int
    ):
        self._folder = folder
        self._draft = f"_{uuid4().hex}.open"
        self._stem = f"{settings.prefix}-{shard:05}-{part:05}"
        self._stream = folder.open_output_stream(
            self._draft, compression=None, buffer_size=1 << 20
        )
        self._checksum = hashlib.sha256()
        self.entry = {"shard": shard, "part": part, "records": 0, "bytes": 0}
        self._write(
            _compress_record(build_warcinfo_record(self._stem, settings.date), settings)
        )

    def add(self, page_id: int | None, gzip_member: bytes) -> None:
        self._write(gzip_member)
        self.entry.setdefault("first_page_id", page_id)
        self.entry.update(last_page_id=page_id, records=self.entry["records"] + 1)

    def commit(self) -> dict:
        self._stream.close()
        checksum = self._checksum.hexdigest()
        filename = f"{self._stem}-{checksum[:16]}.warc.gz"
        if self._folder.get_file_info(filename).is_file:
            self._folder.delete_file(self._draft)
        else:
            self._folder.move(self._draft, filename)
        return self.entry | {"file": filename, "sha256": checksum}

    def discard(self) -> None:
        """Delete the temporary file, suppressing I/O errors so they do not mask the original failure."""
        with suppress(OSError):
            self._stream.close()
        with suppress(OSError):
            self._folder.delete_file(self._draft)

    def _write(self, gzip_member: bytes) -> None:
        self._stream.write(gzip_member)
        self._checksum.update(gzip_member)
        self.entry["bytes"] += len(gzip_member)


def _write_shards(
    uri: str, settings: ArchiveSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    folder = _open_folder(uri)
    for shard, pages in groupby(
        (page for batch in batches for page in batch.to_pylist()), itemgetter("shard")
    ):
        entries = []
        writer = _ArchiveFileWriter(folder, settings, shard, 0)
        try:
            for record in _iter_page_records(pages, settings.date):
                gzip_member = _compress_record(record, settings)
                if (
                    writer.entry["records"]
                    and writer.entry["bytes"] + len(gzip_member)
                    > settings.max_file_bytes
                ):
                    entries.append(writer.commit())
                    writer = _ArchiveFileWriter(folder, settings, shard, len(entries))
                writer.add(record.headers["Page-ID"], gzip_member)
            entries.append(writer.commit())
        except BaseException:
            writer.discard()
            raise
        yield pa.RecordBatch.from_pylist(entries, _MANIFEST_SCHEMA)


def _iter_page_records(pages: Iterable[dict], date: str) -> Iterator[Record]:
    for _, duplicates in groupby(pages, itemgetter("page_id", "content")):
        first_page = None
        for occurrence, page in enumerate(duplicates):
            yield build_page_record(
                page["page_id"],
                page["url"],
                page["payload"],
                date,
                page["original"] or first_page,
                occurrence,
            )
            first_page = first_page or page


def _compress_record(record: Record, settings: ArchiveSettings) -> bytes:
    """Compress a record into a gzip member with no timestamp."""
    compressor = zlib.compressobj(settings.compression_level, wbits=zlib.MAX_WBITS | 16)
    return compressor.compress(record.serialised()) + compressor.flush()


def _read_files(
    uri: str, payloads: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    folder = _open_folder(uri)
    rows, buffered_bytes = [], 0
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        for row in _read_file(folder, entry):
            rows.append(row if payloads else row | {"payload": None})
            buffered_bytes += _HEADER_BYTES + (row["payload_bytes"] or 0)
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)


def _read_file(folder: fs.FileSystem, entry: dict) -> Iterator[dict]:
    filename, page_count = entry["file"], 0
    try:
        with folder.open_input_stream(filename, compression=None) as stream:
            for record in parse_records(
                io.BufferedReader(gzip.GzipFile(fileobj=stream, mode="rb"), 1 << 16)
            ):
                if record.headers["WARC-Type"] != "warcinfo":
                    page_count += 1
                    yield _record_to_row(record) | {"file": filename}
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise WarcError(f"{filename} is damaged: {error}") from error
    if page_count != entry["records"]:
        raise WarcError(
            f"{filename} is damaged: it has {page_count} pages, and the manifest lists {entry['records']}"
        )


def _record_to_row(record: Record) -> dict:
    headers = record.headers
    payload = record.payload if headers["WARC-Type"] == "response" else None
    if payload is not None and digest_label(payload) != headers["WARC-Payload-Digest"]:
        raise WarcError(f"The payload of record {headers['WARC-Record-ID']} is damaged")
    return {
        "record_id": headers["WARC-Record-ID"],
        "record_type": headers["WARC-Type"],
        "page_id": int(headers["Page-ID"]) if "Page-ID" in headers else None,
        "url": headers["WARC-Target-URI"],
        "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:"),
        "refers_to_record": headers.get("WARC-Refers-To"),
        "payload_bytes": None if payload is None else len(payload),
        "payload": payload,
    }
