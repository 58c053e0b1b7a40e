"""Tests for WARC archive round trips, deterministic output and failure recovery."""

import base64
import gzip
import hashlib
import random
from dataclasses import replace

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from fleetgauge.filesystem import Location
from fleetgauge.llm import queries, warc
from fleetgauge.llm.warc import (
    ArchiveSettings,
    read_archive,
    read_manifest,
    resolve_revisits,
    write_archive,
)
from fleetgauge.llm.warc_format import WarcError
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    create_dataframe,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)

SMALL_ARCHIVE_SETTINGS = ArchiveSettings(max_file_bytes=4_000, shard_bytes=30_000)


def generate_sample_pages():
    rng = random.Random(0)
    pages = [
        (
            index * 7 - 50,
            f"https://example.org/{index}",
            f"<p>{generate_text(rng, 100)}</p>",
        )
        for index in range(60)
    ]
    pages += [
        (1_000 + index, "https://example.org/hot", pages[3][2]) for index in range(30)
    ]
    # Synthetic injection attempt: a CRLF in the URL, and HTML that looks like a WARC record.
    injection_page = (
        2_000,
        "https://example.org/é x\r\nWARC-Type: fake",
        "\r\n\r\nWARC/1.1\r\n\r\n😀\x00",
    )
    return [
        *pages,
        injection_page,
        (2_001, None, None),
        (2_002, "", ""),
        (2_003, "https://example.org/big", generate_text(rng, 300_000)),
    ]


def read_archive_files(archive_dir):
    return {
        file.name: file.read_bytes() for file in sorted(archive_dir.glob("*.warc.gz"))
    }


def test_archived_pages_returns_response_and_revisit_records(spark, tmp_path):
    pages = generate_sample_pages()
    payloads = {page_id: (html or "").encode() for page_id, _, html in pages}
    response_ids = {payload: page_id for page_id, payload in sorted(payloads.items())}
    expected = [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if response_ids[payload] == page_id
            else ("revisit", response_ids[payload])
        )
        for page_id, payload in payloads.items()
    ]
    assert_rows_equal(
        queries.archived_pages(spark, write_corpus(tmp_path, pages=pages)), expected
    )


def test_payloads_round_trip_with_null_ids_duplicates_and_extra_columns(
    spark, tmp_path
):
    pages = [
        (1, "b", "x"),
        (1, "a", "x"),
        (1, "a", "y"),
        (None, "c", "x"),
        (None, "d", "z"),
        (None, "d", "z"),
        (0, "e", "y"),
    ]
    path = str(tmp_path / "with space")
    write_archive(
        with_conflicting_columns(create_dataframe(spark, pages, "pages")), path
    )
    records = resolve_revisits(read_archive(spark, path))
    assert_rows_equal(
        records.select("page_id", "url", "payload"),
        [(i, url, html.encode()) for i, url, html in pages],
    )
    responses = records.filter("record_type = 'response'")
    assert_rows_equal(
        responses.select("page_id", "url", "payload"),
        [(1, "a", b"x"), (1, "a", b"y"), (None, "d", b"z")],
    )
    assert records.select("record_id").distinct().count() == len(pages)


def test_files_are_sorted_rolled_by_size_and_independent_of_partitioning(
    spark, tmp_path, configure
):
    pages = generate_sample_pages()
    manifest = (
        write_archive(
            create_dataframe(spark, pages, "pages"),
            str(tmp_path / "a"),
            SMALL_ARCHIVE_SETTINGS,
        )
        .orderBy("file")
        .collect()
    )
    configure({"spark.sql.shuffle.partitions": "3"})
    write_archive(
        create_dataframe(spark, pages[::-1], "pages").repartition(7),
        str(tmp_path / "b"),
        SMALL_ARCHIVE_SETTINGS,
    )
    files = read_archive_files(tmp_path / "a")
    assert files == read_archive_files(tmp_path / "b")

    assert [(entry.file, entry.bytes, entry.sha256) for entry in manifest] == [
        (name, len(content), hashlib.sha256(content).hexdigest())
        for name, content in files.items()
    ]
    assert (
        max(entry.shard for entry in manifest) > 1
        and max(entry.part for entry in manifest) > 1
    )
    assert all(
        entry.bytes <= SMALL_ARCHIVE_SETTINGS.max_file_bytes or entry.records == 1
        for entry in manifest
    )
    lines = b"".join(map(gzip.decompress, files.values())).split(b"\r\n")
    assert [int(line[9:]) for line in lines if line.startswith(b"Page-ID: ")] == sorted(
        page[0] for page in pages
    )
    assert b"WARC-Type: fake" not in lines and not list((tmp_path / "a").glob("*.open"))


def test_interrupted_write_is_not_committed_and_retry_completes_it(
    spark, tmp_path, monkeypatch
):
    pages = create_dataframe(spark, generate_sample_pages()[:20], "pages")
    with monkeypatch.context() as patched:
        patched.setattr(Location, "rename_to", lambda *_: False)
        with pytest.raises(WarcError):
            write_archive(pages, str(tmp_path), SMALL_ARCHIVE_SETTINGS)
    uncommitted_files = read_archive_files(tmp_path)
    with pytest.raises(WarcError, match="no finished archive"):
        read_manifest(spark, str(tmp_path))

    write_archive(pages, str(tmp_path), SMALL_ARCHIVE_SETTINGS)
    assert (
        read_archive_files(tmp_path) == uncommitted_files
        and read_archive(spark, str(tmp_path)).count() == 20
    )
    with pytest.raises(WarcError, match="already"):
        write_archive(
            pages, str(tmp_path), replace(SMALL_ARCHIVE_SETTINGS, prefix="again")
        )


@pytest.mark.parametrize(
    "damage",
    [
        lambda data: data[:-20],
        lambda data: gzip.compress(gzip.decompress(data).replace(b"hello", b"jello")),
    ],
)
def test_reading_corrupt_archive_raises(spark, tmp_path, damage):
    write_archive(create_dataframe(spark, [(1, "u", "hello")], "pages"), str(tmp_path))
    # Deliberately corrupt the file.
    (file,) = tmp_path.glob("*.warc.gz")
    file.write_bytes(damage(file.read_bytes()))
    with pytest.raises(PythonException, match="damaged"):
        read_archive(spark, str(tmp_path)).collect()


def test_failed_task_keeps_completed_files_and_leaves_no_temp_files(tmp_path):
    def generate_batches(should_fail):
        rng = random.Random(5)
        for page_id in range(40):
            page = {
                "shard": 0,
                "page_id": page_id,
                "url": "",
                "content": b"",
                "original": None,
            }
            yield pa.RecordBatch.from_pylist(
                [page | {"payload": generate_text(rng, 100).encode()}]
            )
        if should_fail:
            raise ConnectionError("The shuffle was lost")

    with pytest.raises(ConnectionError):
        list(
            warc._write_shards(
                tmp_path.as_uri(),
                SMALL_ARCHIVE_SETTINGS,
                generate_batches(should_fail=True),
            )
        )
    completed_files = {file.name for file in tmp_path.iterdir()}
    (manifest,) = warc._write_shards(
        tmp_path.as_uri(), SMALL_ARCHIVE_SETTINGS, generate_batches(should_fail=False)
    )
    assert completed_files and completed_files < set(manifest["file"].to_pylist()) == {
        file.name for file in tmp_path.iterdir()
    }
