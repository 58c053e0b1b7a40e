"""Tests for the validating lake reader, using Python's csv module as a reference."""

import csv
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetgauge import Fleet
from fleetgauge.errors import SourceError
from fleetgauge.jobs import lake as lake_job
from fleetgauge.jobs.queries import scan_csv, scan_tsv
from fleetgauge.schemas import VM_FILE_SCHEMA
from fleetgauge.sources.bulk import read_bulk
from fleetgauge.sources.lake import read_lake, parse_files
from tests.compare import assert_rows_equal, collect_rows, count_rows_per_task
from tests.fleets import create_dataframe
from tests.lake_files import VM_HEADER, parse_reference


@pytest.mark.parametrize("fleet", ["sample_fleet", "messy_fleet", "empty_fleet"])
@pytest.mark.parametrize(
    ("scan", "formats"), [(scan_csv, ["csv"]), (scan_tsv, ["tsv", None])]
)
def test_scans_match_reference_parser(spark, request, fleet, scan, formats):
    fleet_dir = request.getfixturevalue(fleet)
    files = [
        file
        for file in collect_rows(Fleet.open(spark, fleet_dir)["lake_files"])
        if file[1] in formats
    ]
    assert_rows_equal(
        scan(spark, fleet_dir),
        [(path, *row) for path, *file in files for row in parse_reference(*file).rows],
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text(',"\r\n\t\\ a1', max_size=4), max_size=6),
        min_size=60,
        max_size=80,
    )
)
def test_parses_arbitrary_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows([VM_FILE_SCHEMA.names, *records])
    scan = parse_files(
        create_dataframe(spark, [("file", "csv", buffer.getvalue())], "lake_files"),
        "csv",
        VM_FILE_SCHEMA,
    )
    expected = parse_reference("csv", buffer.getvalue())

    assert_rows_equal(scan.rows.drop("filepath"), expected.rows)
    assert scan.rejects.count() == expected.rejected


def test_import_reports_rejected_files_and_records(spark, tmp_path, caplog):
    files = [
        ("a", "csv", f"{VM_HEADER}\nvm,h,1\n\nvm,h,yes\nvm,h,1,1,x,y\n"),
        ("b", "csv", "Server\nvm\n"),
        ("c", "csv", None),
    ]
    published = lake_job.run_lake_import(
        parse_files(
            create_dataframe(spark, files, "lake_files"), "csv", VM_FILE_SCHEMA
        ),
        tmp_path,
    )

    assert_rows_equal(
        published.read(lake_job.ROWS_TABLE), [("a", "vm", "h", 1, None, None)]
    )
    assert_rows_equal(
        published.read(lake_job.REJECTS_TABLE),
        [
            ("a", 2, "bad_value", "vm,h,yes"),
            ("a", 3, "surplus_fields", "vm,h,1,1,x,y"),
            ("b", None, "bad_header", None),
            ("c", None, "empty", None),
        ],
    )
    assert "4 lake files or records were refused" in caplog.text


def test_malformed_quoting_does_not_affect_other_files(spark):
    # The first file is deliberately malformed.
    files = [
        ("broken", "csv", f'{VM_HEADER}\n"open,h\nvm,"a"b"\n"'),
        ("sound", "csv", f"{VM_HEADER}\nvm\n"),
    ]
    df = parse_files(
        create_dataframe(spark, files, "lake_files"), "csv", VM_FILE_SCHEMA
    ).rows
    assert_rows_equal(df.filter("filepath = 'sound'").select("Server"), [("vm",)])


def test_read_lake_uses_header_names_and_infers_types(spark, tmp_path):
    (tmp_path / "day").mkdir()
    (tmp_path / "day" / "a.tsv").write_text("id\tsize\tname\tspare\n1\t2\tx\t\n")
    (tmp_path / "b.tsv").write_text("\ufeffid\tsize\tname\tspare\r\nNA\t2.5\t7\r\n")
    (tmp_path / "c.tsv").write_text("another\theader\n")
    scan = read_lake(spark, tmp_path)

    assert scan.rows.dtypes[1:] == [
        ("id", "bigint"),
        ("size", "double"),
        ("name", "string"),
        ("spare", "string"),
    ]
    assert_rows_equal(
        scan.rows.drop("filepath"), [(1, 2.0, "x", None), (None, 2.5, "7", None)]
    )
    assert_rows_equal(
        scan.rejects.select("filepath", "reason"),
        [(f"file:{tmp_path}/c.tsv", "bad_header")],
    )


def test_read_bulk_splits_large_file_across_tasks_without_losing_records(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "4k",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    # All templates except the first two are deliberately malformed.
    line_templates = [
        'vm{},"h,""1""",1,.5',
        "vm{},a\rb",
        "vm{},h,1,1,x,",
        "vm{},h,one",
        "",
        'vm{},"broken',
    ]
    lines = {
        line_no: line_templates[line_no % 6].format(line_no)
        for line_no in range(2, 3_002)
    }
    text = "".join(
        line + ("\r\n" if line_no % 5 else "\n") for line_no, line in lines.items()
    )
    (tmp_path / "large.csv").write_bytes(f"\ufeff{VM_HEADER}\r\n{text}".encode())
    scan = read_bulk(spark, tmp_path / "large.csv", "csv", VM_FILE_SCHEMA)
    published = lake_job.run_lake_import(scan, tmp_path / "output")

    assert len(count_rows_per_task(scan.entries)) > 4
    fields = {
        0: ('h,"1"', 1, 0.5, None),
        1: ("a\rb", None, None, None),
        5: ('"broken', None, None, None),
    }
    assert_rows_equal(
        published.read(lake_job.ROWS_TABLE),
        [(n, f"vm{n}", *fields[n % 6]) for n in lines if n % 6 in fields],
    )
    reasons = {2: "surplus_fields", 3: "bad_number"}
    assert_rows_equal(
        published.read(lake_job.REJECTS_TABLE),
        [(n, reasons[n % 6], lines[n]) for n in lines if n % 6 in reasons],
    )


def test_read_bulk_takes_column_names_from_header(spark, tmp_path):
    (tmp_path / "racks.tsv").write_text("\nrack\tunits.used\nr1\t42")
    (row,) = read_bulk(spark, tmp_path / "racks.tsv").rows.collect()
    assert row.asDict() == {"line_no": 3, "rack": "r1", "units.used": 42}
    with pytest.raises(SourceError, match="has the columns"):
        read_bulk(spark, tmp_path / "racks.tsv", schema=VM_FILE_SCHEMA)
    with pytest.raises(SourceError, match="is not a file"):
        read_bulk(spark, tmp_path)


def test_unsupported_format_raises(spark, tmp_path):
    with pytest.raises(
        SourceError, match="Unsupported file format 'xlsx'; expected tsv or csv"
    ):
        read_lake(spark, tmp_path, "xlsx")
