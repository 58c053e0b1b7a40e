"""End-to-end tests for the CLI."""

from pathlib import Path

import pytest

from fleetgauge import Store, cli
from fleetgauge.catalog import REPORTS, REPORT_MODULES, discover_reports
from tests.compare import assert_rows_equal


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Provide a function that runs a CLI command in the test Spark session and returns its output."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(*arguments, status=0):
        assert cli.main([str(argument) for argument in arguments]) == status
        return "".join(capsys.readouterr())

    return run_command


def test_list_shows_each_report_once_with_description(run):
    output = run("list")
    assert len(REPORTS) == sum(
        len(discover_reports(module)) for module in REPORT_MODULES.values()
    )
    assert all(
        name in output and report.__doc__ in output for name, report in REPORTS.items()
    )


def test_extract_shows_or_exports_stored_query(run, messy_fleet, tmp_path):
    (tmp_path / "query.sql").write_text(
        "SELECT max(tk) AS newest FROM date_dimension -- any snapshot"
    )
    command = ["extract", "warehouse", tmp_path / "query.sql", "--sources", messy_fleet]
    assert "|200" in run(*command)
    export_dir = run(
        *command, "--output", tmp_path / "output", "--format", "csv"
    ).strip()
    assert [file.read_text() for file in Path(export_dir).glob("*.csv")] == [
        "newest\n200\n"
    ]


def test_lake_import(spark, run, tmp_path):
    (tmp_path / "racks.csv").write_text("rack,units\nr1,42\n")
    run("lake", tmp_path / "*.csv", "--format", "csv", "--output", tmp_path / "output")
    assert_rows_equal(
        Store(spark, tmp_path / "output").read("lake_rows").drop("filepath"),
        [("r1", 42)],
    )


def test_bulk_import(spark, run, tmp_path):
    (tmp_path / "racks.tsv").write_text("rack\tunits\nr1\t42\n")
    run("bulk", tmp_path / "racks.tsv", "--output", tmp_path / "output")
    assert_rows_equal(
        Store(spark, tmp_path / "output").read("lake_rows"), [(2, "r1", 42)]
    )


def test_read_infers_schema_and_reports_rejects(run, tmp_path):
    (tmp_path / "racks.tsv").write_text("rack\tunits\nr1\t42\nr2\tNA\nr3\t1\tsurplus\n")
    output = run("read", tmp_path / "racks.tsv").replace(" ", "")
    assert (
        "|r1|42|" in output
        and "|r2|NULL|" in output
        and "1recordswererefused" in output
    )


def test_missing_source_exits_with_error(run, tmp_path):
    assert "not found" in run("report", "idle_hosts", "--sources", tmp_path, status=1)


def test_empty_store_exits_with_error(run, tmp_path):
    assert "Nothing has been published" in run("tables", tmp_path, status=1)


def test_batch_count_must_be_positive(run, capsys, tmp_path):
    with pytest.raises(SystemExit):
        run("merge", "--sources", tmp_path, "--output", tmp_path, "--batches", "0")
    assert "above 0" in capsys.readouterr().err
