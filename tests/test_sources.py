"""Test folder sources, settings files and stored queries."""

import json

import pytest
from pyspark.errors import AnalysisException

from fleetgauge import Fleet
from fleetgauge.errors import SourceError
from fleetgauge.schemas import TABLE_SCHEMAS
from fleetgauge.sources.delimited import read_delimited
from fleetgauge.sources.folder import FolderSource
from fleetgauge.sources.stored import run_query_file
from tests.compare import assert_rows_equal, collect_rows
from tests.fleets import timestamp_at, create_dataframe

FEED_HEADER = [column.upper() for column in TABLE_SCHEMAS["capacity_feed"].names]
FEED_ROW = ('KC1-lab, "blue"', " Web ", "1e3", "n/a", "2.5", "North")


def test_reads_csv_feed(spark, tmp_path):
    (tmp_path / "capacity_feed.csv").write_text(
        f'OWNER,{",".join(FEED_HEADER)}\r\nteam,"KC1-lab, ""blue""", Web ,1e3,n/a,2.5,North\r\n'
    )
    feed_df = FolderSource(spark, tmp_path, "csv").table("capacity_feed")
    assert feed_df.schema == TABLE_SCHEMAS["capacity_feed"]
    assert_rows_equal(feed_df, [FEED_ROW])


def test_reads_json_feed_values_as_strings(spark, tmp_path):
    (tmp_path / "capacity_feed.json").write_text(
        json.dumps(dict(zip(FEED_HEADER, FEED_ROW)) | {"VCPU_DENSITY": 2.5})
    )
    assert_rows_equal(
        FolderSource(spark, tmp_path, "json").table("capacity_feed"), [FEED_ROW]
    )


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_missing_column_raises(spark, tmp_path, file_format):
    incomplete_df = create_dataframe(spark, [FEED_ROW], "capacity_feed").drop(
        "vcpu_density"
    )
    incomplete_df.write.format(file_format).save(
        str(tmp_path / f"capacity_feed.{file_format}"), header=True
    )
    with pytest.raises(SourceError, match="lacks the columns vcpu_density"):
        FolderSource(spark, tmp_path, file_format).table("capacity_feed")


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
@pytest.mark.parametrize("lacking", ["a", "b"])
@pytest.mark.parametrize("column", ["mem_capacity_allocable_c", "pulledat"])
def test_column_missing_from_any_file_raises(
    spark, tmp_path, file_format, lacking, column
):
    complete_df = create_dataframe(
        spark, [("KC1", *FEED_ROW[1:], timestamp_at())], "capacity_history"
    )
    folder = tmp_path / f"capacity_history.{file_format}"
    for name in "ab":
        df = complete_df.drop(column) if name == lacking else complete_df
        df.write.format(file_format).save(str(folder / name), header=True)
    with pytest.raises(Exception, match=f"lacks the columns {column}|CSV header"):
        FolderSource(
            spark, tmp_path, file_format, {"recursiveFileLookup": "true"}
        ).table("capacity_history").collect()


def test_json_nulls_may_be_explicit_or_configured_as_omitted(spark, tmp_path):
    rows = [("KC1", "Web", "1", "2", None, "North")]
    for name, omit_nulls in (("written", False), ("omitted", True)):
        export_path = str(tmp_path / name / "capacity_feed.json")
        create_dataframe(spark, rows, "capacity_feed").write.json(
            export_path, ignoreNullFields=omit_nulls
        )
        (tmp_path / "site.ini").write_text(
            f"[feed]\npath = {tmp_path / name}\nformat = json\nnulls_omitted = {omit_nulls}"
        )
        assert_rows_equal(
            Fleet.open(spark, tmp_path / "site.ini")["capacity_feed"], rows
        )


@pytest.mark.parametrize(
    ("file_format", "start"),
    [
        ("csv", ",".join(FEED_HEADER)),
        ("json", json.dumps(dict(zip(FEED_HEADER, FEED_ROW)))),
    ],
)
def test_truncated_export_raises(spark, tmp_path, file_format, start):
    # The last record is intentionally truncated.
    (tmp_path / f"capacity_feed.{file_format}").write_text(f"{start}\n{start[:20]}")
    with pytest.raises(Exception, match="MALFORMED"):
        FolderSource(spark, tmp_path, file_format).table("capacity_feed").collect()


def test_missing_table_or_files_raise(spark, tmp_path):
    source = FolderSource(spark, tmp_path)
    with pytest.raises(SourceError, match="not found"):
        source.table("host_hw")
    (tmp_path / "host_hw.parquet").mkdir()
    with pytest.raises(SourceError, match="no files"):
        source.table("host_hw")


def test_history_columns_are_optional(spark, tmp_path):
    df = create_dataframe(
        spark, [("u1", "h1", 1)], "VMUuid string, ESXiHost string, IsActive int"
    )
    df.write.parquet(str(tmp_path / "vm_inv.parquet"))
    vms_df = FolderSource(spark, tmp_path).table("vm_inv")
    assert vms_df.columns == ["vmuuid", "esxihost", "isactive"]
    assert_rows_equal(vms_df, [("u1", "h1", 1)])


def test_reads_table_partitioned_by_schema_column(spark, messy_fleet, tmp_path):
    facts_df = Fleet.open(spark, messy_fleet)["chargeback_fact"]
    facts_df.write.partitionBy("datetk").parquet(
        str(tmp_path / "chargeback_fact.parquet")
    )
    assert_rows_equal(
        FolderSource(spark, tmp_path).table("chargeback_fact"), collect_rows(facts_df)
    )


@pytest.mark.parametrize(
    "ending", ["", ";", ";\n", " -- the end", "; -- the end\n-- really\n"]
)
def test_stored_query_allows_trailing_semicolon_and_comments(
    spark, messy_fleet, tmp_path, ending
):
    query_path = tmp_path / "query.sql"
    query_path.write_text(
        f"WITH d AS (SELECT * FROM Date_Dimension) SELECT '{{a}}; --' FROM d WHERE tk = 2{ending}"
    )
    assert_rows_equal(
        run_query_file(FolderSource(spark, messy_fleet), query_path), [("{a}; --",)]
    )
    assert spark.catalog.listTables() == []


def test_invalid_stored_query_raises(spark, messy_fleet):
    with pytest.raises(AnalysisException):
        FolderSource(spark, messy_fleet).query("SELECT colour FROM host_hw")
    with pytest.raises(SourceError):
        FolderSource(spark, messy_fleet).query("SELECT * FROM racks")


def test_settings_configure_sources_and_policy(spark, messy_fleet, tmp_path):
    # The username and password are dummy test credentials.
    settings_path = tmp_path / "site.ini"
    settings_path.write_text(
        f"[inventory]\npath = {messy_fleet}\n"
        "[warehouse]\nurl = jdbc:mysql://warehouse.example/space\nconnections = 3\n"
        "userName = reader\npassword = 100%made-up\ntable.host_dimension = hosts\nsplit.chargeback_fact = datetk\n"
        "[policy]\nignore_case = yes\nsites = RV\nexcluded_families =\nexcluded_base_names =\n  Old pool\n  KC1\n"
    )
    fleet = Fleet.open(spark, settings_path)

    assert fleet["host_hw"].count() > 0
    assert (
        fleet.policy.ignore_case,
        fleet.policy.sites,
        fleet.policy.excluded_families,
    ) == (True, ("RV",), ())
    assert fleet.policy.excluded_base_names == ("Old pool", "KC1")
    jdbc_source = fleet.source("warehouse")
    assert jdbc_source.options == {"userName": "reader", "password": "100%made-up"}
    assert (jdbc_source.connections, jdbc_source.tables) == (
        3,
        {"host_dimension": "hosts"},
    )
    assert jdbc_source.split_columns["chargeback_fact"] == "datetk"
    assert "made-up" not in repr(jdbc_source)
    with pytest.raises(SourceError, match="No source is configured for the feed"):
        fleet["capacity_feed"]


@pytest.mark.parametrize(
    ("text", "message"),
    [
        (None, "Cannot read"),
        ("[feed]\nformat = csv", "needs a url or a path"),
        ("[policy]\nsite = KC", "Unknown"),
    ],
)
def test_invalid_settings_raise(spark, tmp_path, text, message):
    if text:
        (tmp_path / "site.ini").write_text(text)
    with pytest.raises(SourceError, match=message):
        Fleet.open(spark, tmp_path / "site.ini")


def test_read_delimited_infers_schema(spark, tmp_path):
    (tmp_path / "any.tsv").write_text(
        'id\tsize.gb\tday\tnote\n1\t2\t2024-01-02\t"a\tb\n""c"""\nNA\t1e-1\tnull\t x\\\n'
    )
    df = read_delimited(spark, tmp_path).rows
    assert df.dtypes == [
        ("id", "bigint"),
        ("size.gb", "double"),
        ("day", "string"),
        ("note", "string"),
    ]
    assert_rows_equal(
        df, [(1, 2.0, "2024-01-02", 'a\tb\n"c"'), (None, 0.1, None, " x\\")]
    )


@pytest.mark.parametrize("spanning", [True, False])
def test_rejects_records_with_extra_fields_and_pads_short_records(
    spark, tmp_path, spanning
):
    (tmp_path / "any.csv").write_text('a,b\n1,x\nwords,y,LOST\n3\n4,,\n5,"p,q"\n')
    scan = read_delimited(spark, tmp_path, "csv", multiLine=spanning)
    assert_rows_equal(scan.rows, [(1, "x"), (3, None), (5, "p,q")])
    assert_rows_equal(scan.rows.select("a"), [(1,), (3,), (5,)])
    assert_rows_equal(
        scan.rejects.drop("filepath"),
        [("surplus_fields", "words,y,LOST"), ("surplus_fields", "4,,")],
    )
    assert scan.rejects.count() == 2


def test_unsupported_delimited_format_raises(spark, tmp_path):
    with pytest.raises(SourceError, match="Unsupported file format 'xlsx'"):
        read_delimited(spark, tmp_path, "xlsx")
