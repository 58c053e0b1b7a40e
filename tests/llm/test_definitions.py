"""Tests that corpus queries with a SQL definition return the same results as that SQL on the sample corpus."""

import duckdb
import pyarrow as pa
import pytest

from fleetgauge.catalog import discover_reports
from fleetgauge.definitions import load_definition, find_definition_files
from fleetgauge.llm import queries
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpora import SCHEMAS


@pytest.mark.parametrize(
    "name", sorted(discover_reports(queries).keys() & find_definition_files().keys())
)
def test_query_matches_sql_definition(spark, sample_fleet, name):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{sample_fleet}/{table}.parquet").create_view(
                table
            )
        expected = pa.table(connection.sql(load_definition(name)))
    result = getattr(queries, name)(spark, sample_fleet).toArrow()
    assert (result.schema.names, result.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_rows_equal(result, collect_rows(expected))
