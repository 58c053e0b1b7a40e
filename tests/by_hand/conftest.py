"""Fixtures for testing reports on small synthetic inputs against hand-calculated results."""

import pytest

from fleetgauge.catalog import REPORTS
from tests.compare import assert_rows_equal
from tests.fleets import write_fleet


@pytest.fixture
def expect(spark, tmp_path):
    """Return a helper that runs a report on the given tables and asserts that it produces the expected rows."""

    def assert_report_rows(report, tables, *expected_rows):
        assert_rows_equal(
            REPORTS[report](spark, write_fleet(tmp_path / report, **tables)),
            expected_rows,
        )

    return assert_report_rows
