"""Smoke tests for reports that have no reference SQL definition to compare against."""

import pytest

from tallywatch.catalog import REPORTS
from tallywatch.definitions import has_sql_definition

REPORTS_WITH_SQL = [name for name in REPORTS if has_sql_definition(name)]


@pytest.mark.parametrize(
    "name", [name for name in REPORTS if name not in REPORTS_WITH_SQL]
)
def test_reports_without_sql_handle_edge_cases_and_empty_input(
    spark, odd_tables, empty_tables, name
):
    edge_case_df = REPORTS[name](spark, odd_tables)
    empty_df = REPORTS[name](spark, empty_tables)
    assert edge_case_df.collect()
    assert empty_df.collect() == []
    assert empty_df.dtypes == edge_case_df.dtypes
