"""Helpers for comparing results regardless of row order and within a floating-point tolerance."""

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tallywatch.definitions import get_sql_definition
from tallywatch.sources.tables import RAW_SCHEMAS


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in RAW_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def run_reference_query(query_name: str, data_dir: str) -> pa.Table:
    """Run the SQL definition of ``query_name`` in DuckDB against the raw tables in ``data_dir``."""
    return run_sql(get_sql_definition(query_name), data_dir)


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect all or selected columns as sorted tuples. Nulls sort first and float columns are compared last."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    column_values = (table[name].to_pylist() for name in columns or table.column_names)
    float_mask = [
        pa.types.is_floating(table[name].type) for name in columns or table.column_names
    ]

    def sort_key(row: tuple) -> list:
        floats_last = sorted(
            zip(float_mask, row, strict=True), key=lambda pair: pair[0]
        )
        return [
            () if value is None else (round(value, 4) if is_float else value,)
            for is_float, value in floats_last
        ]

    return sorted(zip(*column_values, strict=True), key=sort_key)


def assert_same_rows(
    result: DataFrame, expected: pa.Table, label: str = "result"
) -> None:
    assert (
        result.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    actual_rows = rows(result)
    expected_rows = rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        if actual_row != expected_row:
            approx_row = tuple(
                pytest.approx(v, rel=1e-9, abs=1e-6) if isinstance(v, float) else v
                for v in expected_row
            )
            assert (
                actual_row == approx_row
            ), f"{label}: {actual_row} should be {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{label}: {len(actual_rows)} rows should be {len(expected_rows)}"
