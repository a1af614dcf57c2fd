"""Helpers for comparing Spark results with the SQL specifications."""

from operator import itemgetter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from claimwright.specs import render_spec_sql

INPUT_TABLES = (
    "claims_bronze",
    "policy_raw",
    "claim_files",
    "policy_files",
    "claim_reviews",
)


def run_sql(sql: str, data_dir: Path | str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            table_path = Path(data_dir) / f"{name}.parquet"
            if table_path.exists():
                files = table_path / "*.parquet" if table_path.is_dir() else table_path
                conn.read_parquet(str(files)).create_view(name)
        return conn.sql(sql).to_arrow_table()


def run_reference_query(name: str, data_dir: Path | str) -> pa.Table:
    """Run the SQL specification `name` against the tables in `data_dir`."""
    return run_sql(render_spec_sql(name), data_dir)


def to_sorted_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, with timestamps in UTC."""
    table = _to_utc(result)
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=_sort_key)


def column(result: DataFrame | pa.Table, name: str) -> list:
    """Return the values of one column in a deterministic order."""
    return [value for (value,) in to_sorted_tuples(result.select([name]))]


def index_by_key(result: DataFrame | pa.Table, *keys: str) -> dict:
    """Return the rows as dicts indexed by key, asserting that the key is unique."""
    rows = _to_utc(result).to_pylist()
    rows_by_key = dict(zip(map(itemgetter(*keys), rows), rows, strict=True))
    assert len(rows_by_key) == len(rows), f"{keys} is not a key"
    return rows_by_key


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and with a tolerance for doubles."""
    actual, expected = _to_utc(actual), _to_utc(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    double_cols = [field.name for field in actual.schema if field.type == pa.float64()]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=double_cols.count)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col, expected_col = (
            actual[name].combine_chunks(),
            expected[name].combine_chunks(),
        )
        if name in double_cols:
            assert (
                actual_col.is_null() == expected_col.is_null()
            ), f"{name} is null in other rows"
            arrays = (col.fill_null(0).to_numpy() for col in (actual_col, expected_col))
            np.testing.assert_allclose(*arrays, rtol=1e-9, atol=1e-12, err_msg=name)
        else:
            assert actual_col.equals(
                expected_col
            ), f"{name} differs: {actual_col.diff(expected_col)}"


def _to_utc(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    utc = pa.timestamp("us", "UTC")
    fields = [
        (f.name, utc if pa.types.is_timestamp(f.type) else f.type) for f in table.schema
    ]
    return table.cast(pa.schema(fields))


def _sort_key(row: tuple) -> tuple:
    exact = [repr(value) for value in row if not isinstance(value, float)]
    rounded = [float(f"{value:.9g}") for value in row if isinstance(value, float)]
    return exact, [value is None for value in row], rounded
