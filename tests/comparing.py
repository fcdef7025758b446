"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gaugecast.sources.inputs import INPUT_SCHEMAS


def run_sql(input_dir: str | Path, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the input tables in ``input_dir``."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            if (path := Path(input_dir, f"{name}.parquet")).exists():
                connection.sql(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return connection.sql(statement).to_arrow_table()


def _sort_rows(table: pa.Table) -> pa.Table:
    columns = {}
    for name, column in zip(table.column_names, table.columns):
        if pa.types.is_list(column.type):
            column = pc.binary_join(column.cast(pa.list_(pa.string())), "|")
        elif pa.types.is_timestamp(column.type):
            column = column.cast(pa.timestamp("us", "UTC"))
        columns[name] = column
    sort_keys = sorted(
        columns, key=lambda name: pa.types.is_floating(columns[name].type)
    )
    return pa.table(columns).sort_by([(name, "ascending") for name in sort_keys])


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match. Doubles use a 1e-9 tolerance; null and NaN are distinct."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for name, left, right in zip(actual.column_names, actual.columns, expected.columns):
        if pa.types.is_floating(left.type):
            equal = np.isclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-9, equal_nan=True
            )
        else:
            equal = pc.equal(left, right).fill_null(True).to_numpy()
        mismatches = np.flatnonzero(
            ~equal | (left.is_null().to_numpy() != right.is_null().to_numpy())
        )
        assert not len(mismatches), (
            f"{name} differs in {len(mismatches)} rows:\n"
            f"{actual.take(mismatches[:2]).to_pylist()}\nexpected\n{expected.take(mismatches[:2]).to_pylist()}"
        )
