"""Helpers for comparing Spark and DuckDB results over the same tables."""

from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_table(
    actual: DataFrame | pa.Table, expected: pa.Table, rtol: float = 1e-7
) -> None:
    """Assert that the tables have the same columns, types and rows, ignoring row order."""
    actual_table = actual if isinstance(actual, pa.Table) else actual.toArrow()
    assert _get_column_types(actual_table) == _get_column_types(expected)
    assert actual_table.num_rows == expected.num_rows
    actual_table = _sort_rows(actual_table)
    expected = _sort_rows(expected)
    for name in actual_table.column_names:
        left, right = actual_table[name], expected[name]
        if pa.types.is_floating(left.type):
            assert (
                left.is_null().to_pylist() == right.is_null().to_pylist()
            ), f"nulls in {name}"
            pd.testing.assert_series_equal(
                left.to_pandas(), right.to_pandas(), rtol=rtol, atol=1e-9, obj=name
            )
        else:
            mismatches = [
                pair
                for pair in zip(left.to_pylist(), right.to_pylist())
                if pair[0] != pair[1]
            ]
            assert (
                not mismatches
            ), f"{name} differs in {len(mismatches)} rows: {mismatches[:5]}"


def _get_column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by non-float columns, then rounded floats, so rounding error does not reorder rows."""
    exact_cols = {
        f.name: table[f.name] for f in table.schema if not pa.types.is_floating(f.type)
    }
    rounded_cols = {
        name: pc.round(table[name], 5)
        for name in table.column_names
        if name not in exact_cols
    }
    sort_keys = pa.table(exact_cols | rounded_cols)
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
