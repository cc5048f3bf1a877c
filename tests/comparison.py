"""Helpers for comparing query results with each other and with the reference SQL."""

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from matchframe.sources.schemas import SCHEMAS
from matchframe.statements import build_statement


def run_statement(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL statement in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(build_statement(name)))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns and rows match in any order, comparing floats within `tolerance`."""
    left, right = (
        x.toArrow() if isinstance(x, DataFrame) else x for x in (actual, expected)
    )
    assert sorted(left.column_names) == sorted(right.column_names)
    assert left.num_rows == right.num_rows
    scalar_fields = [
        field for field in left.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    left, right = left.sort_by(sort_keys), right.sort_by(sort_keys)
    for name in left.column_names:
        columns = left[name].combine_chunks(), right[name].combine_chunks()
        _assert_same_values(*columns, name, tolerance)


def _assert_same_values(
    left: pa.Array, right: pa.Array, name: str, tolerance: float
) -> None:
    assert left.is_null().equals(right.is_null()), f"nulls differ in {name}"
    if pa.types.is_list(left.type):
        assert (
            left.value_lengths().to_pylist() == right.value_lengths().to_pylist()
        ), name
        _assert_same_values(left.flatten(), right.flatten(), name, tolerance)
    elif pa.types.is_floating(left.type):
        float_arrays = [
            array.cast(pa.float64()).to_numpy(zero_copy_only=False)
            for array in (left, right)
        ]
        np.testing.assert_allclose(
            *float_arrays, rtol=1e-11, atol=tolerance, err_msg=name
        )
    else:
        pairs = zip(left.to_pylist(), right.to_pylist(), strict=True)
        assert not [pair for pair in pairs if pair[0] != pair[1]][
            :3
        ], f"values differ in {name}"
