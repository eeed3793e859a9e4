"""Helpers for comparing results with each other and with reference SQL queries, ignoring row order."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from millgain.definitions import load_sql_definition
from millgain.sources.plant import INPUTS, STORED_REPORT, table_path

TABLE_NAMES = [name for name, _ in INPUTS.values()] + [STORED_REPORT]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB against the tables in a plant's data directory."""
    # Parquet min/max statistics exclude NaN, so DuckDB would wrongly infer that there are no NaN values.
    with duckdb.connect(
        config={"threads": 2, "disabled_optimizers": "statistics_propagation"}
    ) as connection:
        for name in TABLE_NAMES:
            path = Path(table_path(data_dir, name))
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def run_reference_query(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL definition against a plant's data directory."""
    return run_sql(load_sql_definition(name), data_dir)


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def _in_order(table: pa.Table) -> pa.Table:
    """Sort by the non-float columns first, then by the float columns rounded to 7 decimal places."""
    exact_columns = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    float_columns = [
        column for column in table.columns if pa.types.is_floating(column.type)
    ]
    sort_keys = exact_columns + [pc.round(column, 7) for column in float_columns]
    names = [str(position) for position in range(len(sort_keys))]
    sorted_indices = pc.sort_indices(
        pa.table(sort_keys, names=names), [(name, "ascending") for name in names]
    )
    return table.take(sorted_indices)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, with a float tolerance of 1e-9. Null differs from NaN and 0."""
    actual, expected = (
        _in_order(rows.toArrow() if isinstance(rows, DataFrame) else rows)
        for rows in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema} != {expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for name in actual.schema.names:
        actual_col = actual[name]
        expected_col = expected[name]
        is_equal = actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
        if pa.types.is_floating(actual_col.type):
            is_equal &= np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                1e-9,
                1e-9,
                equal_nan=True,
            )
        else:
            is_equal &= pc.equal(actual_col, expected_col).fill_null(True).to_numpy()
        mismatches = np.flatnonzero(~is_equal)
        assert not len(mismatches), (
            f"{name} differs in {len(mismatches)} rows, such as\n"
            f"{actual.take(mismatches[:3]).to_pylist()} in place of\n"
            f"{expected.take(mismatches[:3]).to_pylist()}"
        )
