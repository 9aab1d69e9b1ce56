"""Helpers for comparing Spark results with DuckDB results computed from the same tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(statement).to_arrow_table()


def _sort_table(table: pa.Table, columns: list[str]) -> pa.Table:
    """Sort by the non-float scalar columns, then by the float columns cast to float32 to mask rounding error."""
    float_columns = [name for name in columns if pa.types.is_floating(table[name].type)]
    exact_columns = [
        name
        for name in columns
        if name not in float_columns and not pa.types.is_nested(table[name].type)
    ]
    sort_keys = pa.table(
        {name: table[name] for name in exact_columns}
        | {name: table[name].cast("float32") for name in float_columns}
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring order."""
    columns = actual.column_names
    assert sorted(columns) == sorted(expected.column_names)
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual, columns)
    expected = _sort_table(expected, columns)
    for name in columns:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_timestamp(actual_col.type):
            expected_col = expected_col.cast(actual_col.type)
        assert (
            actual_col.type == expected_col.type
        ), f"{name}: {actual_col.type} is not {expected_col.type}"
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{name}: nulls differ"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            differences = [
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if pair[0] != pair[1]
            ]
            raise AssertionError(
                f"{name}: {len(differences)} values differ, such as {differences[:3]}"
            )


def assert_matches_sql(result_df: DataFrame, statement: str, data_dir: str) -> None:
    assert_same_table(result_df.toArrow(), run_sql(statement, data_dir))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sort_rows(map(tuple, rows))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def pairwise_auc(labels, scores) -> float | None:
    """Compute ROC AUC by comparing every positive example with every negative example."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    pair_signs = np.sign(scores[labels == 1][:, None] - scores[labels == 0][None, :])
    return float((pair_signs.mean() + 1) / 2) if pair_signs.size else None
