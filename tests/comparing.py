"""Helpers for comparing Spark results with each other and with DuckDB results."""

import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from footfall.sources.inputs import INPUT_SCHEMAS

JSON_TEXT_COLUMNS = ("metadata", "event_properties", "json_value")


def run_duckdb_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL with the inputs in `data_dir` registered as views."""
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            conn.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(name)
        return conn.sql(sql).to_arrow_table()


def list_data_files(directory: str | Path) -> set[Path]:
    """Recursively list the Parquet files in a directory. File names are unique across writes."""
    return set(Path(directory).rglob("*.parquet"))


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, optionally selecting only `columns`."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    column_values = (table[name].to_pylist() for name in columns or table.column_names)
    return sorted(zip(*column_values), key=_row_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    json_by_value: bool = False,
) -> None:
    """Assert equal column names, types and rows, ignoring row order and floating-point noise.

    With `json_by_value`, the `JSON_TEXT_COLUMNS` are compared by parsed value, not as raw text.
    """
    actual, expected = (
        r.toArrow() if isinstance(r, DataFrame) else r for r in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    if json_by_value:
        actual, expected = _normalize_json_columns(actual), _normalize_json_columns(
            expected
        )
    for got, wanted in zip(collect_sorted_rows(actual), collect_sorted_rows(expected)):
        assert got == wanted or all(map(_is_close, got, wanted)), f"{got} != {wanted}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        return (
            "instant"
            if pa.types.is_timestamp(data_type) and data_type.tz
            else str(data_type)
        )

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _normalize_json_columns(table: pa.Table) -> pa.Table:
    for index, name in enumerate(table.column_names):
        if name in JSON_TEXT_COLUMNS:
            normalized = pa.array(
                map(_canonical_json, table[name].to_pylist()), pa.string()
            )
            table = table.set_column(index, name, normalized)
    return table


def _canonical_json(text: str | None) -> str | None:
    try:
        return json.dumps(json.loads(text), sort_keys=True)
    except (TypeError, ValueError):
        return text


def _row_sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
