"""Helpers for building small DataFrames and comparing results regardless of row order."""

import math
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def table(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from the given rows, filling missing columns with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def dicts(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def collect_column(df: DataFrame, name: str, order: str = "row_id") -> list:
    return [row[name] for row in sorted(dicts(df), key=lambda row: row[order])]


def read_rows(data_dir: str, name: str) -> list[dict]:
    """Read the rows of a Parquet table, sorted by its first column."""
    rows = pq.read_table(f"{data_dir}/{name}.parquet")
    return rows.sort_by(rows.column_names[0]).to_pylist()


def assert_rows(
    df: DataFrame, expected: Iterable[Mapping | Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that `df` has exactly the expected rows, given as tuples or as mappings with at least its columns."""
    columns = df.columns
    expected_rows = [
        tuple(row[name] for name in columns) if isinstance(row, Mapping) else tuple(row)
        for row in expected
    ]
    actual_rows = [tuple(row) for row in df.collect()]
    for actual_row, expected_row in zip(
        sorted(actual_rows, key=_sort_key), sorted(expected_rows, key=_sort_key)
    ):
        mismatches = {
            name: (a, b)
            for name, a, b in zip(columns, actual_row, expected_row, strict=True)
            if not _values_match(a, b, tolerance)
        }
        assert (
            not mismatches
        ), f"(found, expected) {mismatches} in the row that starts {actual_row[:4]}"
    assert len(actual_rows) == len(expected_rows)


def _sort_key(row: tuple) -> tuple:
    return tuple(
        f"{value:.4g}" if isinstance(value, float) else repr(value) for value in row
    )


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return type(a) is type(b) and a == b
