"""Helpers to clean, add and replace columns, and to conform a DataFrame to a schema."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from droveway.functions.sql import quoted, text_array

QUOTE_CHARS = "'\""


def clean_columns(
    rows: DataFrame,
    columns: Sequence[str],
    rule: Callable[[str], str],
    filtered_later: bool = True,
) -> DataFrame:
    """Cast each of the given columns to string and replace it with the result of ``rule``.

    The rule is planned once, over an array of the values, because one copy per column would generate methods too
    large for the JIT compiler. A downstream filter or join on a cleaned column would be pushed below the rule and
    re-evaluate it for every reference, so a single-element ``explode`` blocks predicate pushdown. This copies the
    row and prevents column pruning; pass ``filtered_later=False`` when the barrier is not needed.
    """
    cleaned_array = f"transform({text_array(columns)}, cell -> {rule('cell')})"
    if filtered_later:
        cleaned_array = f"explode(array({cleaned_array}))"
    cleaned_exprs = {
        column: f"_cells[{i}] AS {quoted(column)}" for i, column in enumerate(columns)
    }
    return rows.selectExpr("*", f"{cleaned_array} AS _cells").selectExpr(
        *(cleaned_exprs.get(column, quoted(column)) for column in rows.columns)
    )


def with_columns(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add or replace columns using SQL expressions."""
    column_exprs = {
        **{column: quoted(column) for column in rows.columns},
        **expressions,
    }
    return rows.selectExpr(
        *(f"{expr} AS {quoted(name)}" for name, expr in column_exprs.items())
    )


def add_missing_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add any of the given columns that are missing as null string columns."""
    return rows.selectExpr(
        "*",
        *(
            f"string(NULL) AS {column}"
            for column in columns
            if column not in rows.columns
        ),
    )


def normalize_column_name(column: str) -> str:
    """Remove quotes and surrounding whitespace from a column name."""
    return column.translate(str.maketrans("", "", QUOTE_CHARS)).strip()


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns to the schema's types, fill missing ones with null and keep any extra columns at the end."""
    source_columns = {
        normalize_column_name(column): quoted(column) for column in df.columns
    }
    cast_exprs = [
        f"CAST({source_columns.pop(field.name, 'NULL')} AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        for field in schema
    ]
    return df.selectExpr(
        *cast_exprs,
        *(f"{column} AS {quoted(name)}" for name, column in source_columns.items()),
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimiser recognises as empty."""
    return conform_to_schema(spark.range(0).limit(0).select(), schema)
