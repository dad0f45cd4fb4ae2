"""Aggregation with grouping keys and aggregates given as SQL expressions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def summarize(rows: DataFrame, keys: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by ``keys`` and compute the named aggregates. With no keys, return a single global aggregate row."""
    agg_columns = (
        F.expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()
    )
    return rows.groupBy(*map(F.expr, keys)).agg(*agg_columns)
