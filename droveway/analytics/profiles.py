"""Data profiling for deliveries and movements: column statistics, lot sizes and frequent destinations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from droveway.analytics.flows import with_heads
from droveway.analytics.suppliers import SKETCH_BITS
from droveway.frames.columns import clean_columns
from droveway.frames.grouping import summarize
from droveway.frames.scratch import checkpoint_and_measure
from droveway.functions.livestock import site_type
from droveway.functions.numbers import clean_id, is_number
from droveway.functions.sql import literals, text_array
from droveway.functions.text import is_blank, null_if_blank
from droveway.vocabulary import RAW_PERMIT_COLUMNS, ID_COLUMNS


def profile_columns(permits: DataFrame) -> DataFrame:
    """Return blank and numeric counts, maximum length and approximate distinct count per file and raw column."""

    def unpivot(columns: Sequence[str]) -> DataFrame:
        return permits.selectExpr(
            "source_file", f"posexplode({text_array(columns)}) AS (position, cell)"
        )

    def with_column_name(values: DataFrame, columns: Sequence[str]) -> DataFrame:
        return values.selectExpr(
            "source_file",
            f"array({literals(columns)})[position] AS column_name",
            "cell",
            "n",
        )

    # Most columns have low cardinality, so pre-aggregate them to check each value once. Ids go straight to sketches.
    non_id_columns = [
        column for column in RAW_PERMIT_COLUMNS if column not in ID_COLUMNS
    ]
    value_counts = summarize(
        unpivot(non_id_columns), ["source_file", "position", "cell"], n="count(*)"
    )
    return summarize(
        with_column_name(value_counts, non_id_columns).union(
            with_column_name(unpivot(ID_COLUMNS).selectExpr("*", "1L AS n"), ID_COLUMNS)
        ),
        ["source_file", "column_name"],
        cells="sum(n)",
        blank_cells=f"sum(IF({is_blank('cell')}, n, 0))",
        numeric_cells=f"sum(IF({is_number('cell')}, n, 0))",
        max_length="max(length(cell))",
        distinct_values=f"hll_sketch_estimate(hll_sketch_agg({null_if_blank('cell', 'xxhash64(cell)')}, {SKETCH_BITS}))",
    )


def lot_size_quantiles(movements: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Return head count quantiles by site types and species, with a rank error of at most ``1 / accuracy``."""
    return summarize(
        with_heads(movements),
        ["origin_type", "dest_type", "species"],
        movements="count(*)",
        max_heads="max(heads)",
        sizes=f"percentile_approx(heads, array(0.5, 0.9, 0.99), {accuracy})",
    ).selectExpr(
        "* EXCEPT (sizes)", "sizes[0] AS p50", "sizes[1] AS p90", "sizes[2] AS p99"
    )


def heavy_destinations(permits: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the destinations that account for at least ``min_share`` of permits with an identified destination."""
    # Pre-aggregating the raw values combines hot keys on the map side and cleans each distinct value only once.
    raw_counts = summarize(permits, ["dest_type", "dest_producer"], permits="count(*)")
    cleaned = clean_columns(
        clean_columns(raw_counts, ["dest_type"], site_type), ["dest_producer"], clean_id
    )
    destinations, total = checkpoint_and_measure(
        summarize(
            cleaned.dropna(), ["dest_type", "dest_producer"], permits="sum(permits)"
        ),
        "coalesce(sum(permits), 0)",
    )
    return destinations.filter(f"permits >= {min_share} * {total}").selectExpr(
        "*", f"{total}L AS all_permits"
    )
