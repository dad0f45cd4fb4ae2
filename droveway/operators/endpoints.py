"""Resolve the origin and destination of incoming movements to registered sites."""

from pyspark.sql import DataFrame

from droveway.frames.grouping import summarize
from droveway.frames.joins import checkpoint_and_size, lookup
from droveway.functions.livestock import both_sides
from droveway.functions.sql import literal
from droveway.operators.identifiers import build_enterprise_index, build_farm_index
from droveway.vocabulary import ENTERPRISE_ID_COLUMNS, SIDES, UNIT_ID_KIND

# Enterprise identifier kinds other than the unit id, mapped to the optional column that holds each on a side.
_SECONDARY_ID_COLUMNS = {
    kind: code for kind, code in ENTERPRISE_ID_COLUMNS.items() if kind != UNIT_ID_KIND
}

# A side's code columns in match priority order, each mapped to a filter for the index entries it can match.
_MATCH_CONDITIONS = {
    **{
        code: f"matched_by = '{code}'"
        for code in ("sit", *ENTERPRISE_ID_COLUMNS.values())
    },
    "producer": "matched_by IN ('producer', 'unit_id', 'other_kind')",
}


def build_site_index(farms: DataFrame, enterprises: DataFrame) -> DataFrame:
    """Build the lookup table from ``site_type`` and ``code`` to ``site_id`` and ``matched_by``."""
    farm_codes = (
        build_farm_index(farms)
        .filter("kind IN ('SIT_CODE', 'PRODUCER_ID')")
        .selectExpr(
            "'FARM'", "code", "farm_id", "IF(kind = 'SIT_CODE', 'sit', 'producer')"
        )
    )
    secondary_id_aggs = {
        column: f"max(IF(kind = {literal(kind)}, enterprise_id, NULL))"
        for kind, column in _SECONDARY_ID_COLUMNS.items()
    }
    stack_rows = [
        "best.enterprise_id, IF(best.is_unit_id, 'unit_id', 'other_kind')",
        *(f"{column}, {literal(column)}" for column in secondary_id_aggs),
    ]
    enterprise_codes = summarize(
        build_enterprise_index(enterprises),
        ["lookup_type", "code"],
        best=f"max(struct(kind = {literal(UNIT_ID_KIND)} AS is_unit_id, own_type, enterprise_id))",
        **secondary_id_aggs,
    ).selectExpr(
        "lookup_type", "code", f"stack({len(stack_rows)}, {', '.join(stack_rows)})"
    )
    return (
        farm_codes.union(enterprise_codes)
        .toDF("site_type", "code", "site_id", "matched_by")
        .dropna()
    )


def named_codes(movements: DataFrame, entity: str) -> DataFrame:
    """Return every ``code`` that parsed movements use to reference ``entity``, either ``farm`` or ``enterprise``."""
    code_exprs = (
        f"IF(({side}_type = 'FARM') = {entity == 'farm'}, {side}_{code}, NULL)"
        for side in SIDES
        for code in _MATCH_CONDITIONS
        if f"{side}_{code}" in movements.columns
    )
    return movements.selectExpr(f"explode(array({', '.join(code_exprs)})) AS code")


def resolve_sites(
    movements: DataFrame, farms: DataFrame, enterprises: DataFrame
) -> DataFrame:
    """Add ``origin_site``, ``dest_site`` and the match method for each to parsed movements.

    Farms match on SIT code, falling back to producer id if it is missing or unknown. Enterprises match on unit id and
    then licence, if the feed has those columns, and finally on the producer id against any identifier kind, unit id
    first. If several enterprises share an identifier, one with the side's site type is preferred.
    """
    site_index, index_bytes = checkpoint_and_size(build_site_index(farms, enterprises))
    resolved, output_exprs = movements, []
    for side in SIDES:
        codes = [
            code for code in _MATCH_CONDITIONS if f"{side}_{code}" in movements.columns
        ]
        for code in codes:
            join_keys = [f"{side}_type", f"{side}_{code}"]
            entries = site_index.filter(_MATCH_CONDITIONS[code]).selectExpr(
                "site_type", "code", "struct(site_id, matched_by)"
            )
            resolved = lookup(
                resolved,
                entries.toDF(*join_keys, f"{side}_by_{code}"),
                join_keys,
                table_bytes=index_bytes,
            )
        first_match = f"coalesce({', '.join(f'{side}_by_{code}' for code in codes)})"
        output_exprs += [
            f"{first_match}.site_id AS {side}_site",
            f"{first_match}.matched_by AS {side}_matched_by",
        ]
    return resolved.selectExpr(*movements.columns, *output_exprs)


def endpoints(resolved: DataFrame) -> DataFrame:
    """Explode each resolved movement into two rows, one per side, with the matched farm or enterprise."""
    sides_expr = both_sides(
        site_type="{side}_type",
        farm_id="IF({side}_type = 'FARM', {side}_site, NULL)",
        enterprise_id="IF({side}_type != 'FARM', {side}_site, NULL)",
        matched_by="{side}_matched_by",
    )
    return resolved.selectExpr("row_id", sides_expr)
