"""Audits of the stored registry: broken references, misplaced enterprises and tangled identifiers."""

from pyspark.sql import DataFrame

from droveway.frames.grouping import summarize
from droveway.frames.joins import lookup
from droveway.frames.scratch import checkpoint
from droveway.functions.livestock import both_sides
from droveway.functions.numbers import parse_integer_code, is_finite
from droveway.functions.sql import first_that_applies, literal
from droveway.operators.boundaries import containing_shapes, usable_shapes
from droveway.operators.components import connected_components
from droveway.operators.identifiers import fed_identifiers, held_identifiers
from droveway.vocabulary import FARM_ID_COLUMNS


def integrity_problems(
    farms: DataFrame,
    enterprises: DataFrame,
    movements: DataFrame,
    admin_units: DataFrame,
) -> DataFrame:
    """A row per stored farm, enterprise or movement and ``problem`` that it has."""
    return (
        _site_problems(farms, "farm", admin_units, level=3)
        .union(_site_problems(enterprises, "enterprise", admin_units, level=2))
        .union(_movement_problems(movements, farms, enterprises))
        .toDF("entity", "entity_id", "problem")
    )


def _site_problems(
    sites: DataFrame, entity: str, admin_units: DataFrame, level: int
) -> DataFrame:
    sites = sites.selectExpr(
        f"{entity}_id AS site_id", f"adm{level}_id AS admin_id", "ext_ids"
    )
    places = admin_units.filter(f"admin_level = {level}")
    unplaced = lookup(sites, places, ["admin_id"], "left_anti", unique="site_id")
    held = held_identifiers(sites, "site_id")
    holders = summarize(held, ["kind", "code"], shared="min(site_id) < max(site_id)")
    sharing = summarize(
        lookup(held, holders, ["kind", "code"]), ["site_id"], shares="bool_or(shared)"
    )
    problem = first_that_applies(
        {"no_identifier": "shares IS NULL", "shared_identifier": "shares"}
    )
    return (
        sites.join(sharing, "site_id", "left")
        .selectExpr(literal(entity), "site_id", f"{problem} AS problem")
        .filter("problem IS NOT NULL")
        .union(unplaced.selectExpr(literal(entity), "site_id", "'unknown_place'"))
    )


def _movement_problems(
    movements: DataFrame, farms: DataFrame, enterprises: DataFrame
) -> DataFrame:
    sites = farms.selectExpr("true AS is_farm", "farm_id AS site_id").union(
        enterprises.selectExpr("false", "enterprise_id")
    )
    ends = both_sides(
        is_farm="{side}_type <=> 'FARM'",
        site_id="IF({side}_type = 'FARM', {side}_farm_id, {side}_enterprise_id)",
    )
    dangling = lookup(
        movements.selectExpr("movement_id AS row_id", ends),
        sites,
        sites.columns,
        "left_anti",
    )
    repeats = summarize(
        movements, ["permit_id"], first_id="min(movement_id)", copies="count(*)"
    )
    repeated = lookup(movements, repeats.filter("copies > 1"), ["permit_id"], "inner")
    return (
        dangling.selectExpr("row_id", "concat('unknown_', side)")
        .union(
            movements.filter("move_date IS NULL").selectExpr("movement_id", "'undated'")
        )
        .union(
            repeated.filter("movement_id > first_id").selectExpr(
                "movement_id", "'repeated_permit'"
            )
        )
        .selectExpr("'movement'", "*")
    )


def check_enterprise_locations(
    enterprises: DataFrame, boundaries: DataFrame, admin_units: DataFrame
) -> DataFrame:
    """Per enterprise, the shape that its coordinates fall in and whether that is its own municipality."""
    placed = f"{is_finite('lat')} AND {is_finite('lon')}"
    found = containing_shapes(enterprises.filter(placed), usable_shapes(boundaries))
    codes = admin_units.selectExpr(
        "admin_id AS adm2_id", f"{parse_integer_code('code')} AS registered_adm2"
    )
    verdict = first_that_applies(
        {
            "no_coordinates": f"NOT ({placed})",
            "unmapped": "shape_id IS NULL",
            "inside": "adm2 = registered_adm2",
        },
        otherwise="elsewhere",
    )
    mapped = lookup(enterprises, found, ["lon", "lat"], unique="enterprise_id")
    return lookup(mapped, codes, ["adm2_id"], unique="enterprise_id").selectExpr(
        "enterprise_id", "shape_id", "adm2 AS found_adm2", f"{verdict} AS verdict"
    )


def identity_clusters(farms: DataFrame, farm_feed: DataFrame) -> DataFrame:
    """Each farm identifier with the cluster of all that farms and feed rows link it to, however indirectly.

    A cluster with several stored farms points to a farm entered twice, or to a code that is being shared.
    """
    fed = farm_feed.selectExpr("NULL", fed_identifiers(FARM_ID_COLUMNS))
    holders = farms.selectExpr("farm_id", "ext_ids").union(fed)
    numbered = holders.selectExpr("*", "monotonically_increasing_id() AS holder")
    held = checkpoint(held_identifiers(numbered, "holder", "farm_id"))

    # Linking an identifier's holders to the first of them connects them with one edge each, not all pairs.
    identifiers = checkpoint(summarize(held, ["kind", "code"], node="min(holder)"))
    links = lookup(held, identifiers, ["kind", "code"], "inner").selectExpr(
        "holder", "node"
    )
    components = connected_components(links)

    members = checkpoint(lookup(identifiers, components, ["node"]))
    stored = (
        held.filter("farm_id IS NOT NULL")
        .selectExpr("holder AS node")
        .distinct()
        .join(components, "node")
    )
    clusters = summarize(
        members.unionByName(stored, allowMissingColumns=True),
        ["component"],
        cluster="min(concat(kind, ':', code))",
        cluster_size="count(code)",
        stored_farms="count_if(code IS NULL)",
    )
    return lookup(members, clusters, ["component"]).selectExpr(
        "kind", "code", "cluster", "cluster_size", "stored_farms"
    )
