"""Locality boundary operations: validation, projection, dissolve by municipality and point-in-polygon lookup."""

from pyspark.sql import DataFrame

from droveway.frames.columns import with_columns
from droveway.frames.grouping import summarize
from droveway.frames.joins import lookup, sort_merge_join
from droveway.frames.scratch import checkpoint
from droveway.functions.geometry import (
    edges,
    edges_cross,
    is_closed_ring,
    moved,
    polygon_contains,
    turn,
)
from droveway.functions.numbers import parse_integer_code
from droveway.functions.projection import BOGOTA_ZONE, TransverseMercator
from droveway.functions.sql import first_that_applies
from droveway.shapes import topology
from droveway.shapes.grid import (
    CELL_KEY,
    SegmentGrid,
    cell_width,
    explode_widths,
    in_cells,
)
from droveway.shapes.overlay import Overlay
from droveway.shapes.rings import as_polygons

# A ring with an area below this threshold, in square degrees, is treated as a degenerate line.
DEGENERATE_AREA_THRESHOLD = 1e-10

# In metres: the precision of the union, and the mean width below which a gap between shapes is closed as a sliver.
_UNIT, _SLIVER = 1e-6, 0.005

_RING_KEYS = ["shape_id", "ring_no"]


def check_shapes(boundaries: DataFrame) -> DataFrame:
    """Validate each shape and return it with its integer ``adm2`` and a ``verdict``.

    The verdict is the first that applies of ``no_code``, ``no_shape``, ``bad_ring`` (unclosed, too short or
    non-finite), ``crossing`` (a self-intersecting ring) and ``flat`` (a degenerate ring), otherwise ``usable``.
    """
    is_well_formed = f"coalesce(size(rings) > 0 AND forall(rings, ring -> {is_closed_ring('ring')}), false)"
    structural_error = first_that_applies(
        {
            "no_code": "adm2 IS NULL",
            "no_shape": "polygons IS NULL OR size(polygons) = 0",
            "bad_ring": f"NOT forall(polygons, rings -> {is_well_formed})",
        }
    )
    parsed = boundaries.selectExpr(
        "shape_id", f"{parse_integer_code('adm2')} AS adm2", "polygons"
    )
    shapes = checkpoint(parsed.selectExpr("*", f"{structural_error} AS defect"))

    rings = (
        shapes.filter("defect IS NULL")
        .selectExpr("shape_id", "posexplode(flatten(polygons)) AS (ring_no, ring)")
        .selectExpr(*_RING_KEYS, "ring[0] AS start", f"{edges('ring')} AS edges")
    )
    signed_area = f"aggregate(edges, 0D, (total, edge) -> total + {turn('start', 'edge.a', 'edge.b')}) / 2"
    degenerate = rings.filter(
        f"abs({signed_area}) < {DEGENERATE_AREA_THRESHOLD}"
    ).selectExpr("shape_id", "false AS crossing")
    self_intersecting = (
        nearby_edges(rings)
        .filter(edges_cross("a", "b", "c", "d"))
        .selectExpr("shape_id", "true AS crossing")
    )
    invalid_shapes = summarize(
        degenerate.union(self_intersecting), ["shape_id"], crossing="bool_or(crossing)"
    )
    ring_verdict = first_that_applies(
        {"crossing": "crossing", "flat": "NOT crossing"}, otherwise="usable"
    )
    return shapes.join(invalid_shapes, "shape_id", "left").selectExpr(
        "shape_id", "adm2", "polygons", f"coalesce(defect, {ring_verdict}) AS verdict"
    )


def nearby_edges(rings: DataFrame) -> DataFrame:
    """Return candidate pairs of ``edges`` (``a`` to ``b``, ``c`` to ``d``) per ring, including all pairs that cross."""
    return SegmentGrid(
        rings.selectExpr(*_RING_KEYS, "inline_outer(edges)"), _RING_KEYS
    ).pairs()


def usable_shapes(boundaries: DataFrame) -> DataFrame:
    """Return ``shape_id``, ``adm2`` and ``polygons`` for the shapes that are usable in geometric operations."""
    return check_shapes(boundaries).filter("verdict = 'usable'").drop("verdict")


def validate_topology(boundaries: DataFrame) -> DataFrame:
    """Return the topology ``verdict`` (see ``topology``) and ``overlapping_shapes`` count for each usable shape.

    The count covers the other valid shapes, in any municipality, that overlap it. It is null for an invalid shape.
    """
    hashed_shapes, distinct_geometries = _validate_distinct_geometries(
        usable_shapes(boundaries)
    )
    pairs = topology.overlapping_pairs(distinct_geometries.filter("verdict = 'valid'"))
    weighted_pairs = lookup(
        pairs,
        distinct_geometries.selectExpr("shape_id AS other_id", "copies"),
        ["other_id"],
    )
    overlap_counts = sort_merge_join(
        distinct_geometries,
        summarize(weighted_pairs, ["shape_id"], others="sum(copies)"),
        ["shape_id"],
        "left",
    )
    overlap_expr = "IF(verdict = 'valid', coalesce(others, 0) + copies - 1, NULL) AS overlapping_shapes"
    validated = lookup(
        hashed_shapes,
        overlap_counts.selectExpr("geometry", "verdict", overlap_expr),
        ["geometry"],
    )
    return validated.select("shape_id", "verdict", "overlapping_shapes")


def _validate_distinct_geometries(shapes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the shapes with a ``geometry`` hash, and one shape per hash with its ``copies`` and ``verdict``."""
    hashed_shapes = checkpoint(
        shapes.selectExpr("*", "md5(to_json(polygons)) AS geometry")
    )
    distinct_geometries = summarize(
        hashed_shapes,
        ["geometry"],
        shape_id="min(shape_id)",
        polygons="first(polygons)",
        copies="count(*)",
    )
    return hashed_shapes, checkpoint(topology.with_validity(distinct_geometries))


def shape_extents(boundaries: DataFrame) -> DataFrame:
    """Return each shape's integer ``adm2``, its part, ring and point counts, and its bounding box."""
    arrays_to_count = {
        "parts": "polygons",
        "rings": "flatten(polygons)",
        "points": "corners",
    }
    bounds = {
        "west": ("min", "x"),
        "south": ("min", "y"),
        "east": ("max", "x"),
        "north": ("max", "y"),
    }
    return boundaries.selectExpr(
        "*", "flatten(flatten(polygons)) AS corners"
    ).selectExpr(
        "shape_id",
        f"{parse_integer_code('adm2')} AS adm2",
        *(
            f"bigint(coalesce(array_size({array_expr}), 0)) AS {name}"
            for name, array_expr in arrays_to_count.items()
        ),
        *(
            f"array_{agg}(corners.{axis}) AS {name}"
            for name, (agg, axis) in bounds.items()
        ),
    )


def project_points(
    shapes: DataFrame, projection: TransverseMercator = BOGOTA_ZONE
) -> DataFrame:
    """Explode usable shapes into one row per vertex, with its 1-based indices and projected coordinates."""
    xi, eta = projection.to_sphere("point.x", "point.y")
    easting, northing = projection.to_plane("xi", "eta")
    return (
        shapes.selectExpr(
            "shape_id", "adm2", "posexplode(polygons) AS (polygon_no, rings)"
        )
        .selectExpr("* EXCEPT (rings)", "posexplode(rings) AS (ring_no, ring)")
        .selectExpr("* EXCEPT (ring)", "posexplode(ring) AS (point_no, point)")
        .selectExpr("*", f"{xi} AS xi", f"{eta} AS eta")
        .selectExpr(
            "shape_id",
            "adm2",
            *(
                f"{index_col} + 1 AS {index_col}"
                for index_col in ("polygon_no", "ring_no", "point_no")
            ),
            f"{easting} AS easting",
            f"{northing} AS northing",
        )
    )


def municipality_centroids(
    boundaries: DataFrame, projection: TransverseMercator = BOGOTA_ZONE
) -> DataFrame:
    """Return each municipality's count of distinct usable shapes, their area and their centroid in degrees.

    The area is that of the union of the shapes: a hole applies only to its own shell, and overlaps count once. Area
    and first moments are summed over the union's outline. A municipality with zero area has a null centroid.
    """
    shapes = checkpoint(
        summarize(
            usable_shapes(boundaries), ["adm2", "polygons"], shape_id="min(shape_id)"
        )
    )
    edge_terms = _outlines(shapes, projection).selectExpr(
        "layer AS adm2",
        "(a.x + b.x) / 2 * (b.y - a.y) AS area",
        "(a.x * a.x + a.x * b.x + b.x * b.x) / 6 * (b.y - a.y) AS x_moment",
        "(a.y * a.y + a.y * b.y + b.y * b.y) / 6 * (a.x - b.x) AS y_moment",
    )
    municipalities = summarize(
        edge_terms.unionByName(shapes.drop("polygons"), allowMissingColumns=True),
        ["adm2"],
        shapes="count(shape_id)",
        area_km2=f"coalesce(sum(area), 0) * {(_UNIT / 1000) ** 2}D",
        easting=f"try_divide(sum(x_moment), sum(area)) * {_UNIT}D",
        northing=f"try_divide(sum(y_moment), sum(area)) * {_UNIT}D",
    )
    xi, eta = projection.from_plane("easting", "northing")
    lon, lat = projection.from_sphere("xi", "eta")
    return with_columns(municipalities, xi=xi, eta=eta).selectExpr(
        "adm2", "shapes", "area_km2", f"{lat} AS lat", f"{lon} AS lon"
    )


def dissolve(
    boundaries: DataFrame, projection: TransverseMercator = BOGOTA_ZONE
) -> dict[str, DataFrame]:
    """Dissolve valid shapes into ``municipalities`` and count the excluded shapes by verdict in ``left_out``.

    Each municipality has its outline as ``polygons`` in degrees, plus ``parts``, ``holes``, ``area_km2`` and
    ``outline_km`` measured in the projected plane. Sliver gaps, which appear where only one of two adjacent shapes
    has a vertex, are closed.
    """
    validated = checkpoint(check_shapes(boundaries))
    hashed_shapes, distinct_geometries = _validate_distinct_geometries(
        validated.filter("verdict = 'usable'").drop("verdict")
    )
    with_topology = lookup(
        hashed_shapes, distinct_geometries.select("geometry", "verdict"), ["geometry"]
    )
    excluded = (
        validated.select("verdict")
        .union(with_topology.select("verdict"))
        .filter("verdict NOT IN ('usable', 'valid')")
    )
    valid_shapes = summarize(
        with_topology.filter("verdict = 'valid'"),
        ["adm2", "polygons"],
        shape_id="min(shape_id)",
    )

    def sum_over_edges(edge_expr: str) -> str:
        ring_sum = f"aggregate({edges('ring')}, 0D, (part, edge) -> part + {edge_expr})"
        return f"aggregate(flatten(polygons), 0D, (whole, ring) -> whole + {ring_sum})"

    municipalities = as_polygons(
        _outlines(valid_shapes, projection), _SLIVER / _UNIT
    ).selectExpr(
        "layer AS adm2",
        "bigint(size(polygons)) AS parts",
        "bigint(size(flatten(polygons)) - size(polygons)) AS holes",
        f"{sum_over_edges('(edge.a.x + edge.b.x) / 2 * (edge.b.y - edge.a.y)')} * {(_UNIT / 1000) ** 2}D AS area_km2",
        f"{sum_over_edges('hypot(edge.b.x - edge.a.x, edge.b.y - edge.a.y)')} * {_UNIT / 1000}D AS outline_km",
        f"{projection.to_degrees(moved('polygons', (f'point.x * {_UNIT}D', f'point.y * {_UNIT}D')))} AS polygons",
    )
    return {
        "municipalities": municipalities,
        "left_out": summarize(excluded, ["verdict"], shapes="count(*)"),
    }


def _outlines(shapes: DataFrame, projection: TransverseMercator) -> DataFrame:
    projected = shapes.selectExpr(
        "adm2 AS layer",
        "shape_id",
        f"{projection.from_degrees('polygons')} AS polygons",
    )
    return Overlay(projected, _UNIT).outline()


def containing_shapes(points: DataFrame, shapes: DataFrame) -> DataFrame:
    """Return the lowest containing ``shape_id`` and its ``adm2`` for each distinct point inside a usable shape."""
    in_bbox = "lon BETWEEN min_x AND max_x AND lat BETWEEN min_y AND max_y"
    contained = nearby_polygons(points, shapes).filter(
        f"{in_bbox} AND {polygon_contains('polygon', 'place')}"
    )
    return summarize(
        contained,
        ["lon", "lat"],
        shape_id="min(shape_id)",
        adm2="min_by(adm2, shape_id)",
    )


def nearby_polygons(points: DataFrame, shapes: DataFrame) -> DataFrame:
    """Join each distinct point to the polygons that could contain it, using a multi-level grid index.

    Each polygon is indexed at the finest level whose cells fit it, and each point probes its cell at every level in
    use. An oversized shape therefore adds just one candidate per point and does not affect the other shapes.
    """
    bbox_exprs = (
        f"array_{agg}(polygon[0].{axis}) AS {agg}_{axis}"
        for agg in ("min", "max")
        for axis in "xy"
    )
    polygons = checkpoint(
        shapes.selectExpr("shape_id", "adm2", "explode(polygons) AS polygon")
        .selectExpr("*", *bbox_exprs)
        .selectExpr(
            "*", f"{cell_width('greatest(max_x - min_x, max_y - min_y)', 2)} AS width"
        )
    )
    # Safe to collect: widths are powers of two, and a double can represent only about two thousand of those.
    widths = [row.width for row in polygons.select("width").distinct().collect()]
    distinct_points = (
        points.select("lon", "lat")
        .distinct()
        .selectExpr("*", "struct(lon AS x, lat AS y) AS place")
    )
    probes = in_cells(
        distinct_points.selectExpr("*", explode_widths(widths)),
        "place.{axis}",
        "place.{axis}",
    )
    return lookup(
        probes, in_cells(polygons, "min_{axis}", "max_{axis}"), CELL_KEY, "inner"
    )
