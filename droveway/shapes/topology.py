"""Validate polygon topology and find overlapping shapes.

Coordinates are rounded to nine decimal places, so a point that lies on an edge in the decimal input is treated as lying
on it despite floating-point error.
"""

from pyspark.sql import DataFrame

from droveway.frames.grouping import summarize
from droveway.frames.joins import lookup, sort_merge_join
from droveway.frames.scratch import checkpoint
from droveway.functions.sql import literals
from droveway.operators.components import connected_components
from droveway.shapes.overlay import Overlay

# Ordered by reporting priority.
TOPOLOGY_ERRORS = (
    "self_touching",
    "rings_cross",
    "hole_outside",
    "nested_holes",
    "split_interior",
    "parts_overlap",
)

_SNAP_PRECISION = 1e-9


def with_validity(shapes: DataFrame) -> DataFrame:
    """Add a ``verdict`` column to usable shapes: the first of the ``TOPOLOGY_ERRORS`` that applies, or ``valid``.

    A shape is invalid if a ring self-intersects, two of its rings cross or share a segment, a hole is outside its shell
    or inside another hole, touching rings disconnect a polygon's interior, or two of its polygons overlap.
    Different rings may touch at points, and a polygon may lie inside another's hole.
    """
    overlay = Overlay(
        shapes.selectExpr("shape_id AS layer", "shape_id", "polygons"), _SNAP_PRECISION
    )
    intersections = checkpoint(_meetings(overlay.pieces))
    errors = (
        _find_intersection_errors(intersections)
        .union(_find_area_errors(overlay.soundings()))
        .union(_split_interiors(intersections))
    )
    priority = f"array_position(array({literals(TOPOLOGY_ERRORS)}), flaw)"
    first_errors = summarize(
        errors.dropna(), ["shape_id"], flaw=f"min_by(flaw, {priority})"
    )
    return sort_merge_join(shapes, first_errors, ["shape_id"], "left").selectExpr(
        *shapes.columns, "nvl(flaw, 'valid') AS verdict"
    )


def overlapping_pairs(valid_shapes: DataFrame) -> DataFrame:
    """Return ``shape_id`` and ``other_id``, in both orders, for overlapping shapes. A shared boundary is not an overlap.

    The boundary of an overlap follows one of the two shapes, so it is enough to test just inside each segment chain of
    a ring, and only where more than one shape covers that point.
    """
    crossings = Overlay(
        valid_shapes.selectExpr("0 AS layer", "shape_id", "polygons"), _SNAP_PRECISION
    ).soundings()
    depth_above = "sum(change) OVER (PARTITION BY layer, line ORDER BY y)"
    depth_inside = f"{depth_above} - IF(change > 0, 0, sum(change) OVER (PARTITION BY layer, line, y))"
    next_y = "lead(y) OVER (PARTITION BY layer, line, shape_id ORDER BY y, change)"
    crossings = checkpoint(
        crossings.selectExpr(
            "line",
            "y",
            "shape_id",
            "change",
            f"is_own AND {depth_inside} > 1 AS shared",
            f"{next_y} AS top",
        )
    )
    intervals = crossings.filter("change > 0").selectExpr(
        "line", "shape_id AS other_id", "y AS low", "top AS high"
    )
    overlaps = lookup(
        crossings.filter("shared"), intervals.hint("merge"), ["line"], "inner"
    ).filter(
        "other_id != shape_id AND IF(change > 0, y >= low AND y < high, y > low AND y <= high)"
    )
    return overlaps.selectExpr(
        "stack(2, shape_id, other_id, other_id, shape_id) AS (shape_id, other_id)"
    ).distinct()


def _meetings(segments: DataFrame) -> DataFrame:
    """Return the points that a shape's rings visit more than once, with the ring and two edge angles of each visit."""
    angles = ", ".join(
        f"atan2({neighbour}.y - a.y, {neighbour}.x - a.x)"
        for neighbour in ("before", "b")
    )
    visit = f"struct(polygon_no, ring_no, least({angles}) AS low, greatest({angles}) AS high)"
    points = summarize(
        segments, ["shape_id", "a AS point"], visits=f"collect_list({visit})"
    )
    return points.filter("size(visits) > 1")


def _find_intersection_errors(intersections: DataFrame) -> DataFrame:
    """Classify intersections: rings cross if their edge angles interleave, and share a segment if two angles are equal."""
    self_touches = "size(array_distinct(arrays_zip(visits.polygon_no, visits.ring_no))) < size(visits)"
    shares_segment = "size(array_union(visits.low, visits.high)) < 2 * size(visits)"
    angles_interleave = (
        "one.low < other.low AND other.low < one.high AND one.high < other.high"
    )
    rings_cross = f"{shares_segment} OR exists(visits, one -> exists(visits, other -> {angles_interleave}))"
    error_expr = f"CASE WHEN {self_touches} THEN 'self_touching' WHEN {rings_cross} THEN 'rings_cross' END AS flaw"
    return intersections.selectExpr("shape_id", error_expr)


def _find_area_errors(crossings: DataFrame) -> DataFrame:
    error_expr = """CASE WHEN in_holes > 0 AND in_shell = 0 THEN 'hole_outside' WHEN in_holes > 1 THEN 'nested_holes'
                   WHEN sum(change) OVER (PARTITION BY layer, line ORDER BY y) > 1 THEN 'parts_overlap' END"""
    return crossings.selectExpr("shape_id", error_expr)


def _split_interiors(intersections: DataFrame) -> DataFrame:
    """Find shapes with a disconnected interior, that is, a cycle in a polygon's graph of rings and touch points."""
    polygon_key = ["shape_id", "polygon_no"]
    same_polygon_visits = "filter(visits, one -> size(filter(visits, other -> other.polygon_no = one.polygon_no)) > 1)"
    graph_edges = intersections.selectExpr(
        "shape_id", "point", f"inline({same_polygon_visits})"
    ).selectExpr(
        *polygon_key,
        "xxhash64(shape_id, polygon_no, ring_no) AS node",
        "xxhash64(shape_id, polygon_no, point) AS touch",
    )
    if graph_edges.isEmpty():
        return graph_edges.selectExpr("shape_id", "NULL")
    component_edges = sort_merge_join(
        graph_edges, connected_components(graph_edges.select("node", "touch")), ["node"]
    )
    # A tree has one edge fewer than it has nodes, so any additional edge forms a cycle.
    has_cycle = "count(*) >= count(DISTINCT node) + count(DISTINCT touch)"
    components = summarize(
        component_edges, [*polygon_key, "component"], closed=has_cycle
    )
    return components.filter("closed").selectExpr("shape_id", "'split_interior'")
