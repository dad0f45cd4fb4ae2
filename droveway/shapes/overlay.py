"""Polygon overlay: node the rings, compute the coverage on each side of an edge, and extract the union boundary.

Shapes have a ``shape_id``, ``polygons``, and a ``layer``; each layer is overlaid independently. The implementation uses
joins and window functions over edges, so a layer does not have to fit in a single task.

Points are rounded to an integer grid, and every edge is snapped to each vertex and rounded intersection whose hot pixel
(unit square) it crosses (snap rounding: Hobby, "Practical segment intersection with finite precision output", 1999).
The resulting segments either meet only at endpoints or are identical, so all later steps compare points exactly.

The coverage next to a ring can change only where it intersects another, so each chain of segments between intersections
is tested once: a scanline is cast through its first segment, and a running sum over the segments crossing that scanline
determines which polygons cover it.
"""

import json
import math

from pyspark.sql import DataFrame

from droveway.frames.grouping import summarize
from droveway.frames.joins import lookup, sort_merge_join
from droveway.frames.scratch import checkpoint, checkpoint_and_measure
from droveway.functions.geometry import edges, edges_cross, turn
from droveway.shapes.grid import SegmentGrid, cell_width, explode_widths

RING_KEY = ["shape_id", "polygon_no", "ring_no"]

# Coordinates are clamped to this many grid units, within which doubles still have sub-unit precision.
_MAX_GRID_UNITS = 2**50
# Hot pixels are offset and scanlines sloped by irrational amounts to avoid degenerate cases: no edge between integer
# points can touch a pixel corner or be collinear with a scanline.
_SHIFT = {"x": math.sqrt(2) / 100, "y": math.sqrt(3) / 100}
_SCANLINE_SLOPE = (math.sqrt(5) - 1) / 2


class Overlay:
    """The rings of usable shapes, split at their intersections, with coordinates in integer multiples of ``precision``.

    ``pieces`` has one row per segment from ``a`` to ``b``, with its layer and ring, its index in the ring (``piece_no``),
    the previous point (``before``), and whether it starts a chain (``opens``). A polygon's shell has ``ring_no`` 0.
    """

    def __init__(self, shapes: DataFrame, precision: float):
        segments = _pieces(
            _snap_round_rings(checkpoint(_rounded_rings(shapes, precision)))
        )
        self.pieces, widths_json = checkpoint_and_measure(
            segments, "to_json(collect_set(width))"
        )
        self._widths = json.loads(widths_json)

    def soundings(self) -> DataFrame:
        """Return one row per intersection of a segment with a scanline (``line``), at height ``y``.

        ``is_own`` is true if the scanline was cast for that segment. ``in_shell`` and ``in_holes`` count the rings of the
        segment's polygon that contain the point just above the intersection. ``change`` is 1 where the scanline enters
        the polygon, -1 where it exits, and 0 otherwise.
        """
        u_bounds = "least(from_u, to_u)", "greatest(from_u, to_u)"
        # Align scanlines to multiples of a power of two so that many chains share the same scanline.
        stride = "pow(2, floor(log2(0.9 * abs(to_u - from_u))))"
        own_scanline = f"IF(opens, rint((from_u + to_u) / 2 / {stride}) * {stride}, NULL) AS own_line"
        segments = self.pieces.selectExpr("*", own_scanline)
        scanlines = (
            segments.filter("opens").selectExpr("layer", "own_line AS line").distinct()
        )
        scanlines = scanlines.selectExpr("*", explode_widths(self._widths)).selectExpr(
            "*", "floor(line / width) AS band"
        )
        bands = f"sequence(floor({u_bounds[0]} / width), floor({u_bounds[1]} / width))"
        banded_segments = segments.selectExpr("*", f"explode({bands}) AS band")
        candidates = lookup(
            banded_segments,
            scanlines.hint("merge"),
            ["layer", "width", "band"],
            "inner",
        )
        # Interpolate from the same endpoint so that a segment and its reverse give exactly the same height.
        height = """IF(from_u < to_u, a.y + (line - from_u) / (to_u - from_u) * (b.y - a.y),
                                      b.y + (line - to_u) / (from_u - to_u) * (a.y - b.y))"""
        polygon_window = "OVER (PARTITION BY layer, line, shape_id, polygon_no ORDER BY y, ring_no, piece_no)"
        ring_window = f"OVER (PARTITION BY layer, line, {', '.join(RING_KEY)} ORDER BY y, piece_no)"
        return (
            candidates.filter(f"line >= {u_bounds[0]} AND line < {u_bounds[1]}")
            .selectExpr(
                "*",
                f"{height} AS y",
                "line <=> own_line AS is_own",
                "from_u < to_u AS has_left_above",
            )
            .selectExpr(
                "layer",
                "xxhash64(line) AS line",
                "y",
                "is_own",
                "has_left_above",
                *RING_KEY,
                "piece_no",
                "a",
                "b",
            )
            .repartition("layer", "line")
            .selectExpr("*", f"2 * (row_number() {ring_window} % 2) - 1 AS step")
            .selectExpr(
                "*",
                f"sum(IF(ring_no = 0, step, 0)) {polygon_window} AS in_shell",
                f"sum(IF(ring_no > 0, step, 0)) {polygon_window} AS in_holes",
            )
            .selectExpr(
                "*",
                """IF(ring_no = 0, step * int(in_holes = 0),
                      in_shell * (int(in_holes = 0) - int(in_holes = step))) AS change""",
            )
        )

    def outline(self) -> DataFrame:
        """Return the distinct boundary segments of each layer's union, oriented with the interior on their left.

        The union contains every point that is inside some polygon's shell and outside that polygon's holes.
        """
        depth_above = "sum(change) OVER (PARTITION BY layer, line ORDER BY y)"
        depth_below = f"{depth_above} - sum(change) OVER (PARTITION BY layer, line, y)"
        side = f"(int({depth_above} > 0) - int({depth_below} > 0)) * IF(has_left_above, 1, -1) AS side"
        segment_cols = ["layer", *RING_KEY, "piece_no", "a", "b"]
        chain_starts = (
            self.soundings()
            .selectExpr("*", side)
            .filter("is_own")
            .select(*segment_cols, "side")
        )
        segments = chain_starts.union(
            self.pieces.filter("NOT opens").selectExpr(*segment_cols, "NULL")
        )
        forward_filled_side = f"last(side, true) OVER (PARTITION BY {', '.join(RING_KEY)} ORDER BY piece_no) AS side"
        boundary = segments.selectExpr(*segment_cols, forward_filled_side).filter(
            "side != 0"
        )
        return boundary.selectExpr(
            "layer", "IF(side > 0, a, b) AS a", "IF(side > 0, b, a) AS b"
        ).distinct()


def _rounded_rings(shapes: DataFrame, precision: float) -> DataFrame:
    """Return one row per ring, with its ``points`` in grid units and consecutive duplicates removed."""
    x, y = (
        f"greatest(least(rint(point.{axis} / {precision}D), {_MAX_GRID_UNITS}), -{_MAX_GRID_UNITS})"
        for axis in "xy"
    )
    return (
        shapes.selectExpr(
            "layer", "shape_id", "posexplode_outer(polygons) AS (polygon_no, rings)"
        )
        .selectExpr("* EXCEPT (rings)", "posexplode_outer(rings) AS (ring_no, ring)")
        .selectExpr(
            "layer",
            *RING_KEY,
            f"transform(ring, point -> struct({x} AS x, {y} AS y)) AS points",
        )
        .selectExpr(
            "layer",
            *RING_KEY,
            "filter(points, (point, i) -> NOT point <=> get(points, i - 1)) AS points",
        )
    )


def _snap_round_rings(rings: DataFrame) -> DataFrame:
    """Insert each vertex and intersection point into every edge of the same layer that crosses its hot pixel."""
    ring_edges = rings.selectExpr(
        "layer", *RING_KEY, f"posexplode({edges('points')}) AS (edge_no, edge)"
    )
    ring_edges = ring_edges.selectExpr(
        "*", "least(edge.a, edge.b) AS a", "greatest(edge.a, edge.b) AS b"
    )
    grid = SegmentGrid(ring_edges, ["layer"], margin=1)

    fraction = f"try_divide({turn('c', 'd', 'a')}, {turn('c', 'd', 'a')} - {turn('c', 'd', 'b')})"
    x, y = (
        f"a.{axis} + rint({fraction} * (b.{axis} - a.{axis}) - {shift}D)"
        for axis, shift in _SHIFT.items()
    )
    intersections = (
        grid.pairs()
        .filter(edges_cross("a", "b", "c", "d"))
        .selectExpr("layer", f"struct({x} AS x, {y} AS y)")
    )
    hot_pixels = (
        rings.selectExpr("layer", "explode(points) AS point")
        .union(intersections)
        .distinct()
    )

    cross_product = f"(d.x - c.x) * (point.y - c.y + {_SHIFT['y']}D) - (d.y - c.y) * (point.x - c.x + {_SHIFT['x']}D)"
    in_bbox = "point.x BETWEEN c.x AND d.x AND point.y BETWEEN least(c.y, d.y) AND greatest(c.y, d.y)"
    crosses_pixel = f"point != c AND point != d AND {in_bbox} AND 2 * abs({cross_product}) <= d.x - c.x + abs(d.y - c.y)"
    nodes = (
        grid.near(hot_pixels)
        .filter(crosses_pixel)
        .selectExpr("layer", "xxhash64(c, d) AS segment", "c", "d", "point")
    )
    nodes = sort_merge_join(
        ring_edges.selectExpr("*", "xxhash64(a, b) AS segment"),
        nodes.distinct(),
        ["layer", "segment"],
    )
    distance = "abs(point.x - edge.a.x) + abs(point.y - edge.a.y) AS along"
    ring_nodes = summarize(
        nodes.filter("a = c AND b = d"),
        RING_KEY,
        stops=f"collect_list(struct(edge_no, {distance}, point))",
    )
    vertices = "transform(points, (point, edge_no) -> struct(edge_no AS edge_no, 0D AS along, point AS point))"
    snapped_points = f"IF(stops IS NULL, points, sort_array(concat({vertices}, stops)).point) AS points"
    return sort_merge_join(rings, ring_nodes, RING_KEY, "left").selectExpr(
        "layer", *RING_KEY, snapped_points
    )


def _pieces(rings: DataFrame) -> DataFrame:
    """Return one row per segment, with its endpoints projected onto the scan axis as ``from_u`` and ``to_u``."""
    previous_point = "points[IF(i = 0, size(points) - 2, i - 1)]"
    segments = f"transform(slice(points, 2, size(points)), (b, i) -> struct(i, {previous_point}, points[i], b))"
    neighbour_hash = "xxhash64(least(before, b), greatest(before, b))"
    vertex_window = "OVER (PARTITION BY layer, xxhash64(a))"
    starts_chain = f"piece_no = 0 OR before = b OR min(passage) {vertex_window} != max(passage) {vertex_window}"
    from_u, to_u = (
        f"{endpoint}.x + {_SCANLINE_SLOPE}D * {endpoint}.y + {_SHIFT['x']}D"
        for endpoint in "ab"
    )
    return (
        rings.selectExpr(
            "layer", *RING_KEY, f"inline({segments}) AS (piece_no, before, a, b)"
        )
        .selectExpr(
            "*",
            f"{neighbour_hash} AS passage",
            f"{from_u} AS from_u",
            f"{to_u} AS to_u",
        )
        .selectExpr(
            "* EXCEPT (passage)",
            f"{starts_chain} AS opens",
            f"{cell_width('abs(to_u - from_u)', 8)} AS width",
        )
    )
