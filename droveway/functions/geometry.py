"""Planar geometry expressions for points (``struct<x, y>``), rings (closed arrays of points) and polygons."""

from droveway.functions.numbers import is_finite


def turn(a: str, b: str, c: str) -> str:
    """Return twice the signed area of a triangle, which is positive if ``c`` is left of the line from a to b."""
    return f"(({b}.x - {a}.x) * ({c}.y - {a}.y) - ({b}.y - {a}.y) * ({c}.x - {a}.x))"


def edges_cross(a: str, b: str, c: str, d: str) -> str:
    """Check whether edges a-b and c-d intersect at a single point that is not an endpoint of either."""
    return f"""(signum({turn(a, b, c)}) * signum({turn(a, b, d)}) < 0
                AND signum({turn(c, d, a)}) * signum({turn(c, d, b)}) < 0)"""


def edges(ring: str) -> str:
    """Return a ring's edges as an array of ``struct<a, b>``."""
    starts = f"slice({ring}, 1, size({ring}) - 1)"
    ends = f"slice({ring}, 2, size({ring}) - 1)"
    return f"zip_with({starts}, {ends}, (a, b) -> struct(a, b))"


def moved(polygons: str, xy_exprs: tuple[str, str]) -> str:
    """Transform every vertex of the polygons with the given x and y expressions, which can reference ``point``."""
    points = f"transform(ring, point -> struct({xy_exprs[0]} AS x, {xy_exprs[1]} AS y))"
    return f"transform({polygons}, rings -> transform(rings, ring -> {points}))"


def is_closed_ring(ring: str) -> str:
    """Check whether a ring has at least four points, all finite, and its first and last points are equal."""
    all_finite = (
        f"forall({ring}, point -> {is_finite('point.x')} AND {is_finite('point.y')})"
    )
    return f"coalesce(size({ring}) >= 4 AND {all_finite} AND get({ring}, 0) = try_element_at({ring}, -1), false)"


def ring_contains(ring: str, point: str) -> str:
    """Check whether a ring contains a point, using ray casting with the even-odd rule."""
    spans_y = f"(edge.a.y > {point}.y) != (edge.b.y > {point}.y)"
    edge_is_east = f"({turn('edge.a', 'edge.b', point)} > 0) = (edge.b.y > edge.a.y)"
    return f"aggregate({edges(ring)}, false, (inside, edge) -> inside != ({spans_y} AND {edge_is_east}))"


def polygon_contains(polygon: str, point: str) -> str:
    """Check whether a point is inside a polygon's shell (first ring) and outside its holes (remaining rings)."""
    in_hole = f"exists(slice({polygon}, 2, size({polygon})), hole -> {ring_contains('hole', point)})"
    return f"({ring_contains(f'{polygon}[0]', point)} AND NOT {in_hole})"
