"""Reference geometry, using brute-force edge comparisons and projection formulas independent of the library's."""

import math
from collections import defaultdict
from itertools import combinations, pairwise, permutations

import numpy as np

from tests.model import graphs, values

RADIUS, FLATTENING = 6378137.0, 1 / 298.257222101
ECCENTRICITY = math.sqrt(FLATTENING * (2 - FLATTENING))
ORIGIN_LAT = 4.596200416667
ORIGIN_LON = -74.077507916667
NODES, WEIGHTS = np.polynomial.legendre.leggauss(12)


def project(lon, lat):
    """Project to transverse Mercator by analytic continuation of the meridian arc length to complex latitudes."""

    def meridian_arc_length(latitude):
        sines = np.sin(np.multiply.outer(latitude, (NODES + 1) / 2))
        return (
            RADIUS
            * (1 - ECCENTRICITY**2)
            * latitude
            / 2
            * ((1 - (ECCENTRICITY * sines) ** 2) ** -1.5 @ WEIGHTS)
        )

    def ellipsoid_correction(latitude):
        return ECCENTRICITY * np.arctanh(ECCENTRICITY * np.sin(latitude))

    latitude = np.radians(lat) + 0j
    mercator = (
        np.arctanh(np.sin(latitude))
        - ellipsoid_correction(latitude)
        + 1j * np.radians(lon - ORIGIN_LON)
    )
    for _ in range(8):
        latitude = np.arcsin(np.tanh(mercator + ellipsoid_correction(latitude)))
    offset = meridian_arc_length(latitude) - meridian_arc_length(np.radians(ORIGIN_LAT))
    return np.stack([1e6 + offset.imag, 1e6 + offset.real], axis=-1)


def unproject(projected_point):
    lon_lat = np.array([ORIGIN_LON, ORIGIN_LAT])
    for _ in range(12):
        lon_lat += (projected_point - project(*lon_lat)) / 111_000
    return lon_lat.tolist()


def points(ring):
    return np.array(
        [(point["x"], point["y"]) if point else (None, None) for point in ring or []],
        dtype=float,
    )


def cross(u, v):
    return u[..., 0] * v[..., 1] - u[..., 1] * v[..., 0]


def is_self_intersecting(ring):
    start, end = ring[:-1, None], ring[1:, None]
    straddles = (
        np.sign(cross(end - start, ring[:-1] - start))
        * np.sign(cross(end - start, ring[1:] - start))
        < 0
    )
    return (straddles & straddles.T).any()


def area_and_moment(ring):
    centred = ring - ring.mean(axis=0)
    signed_areas = cross(centred[:-1], centred[1:]) / 2
    moment = signed_areas @ (
        centred[:-1] + centred[1:]
    ) / 3 + signed_areas.sum() * ring.mean(axis=0)
    return np.sign(signed_areas.sum()) * np.array([signed_areas.sum(), *moment])


def verdict(shape):
    if values.parse_integer(shape["adm2"]) is None:
        return "no_code"
    if not shape["polygons"]:
        return "no_shape"
    rings = [
        points(ring) for polygon in shape["polygons"] for ring in polygon or [None]
    ]
    if any(
        len(ring) < 4 or not np.isfinite(ring).all() or (ring[0] != ring[-1]).any()
        for ring in rings
    ):
        return "bad_ring"
    if any(map(is_self_intersecting, rings)):
        return "crossing"
    return (
        "flat" if any(area_and_moment(ring)[0] < 1e-10 for ring in rings) else "usable"
    )


def usable(boundaries):
    return [
        shape | {"adm2": values.parse_integer(shape["adm2"])}
        for shape in boundaries
        if verdict(shape) == "usable"
    ]


def union_moments(polygons):
    """Return the area and first moments of the polygons' union, integrated over vertical slabs with no edge crossings."""
    rings = [ring for polygon in polygons for ring in polygon]
    origin = rings[0][0]
    a, b = (
        np.concatenate([ring[endpoints] for ring in rings]) - origin
        for endpoints in (slice(-1), slice(1, None))
    )
    with np.errstate(all="ignore"):
        fractions = cross(a[None] - a[:, None], (b - a)[None]) / cross(
            (b - a)[:, None], (b - a)[None]
        )
        intersects = (
            (fractions > 0) & (fractions < 1) & (fractions.T > 0) & (fractions.T < 1)
        )
        slab_bounds = np.unique(
            [*a[:, 0], *(a[:, :1] + fractions * (b - a)[:, :1])[intersects]]
        )
        slopes = (b - a)[:, 1] / (b - a)[:, 0]
    midpoints = (slab_bounds[:-1] + slab_bounds[1:]) / 2
    slab, edge = np.nonzero(
        (a[:, 0] < midpoints[:, None]) != (b[:, 0] < midpoints[:, None])
    )
    xs = np.array([slab_bounds[slab], midpoints[slab], slab_bounds[slab + 1]])
    ys = a[edge, 1] + (xs - a[edge, 0]) * slopes[edge]
    order = np.lexsort([ys[1], slab])
    xs, ys = xs[:, order], ys[:, order]
    ring_ids = np.repeat(range(len(rings)), [len(ring) - 1 for ring in rings])[
        edge[order]
    ]
    inside_masks = (
        np.cumsum(ring_ids == ring_id) % 2 == 1 for ring_id in range(len(rings))
    )
    covered = False
    for polygon in polygons:
        shell, *holes = (next(inside_masks) for _ in polygon)
        covered = covered | shell & ~np.any([shell & False, *holes], axis=0)
    weights = (
        -np.diff(covered.astype(int), prepend=0)
        * (xs[2] - xs[0])
        * np.array([[1], [4], [1]])
        / 6
    )
    area, *moment = ((weights * term).sum() for term in (ys, xs * ys, ys * ys / 2))
    return np.array([area, *(moment + area * origin)])


def intersection_area(left, right):
    """Return the intersection area of two lists of polygons, or 0 if it is within rounding error."""
    area = (
        union_moments(left)[0]
        + union_moments(right)[0]
        - union_moments([*left, *right])[0]
    )
    return area if area > 1e-13 else 0


def classify_topology(polygons):
    """Classify the topology of a usable shape using exact vertex tests and intersection areas."""

    def is_on_segment(point, start, end):
        (px, py), (ax, ay), (bx, by) = point, start, end
        return min(start, end) <= point <= max(start, end) and (bx - ax) * (
            py - ay
        ) == (by - ay) * (px - ax)

    def is_within(inner, outer):
        return math.isclose(
            intersection_area([[inner]], [[outer]]),
            area_and_moment(inner)[0],
            rel_tol=1e-9,
        )

    rings = {
        (i, j): ring
        for i, polygon in enumerate(polygons)
        for j, ring in enumerate(polygon)
    }
    snapped_rings = {
        key: [(round(x * 1e9), round(y * 1e9)) for x, y in ring.tolist()]
        for key, ring in rings.items()
    }
    vertices = {point for ring in snapped_rings.values() for point in ring}
    paths = {
        key: [
            point
            for start, end in pairwise(ring)
            for point in sorted(
                (vertex for vertex in vertices if is_on_segment(vertex, start, end)),
                reverse=start > end,
            )[1:]
        ]
        for key, ring in snapped_rings.items()
    }
    if any(len(set(path)) < len(path) for path in paths.values()):
        return "self_touching"
    segments = [
        frozenset(segment)
        for path in paths.values()
        for segment in pairwise([path[-1], *path])
    ]
    partial_overlaps = (
        intersection_area([[a]], [[b]]) and not is_within(a, b) and not is_within(b, a)
        for a, b in combinations(rings.values(), 2)
    )
    if len(set(segments)) < len(segments) or any(partial_overlaps):
        return "rings_cross"
    if any(not is_within(hole, shell) for shell, *holes in polygons for hole in holes):
        return "hole_outside"
    if any(
        is_within(a, b) for _, *holes in polygons for a, b in permutations(holes, 2)
    ):
        return "nested_holes"
    edges = [(key, (key[0], *point)) for key, path in paths.items() for point in path]
    component_by_node = graphs.components(edges)
    if len(edges) > len(component_by_node) - len(set(component_by_node.values())):
        return "split_interior"
    return (
        "parts_overlap"
        if any(intersection_area([a], [b]) for a, b in combinations(polygons, 2))
        else "valid"
    )


def check_topology(boundaries):
    """Return the ID, topology status and number of overlapping shapes for each usable shape."""
    shapes = {
        row["shape_id"]: [list(map(points, rings)) for rings in row["polygons"]]
        for row in usable(boundaries)
    }
    statuses = {
        shape_id: classify_topology(polygons) for shape_id, polygons in shapes.items()
    }
    counts = {shape_id: 0 for shape_id in shapes if statuses[shape_id] == "valid"}
    valid_ids = list(counts)
    vertices = [
        np.concatenate([shell for shell, *_ in shapes[shape_id]]) for shape_id in counts
    ]
    bbox_min, bbox_max = (
        np.array([agg(coords, axis=0) for coords in vertices])
        for agg in (np.min, np.max)
    )
    min_below_max = (bbox_min[:, None] < bbox_max).all(axis=2)
    for i, j in np.argwhere(np.triu(min_below_max & min_below_max.T, 1)):
        if intersection_area(shapes[valid_ids[i]], shapes[valid_ids[j]]):
            counts[valid_ids[i]] += 1
            counts[valid_ids[j]] += 1
    return [(shape_id, statuses[shape_id], counts.get(shape_id)) for shape_id in shapes]


def centroids(boundaries):
    distinct_shapes = defaultdict(dict)
    for shape in usable(boundaries):
        distinct_shapes[shape["adm2"]][repr(shape["polygons"])] = shape["polygons"]
    by_adm2 = {}
    for adm2, shapes in distinct_shapes.items():
        projected = [
            [project(*points(ring).T) for ring in rings]
            for polygons in shapes.values()
            for rings in polygons
        ]
        area, *moment = union_moments(projected)
        lon, lat = unproject(np.array(moment) / area)
        by_adm2[adm2] = {
            "adm2": adm2,
            "shapes": len(shapes),
            "area_km2": float(area) / 1e6,
            "lat": lat,
            "lon": lon,
        }
    return by_adm2


def contains(polygon, lon, lat):
    """Return whether the polygon contains the point, using the winding number of each ring."""

    def encloses_point(ring):
        vectors = ring - (lon, lat)
        if (vectors.min(axis=0) > 0).any() or (vectors.max(axis=0) < 0).any():
            return False
        return (
            abs(
                np.arctan2(
                    cross(vectors[:-1], vectors[1:]),
                    (vectors[:-1] * vectors[1:]).sum(axis=1),
                ).sum()
            )
            > math.pi
        )

    return encloses_point(polygon[0]) and not any(map(encloses_point, polygon[1:]))
