"""Assemble boundary segments into polygons with holes."""

import math
import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so that executors do not need Droveway installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_POLYGONS_ARROW_TYPE = pa.list_(
    pa.list_(pa.list_(pa.struct({"x": pa.float64(), "y": pa.float64()})))
)

Point = tuple[float, float]


def as_polygons(boundary: DataFrame, sliver_width: float) -> DataFrame:
    """Build ``polygons`` from each ``layer``'s directed segments, with counter-clockwise shells and clockwise holes.

    Parts or holes that touch only at points remain separate. Gaps with a mean width below ``sliver_width`` are filled,
    and equally narrow parts are dropped. A task holds one layer's boundary in memory, which is no larger than its
    output row.
    """

    def polygonize_layer(segments: pa.Table) -> pa.Table:
        starts, ends = (
            [(point["x"], point["y"]) for point in segments[column].to_pylist()]
            for column in "ab"
        )
        gap_rings = _rings(zip(starts, ends), pick_turn=min)
        non_slivers = (
            ring for ring in gap_rings if _mean_width(np.array(ring)) >= sliver_width
        )
        rings = [
            np.array(ring)
            for ring in _rings(
                (seg for ring in non_slivers for seg in pairwise(ring)), pick_turn=max
            )
        ]
        polygons = [
            [list(map(tuple, ring.tolist())) for ring in polygon]
            for polygon in _assign_holes_to_shells(rings)
        ]
        return pa.table(
            {
                "layer": segments["layer"][:1],
                "polygons": pa.array([polygons], _POLYGONS_ARROW_TYPE),
            }
        )

    schema = "layer bigint, polygons array<array<array<struct<x: double, y: double>>>>"
    return boundary.groupBy("layer").applyInArrow(polygonize_layer, schema)


def _rings(
    segments: Iterable[tuple[Point, Point]], pick_turn: Callable
) -> Iterator[list[Point]]:
    """Yield closed rings with no repeated vertices. Leftmost turns trace a single part, rightmost turns a single gap."""
    segments = sorted(segments)
    successors = defaultdict(list)
    unvisited = set(segments)
    for start, end in segments:
        successors[start].append(end)
    for start, end in segments:
        path: dict[Point, None] = {}
        while (start, end) in unvisited:
            unvisited.remove((start, end))
            path[start] = None
            if end in path:
                reversed_ring = [end]
                while end in path:
                    reversed_ring.append(path.popitem()[0])
                yield reversed_ring[::-1]
            start, end = (
                end,
                pick_turn(
                    (_turn_angle(start, end, successor), successor)
                    for successor in successors[end]
                )[1],
            )


def _turn_angle(a: Point, b: Point, c: Point) -> float:
    (ux, uy), (vx, vy) = (b[0] - a[0], b[1] - a[1]), (c[0] - b[0], c[1] - b[1])
    return math.atan2(ux * vy - uy * vx, ux * vx + uy * vy)


def _signed_area(ring: np.ndarray) -> float:
    x, y = (ring - ring[0]).T
    return (x[:-1] @ y[1:] - x[1:] @ y[:-1]) / 2


def _mean_width(ring: np.ndarray) -> float:
    return 2 * abs(_signed_area(ring)) / np.hypot(*np.diff(ring.T)).sum()


def _assign_holes_to_shells(rings: list[np.ndarray]) -> list[list[np.ndarray]]:
    """Assign each hole to the smallest shell that contains it."""
    shells = sorted(
        (ring for ring in rings if _signed_area(ring) > 0), key=_signed_area
    )
    bboxes = np.array(
        [(shell.min(axis=0), shell.max(axis=0)) for shell in shells]
    ).reshape(-1, 2, 2)
    polygons = [[shell] for shell in shells]
    for hole in (ring for ring in rings if _signed_area(ring) < 0):
        # Test a segment's midpoint because, unlike a vertex, it cannot lie on another ring.
        midpoint = hole[:2].mean(axis=0)
        for shell_index in np.flatnonzero(
            ((bboxes[:, 0] <= midpoint) & (midpoint <= bboxes[:, 1])).all(axis=1)
        ):
            if _encloses(shells[shell_index], midpoint):
                polygons[shell_index].append(hole)
                break
    return polygons[::-1]


def _encloses(ring: np.ndarray, point: np.ndarray) -> bool:
    x, y = (ring - point).T
    is_right_of_point = (x[:-1] * y[1:] > x[1:] * y[:-1]) == (y[1:] > y[:-1])
    return np.count_nonzero(((y[:-1] > 0) != (y[1:] > 0)) & is_right_of_point) % 2 == 1
