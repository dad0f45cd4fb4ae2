"""Hierarchical grid index for finding segments near each other, or near given points, without a cross join.

Each segment is indexed at the finest grid level whose cells fit it, and everything of its size or smaller probes that
level. An outlier vertex therefore adds one probe cell per other segment instead of enlarging their cells. Many long
parallel segments can still make a cell dense. Such a cell is split into strips in the direction that best separates
them, and the segments are clipped to the strips. This repeats until no strip is dense or splitting stops helping.
"""

import json
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from droveway.frames.grouping import summarize
from droveway.frames.joins import lookup
from droveway.frames.scratch import as_parquet, checkpoint_and_measure
from droveway.functions.numbers import is_finite

CELL_KEY = ["width", "cell_x", "cell_y"]

# A cell is dense if it needs more than this many comparisons per entry.
MAX_SEGMENTS_PER_CELL = 64
# Number of splits that may fail to reduce comparisons significantly before subdivision stops.
_MAX_STALLED_SPLITS = 2


def cell_width(extent: str, factor: int) -> str:
    """Return SQL for the smallest power of ``factor`` >= ``extent``, or null for a zero or null extent.

    Dividing by this width introduces no rounding error.
    """
    return f"pow({factor}, ceil(log({factor}, {extent})))"


def in_cells(boxes: DataFrame, lower_bound: str, upper_bound: str) -> DataFrame:
    """Explode each bounding box into one row per cell it touches on the grid of its ``width``.

    ``{axis}`` in a bound expression is a placeholder for x or y.
    """
    for axis in "xy":
        first, last = (
            f"floor(({bound.format(axis=axis)}) / width)"
            for bound in (lower_bound, upper_bound)
        )
        boxes = boxes.selectExpr(
            "*", f"explode(sequence({first}, {last})) AS cell_{axis}"
        )
    return boxes


def explode_widths(widths: Sequence[float]) -> str:
    """Return a SQL expression that explodes the given values into a ``width`` column."""
    return f"explode(from_json('{json.dumps(list(widths))}', 'array<double>')) AS width"


class SegmentGrid:
    """Spatial index of segments ``a``-``b``. Matches must share the ``scope`` columns and lie within ``margin``."""

    def __init__(self, segments: DataFrame, scope: Sequence[str], margin: float = 0):
        self._scope = list(scope)
        self._margin = f"{margin}D"
        extent = f"greatest(abs(b.x - a.x), abs(b.y - a.y)) + 2 * {self._margin}"
        self._segments = segments.selectExpr(
            *scope, "a", "b", f"{cell_width(extent, 4)} AS own"
        )
        self._residents = self._placed(self._segments.selectExpr("*", "own AS width"))
        cell_counts = summarize(
            self._residents, ["width", "cell"], residents="count(*)"
        )
        # Safe to collect to the driver: a double can represent only about a thousand powers of four.
        self._widths, self._is_crowded = cell_counts.selectExpr(
            "collect_set(width)", f"max(residents) > {MAX_SEGMENTS_PER_CELL}"
        ).first()

    def pairs(self) -> DataFrame:
        """Return candidate segment pairs ``a``-``b`` and ``c``-``d``. Every nearby pair appears at least once."""
        probes = self._segments.selectExpr("*", explode_widths(self._widths)).filter(
            "width >= own"
        )
        return (
            self._met_by(probes)
            .filter("own < other_own OR a < c OR (a = c AND b < d)")
            .drop("own", "other_own")
        )

    def near(self, points: DataFrame) -> DataFrame:
        """Return candidate segments ``c``-``d`` for each ``point``. Every nearby segment appears at least once."""
        probes = points.selectExpr(
            *self._scope,
            "point AS a",
            "point AS b",
            "0D AS own",
            explode_widths(self._widths),
        )
        return self._met_by(probes).selectExpr(*self._scope, "a AS point", "c", "d")

    def _placed(self, segments: DataFrame) -> DataFrame:
        lower_bound = "least(a.{axis}, b.{axis}) - " + self._margin
        upper_bound = "greatest(a.{axis}, b.{axis}) + " + self._margin
        cell_hash = f"xxhash64({', '.join([*self._scope, *CELL_KEY])}) AS cell"
        return in_cells(segments, lower_bound, upper_bound).selectExpr(
            *self._scope, "a", "b", "own", "width", cell_hash
        )

    def _met_by(self, probes: DataFrame) -> DataFrame:
        probes = self._placed(probes)
        indexed = self._residents
        if self._is_crowded:
            combined = probes.selectExpr("*", "false AS resides").union(
                indexed.selectExpr("*", "true")
            )
            combined = _subdivide_dense_cells(combined, self._margin)
            probes = combined.filter("NOT resides")
            indexed = combined.filter("resides")
        join_keys = ["cell", *self._scope]
        candidates = indexed.selectExpr(
            *join_keys, "a AS c", "b AS d", "own AS other_own"
        ).hint("merge")
        boxes_overlap = " AND ".join(
            f"least({p}.{axis}, {q}.{axis}) <= greatest({r}.{axis}, {s}.{axis}) + {self._margin}"
            for axis in "xy"
            for p, q, r, s in ("abcd", "cdab")
        )
        return (
            lookup(
                probes.select(*join_keys, "a", "b", "own"),
                candidates,
                join_keys,
                "inner",
            )
            .filter(boxes_overlap)
            .drop("cell")
        )


def _subdivide_dense_cells(entries: DataFrame, margin: str) -> DataFrame:
    """Iteratively split dense cells into strips. ``p``-``q`` is the part of a segment clipped to its strip."""
    columns, finished_dfs = entries.columns, []
    entries = entries.selectExpr(
        "*", "a AS p", "b AS q", "double('inf') AS work_before", "0 AS failures"
    )
    while True:
        splits, split_count = checkpoint_and_measure(_cuts(entries, margin), "count(*)")
        if not split_count:
            return reduce(DataFrame.union, finished_dfs, entries.select(columns))
        with_splits = as_parquet(lookup(entries, splits, ["cell"]))
        finished_dfs.append(with_splits.filter("cut IS NULL").select(columns))
        entries = _in_strips(with_splits.filter("cut IS NOT NULL")).select(
            entries.columns
        )


def _cuts(entries: DataFrame, margin: str) -> DataFrame:
    """Choose a split (``cut``) for each dense cell from the second moments of its segments' midpoints and directions.

    Strips run along an axis or the principal direction, whichever maximizes the ratio of midpoint spread to segment
    extent. Each strip is about as wide as a segment; if that would give too few strips, the cell is bisected.
    """
    mx = "(p.x + q.x) / 2"
    my = "(p.y + q.y) / 2"
    dx = "(q.x - p.x)"
    dy = "(q.y - p.y)"
    cell_stats = summarize(
        entries,
        ["cell"],
        size="count(*)",
        work="double(count_if(resides)) * count_if(NOT resides)",
        work_before="max(work_before)",
        failed_before="max(failures)",
        centre=f"struct(avg({mx}) AS x, avg({my}) AS y)",
        middles=f"struct(var_pop({mx}) AS xx, covar_pop({mx}, {my}) AS xy, var_pop({my}) AS yy)",
        spans=f"struct(avg({dx} * {dx}) AS xx, avg({dx} * {dy}) AS xy, avg({dy} * {dy}) AS yy)",
    )

    def projected_rms(moments: str) -> str:
        terms = f"{moments}.xx * pow(cos(angle), 2) + {moments}.xy * sin(2 * angle) + {moments}.yy * pow(sin(angle), 2)"
        return f"sqrt(abs({terms}))"

    rounding_tolerance = (
        "1e-7 * sqrt(spans.xx + spans.yy) + 1e-14 * (abs(centre.x) + abs(centre.y))"
    )
    angles = (
        "array(0D, pi() / 2, (pi() + atan2(2 * spans.xy, spans.xx - spans.yy)) / 2)"
    )
    spread = projected_rms("middles")
    extent = f"{projected_rms('spans')} + 2 * slack"
    candidate = f"struct(try_divide({spread}, {extent}) AS merit, angle AS angle, {spread} AS spread, {extent} AS room)"
    strip_width = "IF(best.merit >= 1, greatest(best.room, 28 * best.spread / size), (best.room + best.spread) * size)"
    return (
        cell_stats.filter(f"2 * work > {MAX_SEGMENTS_PER_CELL} * size")
        .selectExpr(
            "*",
            "failed_before + int(work > 0.6 * work_before) AS failures",
            f"{margin} + {rounding_tolerance} AS slack",
        )
        .selectExpr(
            "*", f"array_max(transform({angles}, angle -> {candidate})) AS best"
        )
        .selectExpr(
            "cell",
            f"struct(centre, best.angle AS angle, {strip_width} AS width, slack, work, failures) AS cut",
        )
        .filter(
            f"cut.failures <= {_MAX_STALLED_SPLITS} AND cut.width > 0 AND {is_finite('cut.width')}"
        )
    )


def _in_strips(entries: DataFrame) -> DataFrame:
    """Explode each segment into one row per strip it intersects in its cell's ``cut``, clipped to that strip."""

    def strip_offset(point: str) -> str:
        x, y = (f"({point}.{axis} - cut.centre.{axis})" for axis in "xy")
        return f"({x} * cos(cut.angle) + {y} * sin(cut.angle)) / cut.width"

    def clip_endpoint(boundary: str, default_fraction: int) -> str:
        fraction = f"greatest(0, least(1, coalesce(try_divide({boundary} - u, v - u), {default_fraction})))"
        return f"struct(p.x + {fraction} * (q.x - p.x) AS x, p.y + {fraction} * (q.y - p.y) AS y)"

    strips = "sequence(floor(least(u, v) - slack), floor(greatest(u, v) + slack))"
    return (
        entries.selectExpr(
            "*",
            f"{strip_offset('p')} AS u",
            f"{strip_offset('q')} AS v",
            "cut.slack / cut.width AS slack",
        )
        .selectExpr("*", f"explode({strips}) AS strip")
        .selectExpr(
            "* EXCEPT (cell, p, q, work_before, failures)",
            "xxhash64(cell, strip) AS cell",
            f"{clip_endpoint('strip - slack', 0)} AS p",
            f"{clip_endpoint('strip + 1 + slack', 1)} AS q",
            "cut.work AS work_before",
            "cut.failures AS failures",
        )
    )
