"""Contact tracing along chronologically ordered paths in the movement graph."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame

from droveway.analytics.places import farm_places
from droveway.frames.grouping import summarize
from droveway.frames.joins import ROW_BYTES, lookup
from droveway.frames.scratch import as_parquet, checkpoint, checkpoint_and_measure
from droveway.functions.livestock import site_id_for_side

_BEFORE_ALL_DAYS = -(2**31) + 1
_PASSES_PER_MERGE = 8


def trace_forward(
    movements: DataFrame, start_sites: DataFrame, lookback_days: int = 365
) -> DataFrame:
    """Return the sites reachable from ``start_sites``, with the earliest arrival date at each.

    Tracing starts ``lookback_days`` before the latest movement. Movements out of slaughterhouses are ignored.
    """
    latest_day = movements.selectExpr("unix_date(max(move_date))").first()[0]
    start_day = "NULL" if latest_day is None else latest_day - lookback_days
    edges = _dated_links(
        movements.filter("NOT origin_type <=> 'SLAUGHTERHOUSE'")
    ).filter(f"day >= {start_day}")
    seeds = (
        start_sites.toDF("site_id")
        .selectExpr("site_id", f"int({start_day}) AS day")
        .dropna()
    )
    return earliest_arrivals(edges, seeds).selectExpr(
        "site_id", "date_from_unix_date(day) AS reached_on", "hops = 0 AS is_start"
    )


def trace_back(movements: DataFrame, end_sites: DataFrame) -> DataFrame:
    """Return each site with a path to ``end_sites``, its shortest path length and the latest start of any path."""
    # With edges reversed and time negated, the earliest arrival is the latest departure.
    edges = _dated_links(movements).selectExpr(
        "dest AS origin", "origin AS dest", "-day AS day"
    )
    seeds = end_sites.toDF("site_id").selectExpr(
        "site_id", f"{_BEFORE_ALL_DAYS} AS day"
    )
    return (
        earliest_arrivals(edges, seeds)
        .filter("hops > 0")
        .selectExpr(
            "site_id", "hops AS tier", "date_from_unix_date(-day) AS latest_start"
        )
    )


def farms_of_largest_municipality(
    farms: DataFrame, admin_units: DataFrame
) -> DataFrame:
    """Return the farm ids in the municipality with the most farms, breaking ties by lowest municipality id."""
    locations = farm_places(farms, admin_units).filter("adm2_id IS NOT NULL")
    largest = _most_frequent(locations, "adm2_id")
    return lookup(
        locations, largest, ["adm2_id"], "inner", table_bytes=ROW_BYTES
    ).select("farm_id")


def busiest_slaughterhouse(movements: DataFrame) -> DataFrame:
    """Return the id of the slaughterhouse that receives the most dated movements, breaking ties by lowest id."""
    return _most_frequent(
        _dated_links(movements.filter("dest_type = 'SLAUGHTERHOUSE'")), "dest"
    )


def _most_frequent(rows: DataFrame, column: str) -> DataFrame:
    counts = rows.groupBy(column).count()
    return (
        counts.orderBy(["count", column], ascending=[False, True])
        .limit(1)
        .select(column)
    )


def _dated_links(movements: DataFrame) -> DataFrame:
    return movements.selectExpr(
        f"{site_id_for_side('origin')} AS origin",
        f"{site_id_for_side('dest')} AS dest",
        "unix_date(move_date) AS day",
    ).dropna()


def earliest_arrivals(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the earliest ``day`` and fewest ``hops`` over all paths to each ``site_id`` reachable from the seeds.

    An edge can be traversed if its origin was reached on or before its day. Each iteration expands only the frontier
    of sites whose arrival day improved in the previous one, until the frontier is empty. Edges are written sorted by
    a hash bucket of their origin, so an iteration skips Parquet pages with no edges from the frontier. No edge is
    traversed twice, and each iteration checkpoints only the improved sites.
    """
    edges = (
        edges.filter("origin != dest")
        .distinct()
        .selectExpr("*", f"{_site_bucket('origin')} AS bucket")
    )
    edges = as_parquet(edges.sortWithinPartitions("bucket"))
    buckets_expr = f"collect_set(string({_site_bucket('site_id')}))"
    improved = seeds.selectExpr("site_id", "day", "0 AS hops", "int(NULL) AS known_day")
    arrivals = []
    for hop in count(1):
        improved, num_sites, active_buckets = checkpoint_and_measure(
            improved, "count(*)", f"array_join({buckets_expr}, ',')"
        )
        arrivals.append(improved.drop("known_day"))
        if not num_sites:
            return _best(arrivals)
        if len(arrivals) > _PASSES_PER_MERGE:
            arrivals = [checkpoint(_best(arrivals))]
        frontier = improved.selectExpr("site_id AS origin", "day AS since", "known_day")
        candidates = (
            lookup(
                edges.filter(f"bucket IN ({active_buckets})"),
                frontier,
                ["origin"],
                "inner",
                table_bytes=num_sites * ROW_BYTES,
            )
            .filter("day >= since AND coalesce(day < known_day, true)")
            .selectExpr("dest", "day", "NULL")
        )
        visited = reduce(DataFrame.union, arrivals).selectExpr(
            "site_id", "day", "day AS known_day"
        )
        improved = summarize(
            visited.union(candidates),
            ["site_id"],
            day="min(day)",
            hops=str(hop),
            known_day="min(known_day)",
        ).filter("NOT day <=> known_day")


def _site_bucket(column: str) -> str:
    return f"pmod(hash({column}), 1024)"


def _best(arrivals: list[DataFrame]) -> DataFrame:
    return summarize(
        reduce(DataFrame.union, arrivals), ["site_id"], day="min(day)", hops="min(hops)"
    )
