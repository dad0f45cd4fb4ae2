"""Estimate how many sites are upstream and downstream of each site along time-respecting paths of movements.

Enumerating reachable sites would need a row for nearly every pair of sites. Instead, each site's year is split into
periods at the days it sends animals. Each period in which it receives animals has a state: a HyperLogLog sketch of all
sites that have reached it so far. The downstream count is computed the same way with edges and time reversed. A site
has at most one state per day, regardless of its movement volume.

Sketches are much larger than ids, so the processing order is computed from ids alone. States that no other state
depends on are peeled off layer by layer. Sketches are propagated to convergence only in the remaining core; the layers
are then processed in reverse order, which computes each of their sketches exactly once.
"""

from pyspark.sql import DataFrame

from droveway.frames.grouping import summarize
from droveway.frames.joins import lookup
from droveway.frames.scratch import as_parquet
from droveway.functions.livestock import site_id_for_side

_GRAPH = ["move_year", "is_upstream"]
_SITE = [*_GRAPH, "site_id"]
_STATE = [*_SITE, "period"]
_SOURCE = [*_GRAPH, "sender", "source"]

# Stop peeling once an iteration retains more than this fraction of the edges, as happens with long chains and cycles.
_CORE_SHARE = 0.85


def contact_chain_sizes(movements: DataFrame, precision: int = 11) -> DataFrame:
    """Estimate the distinct ``upstream_sites`` and ``downstream_sites`` per year and site, excluding the site itself.

    In a chain, each movement starts at the previous one's destination, on the same day or later in the same year.
    Movements without a date or without two distinct sites are ignored. An estimate is 0 only if the true count is 0.
    Counts up to a few hundred are nearly exact; larger ones have a standard error of ``1.04 / sqrt(2 ** precision)``.
    """
    core, (outermost, *layers) = _split_core_and_layers(
        as_parquet(_edges(_links(movements)))
    )
    states = _propagate_until_converged(core, precision)
    for layer in reversed(layers):
        incoming = _aggregate_incoming_sketches(
            _add_carryover_edges(layer), states, _STATE, precision
        )
        states = states.unionByName(_checkpoint_states(_accumulate_sketches(incoming)))
    # No state depends on the outermost layer's sketches, so keep only their cardinality estimates.
    outer_sketches = _aggregate_incoming_sketches(
        _add_carryover_edges(outermost), states, _SITE, precision
    )
    sizes = states.select(*_SITE, "size").union(
        outer_sketches.selectExpr(*_SITE, "hll_sketch_estimate(sketch)")
    )
    count_sql = (
        "coalesce(max(greatest(size - 1, 1)) FILTER (WHERE is_upstream = {}), 0)"
    )
    return summarize(
        sizes,
        ["move_year", "site_id"],
        upstream_sites=count_sql.format(True),
        downstream_sites=count_sql.format(False),
    )


def _links(movements: DataFrame) -> DataFrame:
    """Return one link per movement and direction, with the ``day`` on which a site receives a ``sender``'s sketch."""
    origin = site_id_for_side("origin")
    dest = site_id_for_side("dest")
    day = "dayofyear(move_date)"
    stack_expr = (
        f"stack(2, true, {dest}, {origin}, {day}, false, {origin}, {dest}, -{day})"
    )
    valid_df = movements.filter(f"move_date IS NOT NULL AND {origin} != {dest}")
    return valid_df.selectExpr(
        "year(move_date) AS move_year",
        f"{stack_expr} AS (is_upstream, site_id, sender, day)",
    )


def _edges(links: DataFrame) -> DataFrame:
    """Return one edge per state and ``sender``. ``source`` is the sender's latest contributing period, or null."""
    events = links.selectExpr(
        *_GRAPH, "day", "stack(2, site_id, true, sender, false) AS (site_id, receives)"
    )
    running_window = f"OVER (PARTITION BY {', '.join(_SITE)} ORDER BY day)"
    site_days = as_parquet(
        summarize(
            events,
            [*_SITE, "day"],
            sends="bool_or(NOT receives)",
            receives="bool_or(receives)",
        )
        .selectExpr(
            "*", f"int(count_if(sends) {running_window}) - int(sends) AS period"
        )
        .selectExpr("*", f"max(IF(receives, period, NULL)) {running_window} AS source")
    )
    periods = site_days.filter("receives").select(*_SITE, "day", "period").hint("merge")
    sources = site_days.filter("sends AND source IS NOT NULL").selectExpr(
        *_GRAPH, "site_id AS sender", "day", "source"
    )
    joined = lookup(
        lookup(links, sources.hint("merge"), [*_GRAPH, "sender", "day"]),
        periods,
        [*_SITE, "day"],
    )
    return summarize(joined, [*_STATE, "sender"], source="max(source)")


def _split_core_and_layers(edges: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Split the edges into a core and a list of layers, outermost first.

    A layer's source states are always in a deeper layer or the core. So are a site's periods up to ``needed``, the
    latest period referenced by that layer or anything deeper.
    """
    layers, edge_count = [], edges.count()
    while True:
        referenced = summarize(
            edges.filter("source IS NOT NULL"),
            [*_GRAPH, "sender AS site_id"],
            needed="max(source)",
        )
        annotated = as_parquet(lookup(edges, referenced.hint("merge"), _SITE))
        layers.append(annotated.filter("needed IS NULL OR period > needed"))
        edges = annotated.filter("period <= needed").drop("needed")
        previous_count = edge_count
        edge_count = edges.count()
        if not 0 < edge_count <= _CORE_SHARE * previous_count:
            return edges, layers


def _add_carryover_edges(layer: DataFrame) -> DataFrame:
    """Add a self-edge for each site with earlier periods in a deeper layer or the core, to carry its sketch forward."""
    carryover = summarize(
        layer.filter("needed IS NOT NULL"),
        _SITE,
        period="min(period)",
        source="max(needed)",
    )
    return layer.drop("needed").unionByName(
        carryover.selectExpr("*", "site_id AS sender")
    )


def _members(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(*_STATE, "explode(array(site_id, sender)) AS member")


def _join_source_states(edges: DataFrame, states: DataFrame) -> DataFrame:
    """Inner join each edge to its source state, dropping edges that have none."""
    sources = states.withColumnsRenamed({"site_id": "sender", "period": "source"})
    return lookup(edges, sources.hint("merge"), _SOURCE, "inner")


def _aggregate_incoming_sketches(
    edges: DataFrame, states: DataFrame, key: list[str], precision: int
) -> DataFrame:
    """Build one ``sketch`` per ``key`` from its edges' endpoints and the sketches of their source states."""
    incoming = _join_source_states(edges, states).selectExpr(
        *_STATE, "site_id AS member", "sketch"
    )
    rows = incoming.unionByName(
        _members(edges.filter("source IS NULL")), allowMissingColumns=True
    )
    endpoint_sketch = f"hll_sketch_agg(member, {precision})"
    return summarize(
        rows,
        key,
        sketch=f"IF(count(sketch) = 0, {endpoint_sketch}, hll_union(hll_union_agg(sketch), {endpoint_sketch}))",
    )


def _accumulate_sketches(rows: DataFrame) -> DataFrame:
    """Compute the running union of each site's sketches by period, and add the cardinality estimate as ``size``."""
    running_union = f"hll_union_agg(sketch) OVER (PARTITION BY {', '.join(_SITE)} ORDER BY period) AS sketch"
    return rows.selectExpr("* EXCEPT (sketch)", running_union).selectExpr(
        "*", "hll_sketch_estimate(sketch) AS size"
    )


def _checkpoint_states(states: DataFrame) -> DataFrame:
    """Checkpoint the states to Parquet, sorted by size within each partition.

    Large sketches of similar size mostly come from the same markets, so they compress well when stored together.
    """
    return as_parquet(states.sortWithinPartitions(*_GRAPH, "size"))


def _propagate_until_converged(core: DataFrame, precision: int) -> DataFrame:
    """Propagate sketches through the core until none grows, and return each state's ``sketch`` and ``size``."""
    edges = core.filter("source IS NOT NULL")
    states = summarize(
        _members(core), _STATE, sketch=f"hll_sketch_agg(member, {precision})"
    )
    states = states.join(
        summarize(edges, _STATE, back="min(struct(sender, source))").hint("merge"),
        _STATE,
        "left",
    )
    states = _checkpoint_states(
        _accumulate_sketches(states).selectExpr("*", "0L AS peak", "true AS changed")
    )
    while not states.filter("size > peak").isEmpty():
        states = _checkpoint_states(_spread(states, edges))
    return states.select(*_STATE, "sketch", "size")


def _spread(states: DataFrame, edges: DataFrame) -> DataFrame:
    """Run one iteration: merge each state with its changed sources, its site's earlier periods and its ``back`` state.

    The ``back`` pointer doubles its distance every iteration (pointer jumping), so a long chain converges in a
    logarithmic number of iterations.
    """
    jump_edges = states.filter("back IS NOT NULL").selectExpr(
        *_STATE, "back.*", "true AS is_jump"
    )
    all_edges = jump_edges.unionByName(edges.selectExpr("*", "false AS is_jump"))
    source_states = states.filter("changed") if jump_edges.isEmpty() else states
    incoming = summarize(
        _join_source_states(all_edges, source_states).filter("changed OR is_jump"),
        _STATE,
        sketch="hll_union_agg(sketch)",
        further="max(IF(is_jump, back, NULL))",
    )
    current = states.selectExpr(*_STATE, "sketch", "size AS before", "peak")
    back_expr = f"max(further) OVER (PARTITION BY {', '.join(_SITE)} ORDER BY period RANGE CURRENT ROW) AS back"
    merged = _accumulate_sketches(
        current.unionByName(incoming, allowMissingColumns=True).selectExpr(
            "*", back_expr
        )
    )
    convergence_exprs = "greatest(before, peak) AS peak", "size != before AS changed"
    return merged.filter("before IS NOT NULL").selectExpr(
        *_STATE, "sketch", "back", "size", *convergence_exprs
    )
