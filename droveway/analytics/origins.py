"""Trace slaughtered animals to their municipality of origin, through intermediaries such as fairs and centres.

Animals are not tagged, so an enterprise's outflow is assumed to have the same municipality shares as its inflow for
the year. The shares are then the solution of a sparse linear system over the edges between enterprises. Chains and
tight cycles, which converge slowly, are first eliminated by exact substitution; the rest is solved iteratively.
"""

from pyspark.sql import DataFrame

from droveway.analytics.flows import with_heads
from droveway.analytics.places import farm_places
from droveway.frames.grouping import summarize
from droveway.frames.joins import checkpoint_and_size, lookup
from droveway.frames.scratch import as_parquet, checkpoint, checkpoint_and_measure
from droveway.functions.livestock import site_id_for_side, sum_of_heads

_SITE = ["move_year", "site"]
_VIA = ["move_year", "via"]

# A sender with at most this many upstream senders is replaced by its sources, which adds few edges. So is
# one that receives more than this share from other senders, regardless of their number.
_NARROW, _MOSTLY_SECOND_HAND = 4, 0.8
_STEPS_PER_CHECKPOINT = 6


def slaughter_origins(
    movements: DataFrame,
    farms: DataFrame,
    admin_units: DataFrame,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Return total and directly supplied head counts per year, slaughterhouse and municipality of origin.

    The municipality is null for farms that have none and for enterprises that are unreachable from any farm.
    Iteration stops when no new origin appears and the largest untraced share is at most ``tolerance`` times
    the smallest traced share. This bounds the relative error of every share.
    """
    inflows = checkpoint(_lots(movements, farms, admin_units))
    senders = inflows.filter("via IS NOT NULL").select(_VIA).distinct().toDF(*_SITE)
    arrivals = lookup(inflows, senders, _SITE, "left_semi").selectExpr(
        *_SITE, "via", "adm2_id", "heads AS share"
    )
    origin_shares = _solve_origin_shares(
        _compress_supply_chains(
            _resolve_untraceable_senders(as_parquet(arrivals), senders)
        ),
        tolerance,
    )

    intake = inflows.filter("slaughterhouse IS NOT NULL")
    indirect_intake = lookup(
        intake.drop("adm2_id"),
        origin_shares.toDF(*_VIA, "adm2_id", "share"),
        _VIA,
        "inner",
    )
    return summarize(
        intake.filter("via IS NULL")
        .selectExpr("*", "1D AS share")
        .unionByName(indirect_intake),
        ["move_year", "slaughterhouse AS enterprise_id", "adm2_id"],
        heads="sum(heads * share)",
        direct_heads=sum_of_heads("direct_heads"),
    ).filter("heads > 0")


def _lots(movements: DataFrame, farms: DataFrame, admin_units: DataFrame) -> DataFrame:
    """Sum ``heads`` per year, ``site`` and source: an enterprise (``via``) or a municipality's farms (``adm2_id``)."""
    origin = site_id_for_side("origin")
    dest = site_id_for_side("dest")
    valid_movements = with_heads(movements).filter(
        f"move_date IS NOT NULL AND {origin} != {dest} AND heads > 0"
    )
    farm_municipalities = farm_places(farms, admin_units).selectExpr(
        "farm_id AS origin_farm_id", "adm2_id"
    )
    return summarize(
        lookup(
            valid_movements,
            farm_municipalities,
            ["origin_farm_id"],
            unique="movement_id",
        ),
        [
            "year(move_date) AS move_year",
            f"{dest} AS site",
            "IF(dest_type = 'SLAUGHTERHOUSE', dest_enterprise_id, NULL) AS slaughterhouse",
            "IF(origin_farm_id IS NULL, origin_enterprise_id, NULL) AS via",
            "adm2_id",
        ],
        heads="sum(double(heads))",
        direct_heads=sum_of_heads("IF(origin_farm_id IS NULL, 0, heads)"),
    )


def _resolve_untraceable_senders(arrivals: DataFrame, senders: DataFrame) -> DataFrame:
    """Replace the arrivals of each sender that is unreachable from any farm with a single unknown-origin row.

    Uses pointer jumping: besides its direct senders, each site checks one upstream site (``far``) whose distance
    doubles with every iteration.
    """
    sources = summarize(
        arrivals, _SITE, far="min(via)", has_farms="bool_or(via IS NULL)"
    )
    unreached = senders.join(sources, _SITE, "left").filter("has_farms IS NOT TRUE")
    unreached = as_parquet(unreached.selectExpr(*_SITE, "coalesce(far, site) AS far"))
    previous_count = None
    unreached_count = unreached.count()
    while unreached_count not in (0, previous_count):
        unreached_senders = unreached.select(_SITE).toDF(*_VIA)
        from_reached = lookup(
            arrivals.filter("via IS NOT NULL"), unreached_senders, _VIA, "left_anti"
        )
        pointers = lookup(
            unreached,
            unreached.toDF("move_year", "far", "further"),
            ["move_year", "far"],
            "inner",
        )
        unreached = as_parquet(
            pointers.join(from_reached, _SITE, "left_anti").selectExpr(
                *_SITE, "further AS far"
            )
        )
        previous_count = unreached_count
        unreached_count = unreached.count()
    unknown_origins = unreached.selectExpr(*_SITE, "1D AS share")
    return lookup(arrivals, unreached, _SITE, "left_anti").unionByName(
        unknown_origins, allowMissingColumns=True
    )


def _compress_supply_chains(arrivals: DataFrame) -> DataFrame:
    """Return each sender's shares by source, replacing slow-converging senders with their own sources.

    Each iteration halves the chain lengths, until little indirect supply flows through such senders. Self-loops
    can be dropped because they have the same origin shares as the site itself.
    """
    source_keys = [*_SITE, "via", "adm2_id"]
    while True:
        merged = summarize(
            arrivals.filter("NOT via <=> site"), source_keys, share="sum(share)"
        )
        is_slow = f"count(via) <= {_NARROW} OR sum(IF(via IS NULL, 0, share)) > {_MOSTLY_SECOND_HAND} * sum(share)"
        totals = summarize(merged, _SITE, total="sum(share)", slow=is_slow)
        shares = as_parquet(
            lookup(merged, totals, _SITE).selectExpr(
                *source_keys, "share / total AS share", "slow"
            )
        )
        sources = shares.filter("slow").toDF(
            *_VIA, "next_via", "next_adm2_id", "next_share", "replaced"
        )
        edges = lookup(shares.filter("via IS NOT NULL"), sources, _VIA)
        indirect_shares = summarize(
            edges.filter("next_via IS NOT NULL"), _SITE, share="sum(share * next_share)"
        )
        if indirect_shares.filter("share > 0.25").isEmpty():
            return shares
        compressed_edges = edges.selectExpr(
            *_SITE,
            "IF(replaced, next_via, via)",
            "next_adm2_id",
            "share * coalesce(next_share, 1)",
            "slow",
        )
        arrivals = shares.filter("via IS NULL").union(compressed_edges)


def _solve_origin_shares(shares: DataFrame, tolerance: float) -> DataFrame:
    """Solve for each sender's ``share`` by ``adm2_id``: direct farm supply plus its senders' weighted shares.

    The residual share that is not yet ``traced`` is propagated like any other and decays with every iteration.
    """
    group_keys = [*_SITE, "adm2_id", "traced"]
    from_farms = shares.filter("via IS NULL").selectExpr(
        *group_keys[:-1], "true AS traced", "share"
    )
    edges, edge_bytes = checkpoint_and_size(
        shares.filter("via IS NOT NULL").selectExpr(*_SITE, "via", "share AS weight")
    )

    def propagate_shares(estimates: DataFrame) -> DataFrame:
        sender_shares = estimates.selectExpr(
            "move_year", "site AS via", "adm2_id", "traced", "share"
        )
        propagated = lookup(sender_shares, edges, _VIA, "inner", table_bytes=edge_bytes)
        return from_farms.union(propagated.selectExpr(*group_keys, "share * weight"))

    estimates, previous_count = (
        from_farms.union(edges.selectExpr(*_SITE, "NULL", "false", "weight")),
        None,
    )
    while True:
        for _ in range(_STEPS_PER_CHECKPOINT):
            estimates = summarize(
                propagate_shares(estimates), group_keys, share="sum(share)"
            )
        residual_check = (
            f"max(IF(traced, 0, share)) > {tolerance}D * min(IF(traced, share, 1))"
        )
        estimates, traced_count, exceeds_tolerance = checkpoint_and_measure(
            estimates.filter("share > 1e-300"), "count_if(traced)", residual_check
        )
        if traced_count == previous_count and not exceeds_tolerance:
            return estimates.filter("traced").drop("traced")
        previous_count = traced_count
