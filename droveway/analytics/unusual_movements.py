"""Anomaly scores for movements, relative to each sender's other movements.

Each aspect (size, herd mix, partner and season) is a categorical feature: the lot size bucket, the animal classes,
the destination and the month. A movement's surprisal for an aspect is the negative log frequency of its category
among the sender's other movements. Frequencies are smoothed with a prior from the sender's peer group (all sites
of the same type), so a sender's first movement is anomalous only if it is also rare for that group.
"""

from pyspark.sql import DataFrame

from droveway.frames.grouping import summarize
from droveway.frames.joins import checkpoint_and_lookup, lookup
from droveway.frames.scratch import checkpoint, checkpoint_and_measure
from droveway.functions.livestock import site_id_for_side, total_heads

ASPECTS = ("size", "herd_mix", "partner", "season")

# Total weight of one movement per aspect. Integer weights make sums independent of aggregation order.
_FIXED_POINT_SCALE = 1_000_000

# The peer group prior has the same weight as five of the sender's own movements.
_PEER_PRIOR_WEIGHT = 5 * _FIXED_POINT_SCALE


def score_movements(movements: DataFrame) -> DataFrame:
    """Return each movement's surprisal z-score per aspect, the highest as ``score`` and its aspect as ``reason``."""
    surprisal_df, *moments = checkpoint_and_measure(
        _surprises(_traits(movements)),
        *(
            f"round(coalesce({moment}({aspect}), 0D), 6)"
            for aspect in ASPECTS
            for moment in ("avg", "stddev_pop")
        ),
    )
    z_scores = (
        f"coalesce(try_divide({aspect} - {mean}D, {stddev}D), 0D) AS {aspect}_score"
        for aspect, mean, stddev in zip(ASPECTS, moments[::2], moments[1::2])
    )
    reason_structs = ", ".join(
        f"struct({aspect}_score AS score, '{aspect}' AS reason)" for aspect in ASPECTS
    )
    return (
        surprisal_df.selectExpr("movement_id", *z_scores)
        .selectExpr("*", f"greatest({reason_structs}) AS worst")
        .selectExpr(
            "movement_id", "worst.*", *(f"{aspect}_score" for aspect in ASPECTS)
        )
    )


def _traits(movements: DataFrame) -> DataFrame:
    """Return one row per movement, aspect and category.

    Only the herd mix spans several categories, weighted by head count. Peer groups, senders and categories are
    hashed to integers to keep the exploded rows small.
    """
    attributes_df = movements.selectExpr(
        "movement_id",
        "xxhash64(origin_type) AS peers",
        f"xxhash64(origin_type, {site_id_for_side('origin')}) AS sender",
        f"{site_id_for_side('dest')} AS partner",
        "move_date",
        "filter(herd, entry -> entry.amount > 0) AS herd",
    ).selectExpr("*", f"{total_heads()} AS heads")

    def build_feature(aspect: str, value: str, share: str = "1") -> str:
        index = ASPECTS.index(aspect)
        return f"""struct({index} AS aspect, xxhash64(peers, {index}, {value}) AS category,
                          bigint({_FIXED_POINT_SCALE} * {share}) AS weight)"""

    herd_features = f"transform(herd, entry -> {build_feature('herd_mix', 'entry.label', '(entry.amount / heads)')})"
    scalar_features = [
        build_feature("size", "floor(log2(heads))"),
        build_feature("partner", "partner"),
        build_feature("season", "month(move_date)"),
    ]
    return attributes_df.selectExpr(
        "movement_id",
        "peers",
        "sender",
        f"inline(concat(array({', '.join(scalar_features)}), {herd_features}))",
    )


def _surprises(features_df: DataFrame) -> DataFrame:
    """Return one row per movement with its surprisal for each aspect."""
    sender_counts_df = checkpoint(
        summarize(
            features_df, ["peers", "sender", "aspect", "category"], own="sum(weight)"
        )
    )
    sender_totals_df = summarize(
        sender_counts_df.filter(f"aspect = {ASPECTS.index('size')}"),
        ["peers", "sender"],
        own_total="sum(own)",
    )
    stats_df = lookup(sender_counts_df, sender_totals_df.drop("peers"), ["sender"])
    stats_df = lookup(
        stats_df,
        summarize(sender_counts_df, ["category"], peer="sum(own)"),
        ["category"],
    )
    stats_df = checkpoint_and_lookup(
        stats_df,
        summarize(sender_totals_df, ["peers"], peer_total="sum(own_total)"),
        ["peers"],
    )

    # Leave-one-out: exclude the movement from every count so that an outlier cannot inflate its own likelihood.
    peer_prior = f"(peer - weight + {_FIXED_POINT_SCALE} / 2) / peer_total"
    likelihood = f"(own - weight + {_PEER_PRIOR_WEIGHT} * {peer_prior}) / (own_total - {_FIXED_POINT_SCALE} + {_PEER_PRIOR_WEIGHT})"
    scored_df = lookup(
        features_df, stats_df.drop("peers", "aspect"), ["sender", "category"]
    ).selectExpr(
        "movement_id", "aspect", f"bigint(-weight * ln({likelihood})) AS surprise"
    )
    aspect_totals = {
        aspect: f"sum(IF(aspect = {index}, surprise, 0)) / {_FIXED_POINT_SCALE}"
        for index, aspect in enumerate(ASPECTS)
    }
    return summarize(scored_df, ["movement_id"], **aspect_totals)
