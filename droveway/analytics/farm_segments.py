"""Cluster farms by trading pattern to distinguish breeders, fatteners and dealers."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from droveway.analytics.flows import with_heads
from droveway.frames.grouping import summarize
from droveway.frames.scratch import checkpoint_and_measure
from droveway.functions.livestock import both_sides

# SQL predicates selecting the movements that count towards each share of a farm's turnover.
_TRADE_SHARE_CONDITIONS = {
    "share_received": "side = 'dest'",
    "share_to_farms": "side = 'origin' AND dest_type = 'FARM'",
    "share_to_slaughter": "side = 'origin' AND dest_type = 'SLAUGHTERHOUSE'",
    "share_to_other": "side = 'origin' AND dest_type NOT IN ('FARM', 'SLAUGHTERHOUSE')",
}

_FARMS_PER_TASK = 100_000


def trade_shares(movements: DataFrame) -> DataFrame:
    """Split each farm's turnover (animals received and sent) into four shares that sum to 1."""
    sides = (
        with_heads(movements)
        .filter("heads > 0")
        .selectExpr(
            "dest_type", "double(heads) AS heads", both_sides(farm_id="{side}_farm_id")
        )
    )
    shares = {
        name: f"sum(IF({condition}, heads, 0)) / sum(heads)"
        for name, condition in _TRADE_SHARE_CONDITIONS.items()
    }
    return summarize(sides.filter("farm_id IS NOT NULL"), ["farm_id"], **shares)


def segment_farms(movements: DataFrame, segments: int = 4, seed: int = 7) -> DataFrame:
    """Return each farm's trade shares and k-means ``segment``, numbered by ascending centroid ``share_received``."""
    farms, farm_count = checkpoint_and_measure(trade_shares(movements), "count(*)")
    if not farm_count:
        return farms.selectExpr("*", "0 AS segment")
    # K-means initialization samples by row position, so reproducibility requires fixed partitioning and row order.
    sorted_farms = farms.repartition(
        max(farm_count // _FARMS_PER_TASK, 4), "farm_id"
    ).sortWithinPartitions("farm_id")
    features = sorted_farms.select(
        array_to_vector(F.array(*_TRADE_SHARE_CONDITIONS)).alias("features")
    )
    model = KMeans(k=segments, seed=seed, maxIter=100, tol=1e-3).fit(features)
    distances = ", ".join(
        " + ".join(
            f"pow({name} - {coordinate}D, 2)"
            for name, coordinate in zip(_TRADE_SHARE_CONDITIONS, centroid)
        )
        for centroid in sorted(centroid.tolist() for centroid in model.clusterCenters())
    )
    nearest_centroid = (
        f"int(array_position(array({distances}), array_min(array({distances})))) - 1"
    )
    return farms.selectExpr("*", f"{nearest_centroid} AS segment")
