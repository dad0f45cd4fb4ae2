"""Direct and indirect supplier analytics for enterprises."""

from pyspark.sql import DataFrame

from droveway.analytics.flows import with_heads
from droveway.frames.grouping import summarize
from droveway.frames.joins import lookup
from droveway.frames.scratch import checkpoint
from droveway.functions.livestock import site_id_for_side, sum_of_heads

# 2**14 registers give an HLL sketch a standard error of 0.8 percent; small sets are counted almost exactly.
SKETCH_BITS = 14


def top_supplier_farms(movements: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each enterprise's ``top_n`` supplier farms by head count, with their share of its intake from farms."""
    supplier_totals = summarize(
        with_heads(movements).filter(
            "origin_farm_id IS NOT NULL AND dest_enterprise_id IS NOT NULL"
        ),
        ["dest_enterprise_id AS enterprise_id", "origin_farm_id AS farm_id"],
        movements="count(*)",
        heads=sum_of_heads(),
    )
    enterprise_totals = summarize(
        supplier_totals, ["enterprise_id"], received=sum_of_heads()
    )
    # Spark also applies the rank limit before the shuffle, so a skewed slaughterhouse shuffles `top_n` rows per task.
    rank = "row_number() OVER (PARTITION BY enterprise_id ORDER BY heads DESC, farm_id) AS supplier_rank"
    return (
        supplier_totals.selectExpr("*", rank)
        .filter(f"supplier_rank <= {top_n}")
        .join(enterprise_totals, "enterprise_id")
        .selectExpr(
            "enterprise_id",
            "supplier_rank",
            "farm_id",
            "movements",
            "heads",
            "try_divide(heads, received) AS share",
        )
    )


def indirect_suppliers(movements: DataFrame, lookback_days: int = 365) -> DataFrame:
    """Return farms that supplied another farm at most ``lookback_days`` before it supplied a slaughterhouse."""
    from_farms = with_heads(movements).filter(
        "move_date IS NOT NULL AND origin_farm_id IS NOT NULL"
    )
    deliveries = (
        from_farms.filter(
            "dest_enterprise_id IS NOT NULL AND dest_type = 'SLAUGHTERHOUSE'"
        )
        .selectExpr(
            "origin_farm_id AS via",
            "dest_enterprise_id AS enterprise_id",
            "unix_date(move_date) AS day",
        )
        .distinct()
    )
    # Merge overlapping lookback periods, so that a transfer matches each slaughterhouse at most once.
    window = "OVER (PARTITION BY via, enterprise_id ORDER BY day)"
    sessionized = deliveries.selectExpr(
        "*", f"day - lag(day) {window} > {lookback_days} AS after_gap"
    ).selectExpr("*", f"count_if(after_gap) {window} AS spell")
    periods = checkpoint(
        summarize(
            sessionized,
            ["via", "enterprise_id", "spell"],
            first_day=f"min(day) - {lookback_days}",
            last_day="max(day)",
        )
    )
    transfers = summarize(
        from_farms.filter("origin_farm_id != dest_farm_id"),
        [
            "origin_farm_id AS farm_id",
            "dest_farm_id AS via",
            "unix_date(move_date) AS day",
        ],
        heads=sum_of_heads(),
    )
    # Bin the range join by date, so that a dealer's transfer is only compared with the periods near its own day.
    to_bin = f"floor({{}} / {lookback_days + 1})".format
    binned_periods = periods.selectExpr(
        "*", f"explode(sequence({to_bin('first_day')}, {to_bin('last_day')})) AS span"
    )
    candidates = lookup(
        transfers.selectExpr("*", f"{to_bin('day')} AS span"),
        binned_periods,
        ["via", "span"],
        "inner",
    )
    supplier_totals = summarize(
        candidates.filter("day BETWEEN first_day AND last_day"),
        ["enterprise_id", "farm_id"],
        via_farms="count(DISTINCT via)",
        heads=sum_of_heads(),
    )
    direct_suppliers = periods.filter("spell = 0").selectExpr(
        "enterprise_id", "via AS farm_id", "true AS also_direct"
    )
    return supplier_totals.join(
        direct_suppliers, ["enterprise_id", "farm_id"], "left"
    ).fillna({"also_direct": False})


def supplier_counts(movements: DataFrame) -> DataFrame:
    """Count inbound movements and approximate distinct suppliers per enterprise, for each year and for ``all``.

    HLL sketches use at most 8 kB regardless of cardinality, and the yearly sketches are merged into the total.
    """
    arrivals = movements.selectExpr(
        "dest_enterprise_id AS enterprise_id",
        "string(year(move_date)) AS year",
        f"{site_id_for_side('origin')} AS site",
    ).dropna()
    yearly = summarize(
        arrivals,
        ["enterprise_id", "year"],
        movements="count(*)",
        sketch=f"hll_sketch_agg(site, {SKETCH_BITS})",
    )
    return summarize(
        yearly.selectExpr("*", "explode(array(year, 'all')) AS period"),
        ["enterprise_id", "period"],
        movements="sum(movements)",
        suppliers="hll_sketch_estimate(hll_union_agg(sketch))",
    )
