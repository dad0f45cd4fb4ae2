"""Forecast each department's monthly movements from farms, to help detect incomplete data deliveries.

A forecast is the product of the department's monthly mean, the national growth factor and the department's seasonal
factor. Seasonality is a sum of annual harmonics. Counts are noisy in small departments, so each harmonic is shrunk
according to its signal-to-noise ratio, with the signal variance estimated across all departments.
"""

from pyspark.sql import DataFrame

from droveway.analytics.places import farm_places
from droveway.frames.grouping import summarize
from droveway.frames.joins import sort_merge_join
from droveway.frames.scratch import checkpoint_and_measure

_SEASONAL_HARMONICS = 5


def forecast_outflow(
    movements: DataFrame, farms: DataFrame, admin_units: DataFrame
) -> DataFrame:
    """Return the latest year's ``actual`` count per department and month, with a ``forecast`` from earlier years."""
    departures = summarize(
        movements.filter("move_date IS NOT NULL AND origin_farm_id IS NOT NULL"),
        [
            "origin_farm_id AS farm_id",
            "year(move_date) AS year",
            "month(move_date) AS month",
        ],
        n="count(*)",
    )
    with_department = sort_merge_join(
        departures,
        farm_places(farms, admin_units).filter("adm1_id IS NOT NULL"),
        ["farm_id"],
    )
    counts, first_year, test_year = checkpoint_and_measure(
        summarize(with_department, ["adm1_id", "year", "month"], n="sum(n)"),
        "coalesce(min(year), 1)",
        "coalesce(max(year), 1)",
    )
    training = counts.filter(f"year < {test_year}")
    num_years = max(test_year - first_year, 1)
    level = f"total / {12 * num_years} * {_estimate_growth_factor(training, first_year, num_years)}D"
    actual = counts.filter(f"year = {test_year}")
    return (
        _seasons(training)
        .join(actual, ["adm1_id", "month"], "left")
        .selectExpr(
            "adm1_id",
            f"make_date({test_year}, month, 1) AS month_start",
            "coalesce(n, 0) AS actual",
            f"{level} * greatest(season, 0) AS forecast",
        )
    )


def _seasons(training: DataFrame) -> DataFrame:
    """Return the ``season`` factor per department and calendar month, with the department's ``total`` count."""
    angle = "2 * pi() * wave * month / 12"
    harmonics = summarize(
        training.selectExpr(
            "*", f"explode(sequence(1, {_SEASONAL_HARMONICS})) AS wave"
        ),
        ["adm1_id", "wave"],
        total="sum(n)",
        a=f"2 * sum(n * cos({angle})) / sum(n)",
        b=f"2 * sum(n * sin({angle})) / sum(n)",
    )
    # Poisson counts give each coefficient a variance of 2 / total. Any excess variance is treated as signal.
    window = "OVER (PARTITION BY wave)"
    signal = f"greatest(sum(total * (a * a + b * b) / 2 - 2) {window} / sum(total) {window}, 0) AS signal"
    return summarize(
        harmonics.selectExpr("*", signal).selectExpr(
            "*", "explode(sequence(1, 12)) AS month"
        ),
        ["adm1_id", "month", "total"],
        season=f"1 + sum(signal / (signal + 2 / total) * (a * cos({angle}) + b * sin({angle})))",
    )


def _estimate_growth_factor(
    training: DataFrame, first_year: int, num_years: int
) -> float:
    """Estimate the ratio of next year's total to the yearly mean from a linear trend in the national totals."""
    if num_years < 2:
        return 1.0
    mean_year = first_year + (num_years - 1) / 2
    year_variance = (num_years**2 - 1) / 12
    slope, total = training.selectExpr(
        f"sum(n * (year - {mean_year}D)) / sum(n) / {year_variance}D", "sum(n)"
    ).first()
    shrinkage_factor = slope**2 / (slope**2 + 1 / (total * year_variance))
    return min(max(1 + shrinkage_factor * slope * (num_years + 1) / 2, 0.5), 2.0)
