"""Test approximate aggregations against exact results and ML models against held-out data."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from fractions import Fraction
from itertools import combinations
from string import ascii_lowercase

import numpy as np
import pytest

from droveway import schemas
from droveway.analytics.destination_type import predict_destination_type
from droveway.analytics.farm_segments import _TRADE_SHARE_CONDITIONS, segment_farms
from droveway.analytics.outflow_forecast import forecast_outflow
from droveway.analytics.similar_names import signatures, similar_names
from droveway.analytics.unusual_movements import score_movements
from droveway.queries import estimates, trial
from droveway.sources.tables import read_table, read_tables
from droveway.vocabulary import RAW_PERMIT_COLUMNS, SITE_TYPES
from tests import examples
from tests.model import data, graphs, values
from tests.support import assert_rows, dicts, table


def is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact) and (estimate == 0) == (
        exact == 0
    )


def test_column_profile(spark, data_dir):
    value_counts = defaultdict(Counter)
    for permit in data.rows(data_dir, "permits"):
        for name in RAW_PERMIT_COLUMNS:
            value_counts[permit["source_file"], name][permit[name]] += 1
    rows = dicts(estimates.profile_permit_columns(spark, data_dir))
    assert len(rows) == len(value_counts)
    for row in rows:
        counts = value_counts[row["source_file"], row["column_name"]]
        assert row["cells"] == counts.total()
        assert row["blank_cells"] == sum(
            n for value, n in counts.items() if values.text(value) is None
        )
        assert row["numeric_cells"] == sum(
            n for value, n in counts.items() if values.number(value) is not None
        )
        assert row["max_length"] == max(
            (len(value) for value in counts if value is not None), default=None
        )
        assert is_within_tolerance(
            row["distinct_values"],
            sum(values.text(value) is not None for value in counts),
        )


def test_supplier_counts(spark, data_dir):
    suppliers = defaultdict(list)
    for row in data.rows(data_dir, "movements"):
        if None not in (
            row["move_date"],
            row["dest_enterprise_id"],
            graphs.site(row, "origin"),
        ):
            for period in (str(row["move_date"].year), "all"):
                suppliers[row["dest_enterprise_id"], period].append(
                    graphs.site(row, "origin")
                )
    rows = estimates.approx_supplier_counts(spark, data_dir).collect()
    assert {row[:2]: row.movements for row in rows} == {
        key: len(sites) for key, sites in suppliers.items()
    }
    assert all(
        is_within_tolerance(row.suppliers, len(set(suppliers[row[:2]]))) for row in rows
    )


def test_lot_size_quantiles(spark, data_dir):
    lot_sizes = defaultdict(list)
    for row in data.rows(data_dir, "movements"):
        lot_sizes[row["origin_type"], row["dest_type"], row["species"]].append(
            values.heads(row)
        )
    rows = estimates.approx_lot_size_quantiles(spark, data_dir).collect()
    assert {row[:3]: row[3:5] for row in rows} == {
        key: (len(sizes), max(sizes)) for key, sizes in lot_sizes.items()
    }
    for row in rows:
        sizes, rank_error = sorted(lot_sizes[row[:3]]), 0.002 * row.movements + 1
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[5:]):
            assert estimate in sizes
            assert (
                bisect_left(sizes, estimate) + 1 - rank_error
                <= quantile * len(sizes)
                <= bisect_right(sizes, estimate) + rank_error
            )


def test_find_similar_names_matches_brute_force(spark):
    rng = random.Random(1)
    words = [
        "planta",
        "de",
        "la",
        "san",
        "jose",
        "josefa",
        "norte",
        "sur",
        "ltda",
        "a",
        "1",
    ]
    names = [" ".join(rng.choices(words, k=rng.randint(1, 6))) for _ in range(400)]
    long_text = "".join(rng.choices(ascii_lowercase, k=3000))
    names += [long_text[:size] for size in (*range(40, 100, 3), 2200, 3000)]
    sites = [
        {"enterprise_id": i, "adm2_id": 1, "site_name": f"¡{name.upper()}."}
        for i, name in enumerate(names)
    ]
    sites += [
        {"enterprise_id": -1, "site_name": names[0]},
        {"enterprise_id": -2, "adm2_id": 2, "site_name": names[0]},
    ]
    sites += [
        {"enterprise_id": -i, "adm2_id": 1, "site_name": name}
        for i, name in enumerate([None, "None"] * 2, 3)
    ]
    trigrams = [{name[i : i + 3] for i in range(len(name) - 2)} for name in names]
    pairs = [
        (i, j, len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(trigrams), 2)
        if a and b
    ]
    assert_rows(
        similar_names(table(spark, schemas.ENTERPRISES, sites)),
        [pair for pair in pairs if pair[2] >= 0.7],
    )


def test_signature_count_is_linear_for_long_names(spark):
    name_df = spark.sql(
        "SELECT 1 AS adm2_id, 1 AS name, CAST(sequence(1, 5000) AS ARRAY<STRING>) AS grams"
    )
    assert signatures(name_df, "right", Fraction(7, 10), long_from=65).count() == 1502


def test_destination_type_beats_majority_class_baseline(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(trial, "new_folder", lambda _: str(tmp_path))
    train_label_counts = Counter()
    held_out_labels = {}
    for row in data.rows(data_dir, "permits"):
        label = values.site_type(row["dest_type"])
        move_date = values.parse_date_parts(
            row["move_year"], row["move_month"], row["move_day"]
        )
        if label in SITE_TYPES and move_date and move_date.year < 2024:
            train_label_counts[label] += 1
        else:
            held_out_labels[row["row_id"]] = label if label in SITE_TYPES else None
    rows = estimates.predict_destination_type(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == list(held_out_labels.items())
    assert {row.predicted_type for row in rows} <= set(train_label_counts)
    majority_class = train_label_counts.most_common(1)[0][0]
    assert (
        np.mean(
            [
                (row.label == row.predicted_type) - (row.label == majority_class)
                for row in rows
                if row.label
            ]
        )
        > 0.45
    )
    is_correct = [row.label == row.predicted_type for row in rows if row.label]
    assert_rows(
        spark.read.parquet(str(tmp_path / "000001/accuracy")),
        [(len(is_correct), sum(is_correct) / len(is_correct))],
    )


def test_held_out_labels_do_not_influence_predictions(spark, small_data_dir):
    permits = read_table(spark, small_data_dir, "permits")
    relabelled = permits.selectExpr(
        "* EXCEPT (dest_type)",
        "IF(move_year = '2024', 'EMPRESA', dest_type) AS dest_type",
    )
    expected = dicts(predict_destination_type(permits))
    assert_rows(
        predict_destination_type(relabelled.repartition(5)).drop("label"), expected
    )


def test_identical_features_get_same_prediction_without_explode_or_aggregate(
    spark, capsys
):
    dest_types = {
        "7": ("PREDIO", "FARM"),
        "417": ("PLANTA DE BENEFICIO", "SLAUGHTERHOUSE"),
    }
    permits = examples.with_row_ids(
        *(
            examples.make_permit()
            | {
                "move_year": year,
                "dest_producer": code,
                "dest_type": dest_types[code][0],
            }
            for year in ("2023", "2024")
            for code in ["7"] * 10 + ["417"] * 30
        )
    )
    result = predict_destination_type(table(spark, schemas.PERMITS, permits))
    assert_rows(
        result,
        [
            (row["row_id"], *[dest_types[row["dest_producer"]][1]] * 2)
            for row in permits[40:]
        ],
    )
    result.explain()
    plan = capsys.readouterr().out
    assert "Generate" not in plan and "Aggregate" not in plan


def test_prediction_is_null_without_training_rows(spark):
    permits = table(
        spark, schemas.PERMITS, examples.with_row_ids(examples.make_permit())
    )
    assert_rows(predict_destination_type(permits), [(1, "COLLECTION_CENTER", None)])


def test_segments_are_compact_converged_and_deterministic(spark, data_dir):
    turnover = defaultdict(lambda: np.zeros(4))
    for row in data.rows(data_dir, "movements"):
        turnover[row["dest_farm_id"]][0] += values.heads(row)
        turnover[row["origin_farm_id"]][
            {"FARM": 1, "SLAUGHTERHOUSE": 2}.get(row["dest_type"], 3)
        ] += values.heads(row)
    result = estimates.segment_farms(spark, data_dir)
    shares = [
        (farm, *(heads / heads.sum()).tolist())
        for farm, heads in turnover.items()
        if farm and heads.any()
    ]
    assert_rows(result.drop("segment"), shares)

    rows = dicts(result)
    features = np.array(
        [[row[name] for name in _TRADE_SHARE_CONDITIONS] for row in rows]
    )
    segments = np.array([row["segment"] for row in rows])
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(4)]
    )
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segments
    ).mean() > 0.99
    assert ((features - centroids[segments]) ** 2).sum() < 0.5 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()
    assert_rows(estimates.segment_farms(spark, data_dir), rows)


def test_fewer_distinct_feature_vectors_than_segments(spark):
    movements = examples.movements((1, 2, None, 5), (3, 4, None, 1), (5, 6, None, 0))
    result = segment_farms(table(spark, schemas.MOVEMENTS, movements))
    assert_rows(result.select("farm_id", "segment"), [(1, 0), (2, 1), (3, 0), (4, 1)])


def forecast_error_vs_baseline(spark, data_dir) -> float:
    parent_ids = {
        unit["admin_id"]: unit["parent_id"]
        for unit in data.rows(data_dir, "admin_units")
    }
    farm_departments = {
        farm["farm_id"]: parent_ids.get(parent_ids.get(farm["adm3_id"]))
        for farm in data.rows(data_dir, "farms")
    }
    valid_rows = (
        row
        for row in data.rows(data_dir, "movements")
        if row["move_date"] and farm_departments.get(row["origin_farm_id"])
    )
    counts = Counter(
        (farm_departments[row["origin_farm_id"]], row["move_date"].replace(day=1))
        for row in valid_rows
    )
    first_year, *_, test_year = sorted(month.year for _, month in counts)
    monthly_mean = Counter()
    for (department, month), n in counts.items():
        if month.year < test_year:
            monthly_mean[department] += n / (12 * (test_year - first_year))
    rows = estimates.forecast_department_outflow(spark, data_dir).collect()
    expected_keys = [
        (department, date(test_year, month, 1))
        for department in monthly_mean
        for month in range(1, 13)
    ]
    assert {row[:2]: row.actual for row in rows} == {
        key: counts[key] for key in expected_keys
    }
    assert all(0 <= row.forecast < math.inf for row in rows)
    baseline_error = sum(abs(monthly_mean[row.adm1_id] - row.actual) for row in rows)
    return sum(abs(row.forecast - row.actual) for row in rows) / baseline_error


def test_forecast_beats_monthly_mean_baseline(spark, data_dir):
    assert forecast_error_vs_baseline(spark, data_dir) < 1


def test_forecast_beats_baseline_by_wider_margin_on_large_dataset(
    spark, large_data_dir
):
    assert forecast_error_vs_baseline(spark, large_data_dir) < 0.75


def test_forecast_has_no_test_year_leakage(spark, plain_data_dir):
    movements, *dimension_tables = read_tables(
        spark, plain_data_dir, "movements", "farms", "admin_units"
    )
    truncated_forecast = forecast_outflow(
        movements.filter("move_date < '2024-02-01'"), *dimension_tables
    )
    assert_rows(
        truncated_forecast.drop("actual"),
        dicts(forecast_outflow(movements, *dimension_tables)),
    )


@pytest.mark.parametrize(
    ("reason", "change"),
    [
        ("size", {"herd": [{"label": examples.CALVES_LABEL, "amount": 900}]}),
        ("herd_mix", {"herd": [{"label": "BULLS", "amount": 5}]}),
        ("partner", {"dest_enterprise_id": 9999}),
        ("season", {"move_date": date(2024, 12, 1)}),
    ],
)
def test_injected_anomaly_scores_highest_with_expected_reason(spark, reason, change):
    rng = random.Random(1)

    def make_typical_movement(farm_id):
        spring_date = date(2024, rng.randint(3, 5), 1)
        return (
            farm_id,
            9000 + farm_id + rng.randrange(2),
            spring_date,
            rng.randint(3, 9),
        )

    movements = examples.movements(
        *(make_typical_movement(farm_id) for farm_id in range(8) for _ in range(40))
    )
    movements[17] |= change
    top = max(
        dicts(score_movements(table(spark, schemas.MOVEMENTS, movements))),
        key=lambda row: row["score"],
    )
    assert (top["movement_id"], top["reason"]) == (movements[17]["movement_id"], reason)


def test_every_movement_gets_a_finite_score(spark, data_dir):
    rows = dicts(estimates.score_unusual_movements(spark, data_dir))
    movements = data.rows(data_dir, "movements")
    assert sorted(row["movement_id"] for row in rows) == [
        row["movement_id"] for row in movements
    ]
    assert all(math.isfinite(row["score"]) for row in rows)
