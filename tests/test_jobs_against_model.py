"""Test jobs that depend on row order, files or geometry against the row-by-row reference model."""

import math
from collections import Counter, defaultdict

from droveway.queries import geography, loads, runs, sites, streams
from tests.model import data, shapes, values
from tests.model import files as file_model
from tests.model import registry as registry_model
from tests.support import assert_rows, dicts

ACCEPTED_OUTCOMES = ("inserted", "existing")


def count_outcomes(rows) -> Counter:
    return Counter(row["outcome"] for row in rows)


def load_counts(rows) -> tuple[int, int, int]:
    counts = count_outcomes(rows)
    return (
        counts["inserted"],
        counts["existing"],
        counts.total() - counts["inserted"] - counts["existing"],
    )


def test_streaming_ingest(spark, data_dir):
    assert_rows(streams.stream_ingest_files(spark, data_dir), data.permits(data_dir))


def test_boundary_validation(spark, data_dir):
    boundaries = data.rows(data_dir, "boundaries")
    expected = [
        (shape["shape_id"], values.parse_integer(shape["adm2"]), shapes.verdict(shape))
        for shape in boundaries
    ]
    assert_rows(geography.check_boundaries(spark, data_dir), expected)


def test_projection(spark, data_dir):
    expected = [
        (shape["shape_id"], polygon_no, ring_no, point_no, *coords)
        for shape in shapes.usable(data.rows(data_dir, "boundaries"))
        for polygon_no, polygon in enumerate(shape["polygons"], 1)
        for ring_no, ring in enumerate(polygon, 1)
        for point_no, coords in enumerate(
            shapes.project(*shapes.points(ring).T).tolist(), 1
        )
    ]
    assert_rows(
        geography.project_boundaries(spark, data_dir), expected, tolerance=1e-11
    )


def test_centroids(spark, data_dir):
    assert_rows(
        geography.municipality_centroids(spark, data_dir),
        data.centroids(data_dir).values(),
    )


def test_enterprise_locations(spark, data_dir):
    admin_codes = {
        unit["admin_id"]: values.parse_integer(unit["code"])
        for unit in data.rows(data_dir, "admin_units")
    }
    polygons = [
        (shape["shape_id"], shape["adm2"], [shapes.points(ring) for ring in polygon])
        for shape in shapes.usable(data.rows(data_dir, "boundaries"))
        for polygon in shape["polygons"]
    ]

    def classify_location(site):
        if not all(
            coord is not None and math.isfinite(coord)
            for coord in (site["lon"], site["lat"])
        ):
            return None, None, "no_coordinates"
        for shape_id, adm2, polygon in polygons:
            if shapes.contains(polygon, site["lon"], site["lat"]):
                return (
                    shape_id,
                    adm2,
                    (
                        "inside"
                        if adm2 == admin_codes.get(site["adm2_id"])
                        else "elsewhere"
                    ),
                )
        return None, None, "unmapped"

    expected = [
        (site["enterprise_id"], *classify_location(site))
        for site in data.rows(data_dir, "enterprises")
    ]
    assert_rows(geography.enterprise_location_check(spark, data_dir), expected)


def test_haul_distances(spark, data_dir):
    admin_units = defaultdict(lambda: {"parent_id": None, "code": None})
    admin_units.update(
        {unit["admin_id"]: unit for unit in data.rows(data_dir, "admin_units")}
    )
    adm2_by_farm = {
        farm["farm_id"]: admin_units[farm["adm3_id"]]["parent_id"]
        for farm in data.rows(data_dir, "farms")
    }
    adm2_by_enterprise = {
        site["enterprise_id"]: site["adm2_id"]
        for site in data.rows(data_dir, "enterprises")
    }

    def get_unit_vector(movement, side):
        farm_id = movement[f"{side}_farm_id"]
        adm2_id = (
            adm2_by_enterprise.get(movement[f"{side}_enterprise_id"])
            if farm_id is None
            else adm2_by_farm.get(farm_id)
        )
        if centroid := data.centroids(data_dir).get(
            values.parse_integer(admin_units[adm2_id]["code"])
        ):
            lat = math.radians(centroid["lat"])
            lon = math.radians(centroid["lon"])
            return (
                math.cos(lat) * math.cos(lon),
                math.cos(lat) * math.sin(lon),
                math.sin(lat),
            )
        return None

    totals, hauls = Counter(), defaultdict(list)
    for movement in data.rows(data_dir, "movements"):
        group = (
            movement["move_date"] and movement["move_date"].year,
            movement["dest_type"],
        )
        totals[group] += 1
        endpoints = get_unit_vector(movement, "origin"), get_unit_vector(
            movement, "dest"
        )
        if all(endpoints):
            hauls[group].append(
                (
                    2 * 6371 * math.asin(math.dist(*endpoints) / 2),
                    values.heads(movement),
                )
            )

    def compute_metrics(trips):
        distances = [km for km, _ in trips]
        return (
            (sum(distances) / len(trips), max(distances), sum(map(math.prod, trips)))
            if trips
            else [None] * 3
        )

    expected = [
        (*group, total, len(hauls[group]), *compute_metrics(hauls[group]))
        for group, total in totals.items()
    ]
    assert_rows(geography.haul_distances(spark, data_dir), expected)


def test_enterprise_reconciliation(spark, data_dir):
    enriched = registry_model.enrich(
        data.rows(data_dir, "enterprise_feed"), data.directory(data_dir)
    )
    located = registry_model.locate(enriched, data.centroids(data_dir))
    located_ids = {row["first_row_id"] for row in located}
    with_reasons = [
        row | {"reason": "unlocated" if row["named"] else "unnamed"} for row in enriched
    ]
    assert_rows(sites.enrich_enterprises(spark, data_dir), enriched)
    assert_rows(sites.reconcile_enterprises(spark, data_dir), located)
    assert_rows(
        sites.dropped_enterprises(spark, data_dir),
        [row for row in with_reasons if row["first_row_id"] not in located_ids],
    )


def test_farm_upsert(spark, data_dir):
    registry = data.registry(data_dir)
    outcomes = registry.upsert_farms(data.rows(data_dir, "farm_feed"))
    assert_rows(sites.farm_upsert_outcomes(spark, data_dir), outcomes)
    assert_rows(sites.upsert_farms(spark, data_dir), registry.farm_rows())
    assert_rows(streams.stream_upsert_farms(spark, data_dir), registry.farm_rows())


def test_upsert_report(spark, data_dir):
    registry = data.registry(data_dir)
    groups = defaultdict(Counter)
    for entity, upsert in (
        ("farm", registry.upsert_farms),
        ("enterprise", registry.upsert_enterprises),
    ):
        for row in upsert(data.rows(data_dir, f"{entity}_feed")):
            groups[entity, row["source_file"]][row["outcome"]] += 1
    accepted_counts = {
        group: [groups[group][name] for name in ("created", "updated", "unchanged")]
        for group in groups
    }
    expected = [
        (*group, *counts, groups[group].total() - sum(counts))
        for group, counts in accepted_counts.items()
    ]
    assert_rows(sites.upsert_report(spark, data_dir), expected)


def test_movement_load(spark, data_dir):
    outcomes = data.registry(data_dir).load_movements(
        data.rows(data_dir, "movement_feed")
    )
    source_id = min(
        row["source_id"]
        for row in data.rows(data_dir, "data_sources")
        if row["source_name"] == "SIGMA"
    )
    records = [
        row
        | {
            "source_id": source_id,
            "herd": ";".join(
                f"{entry['label']}={entry['amount']}" for entry in row["herd"]
            ),
        }
        for row in outcomes
        if row["outcome"] == "inserted"
    ]
    assert_rows(loads.load_movements(spark, data_dir), outcomes)
    assert_rows(loads.movement_records(spark, data_dir), records)
    assert_rows(loads.load_summary(spark, data_dir), registry_model.summary(outcomes))


def test_rejected_movements(spark, data_dir):
    feed = data.rows(data_dir, "movement_feed")
    with_outcomes = (
        raw | {"outcome": row["outcome"]}
        for raw, row in zip(feed, data.registry(data_dir).load_movements(feed))
    )
    assert_rows(
        loads.rejected_movements(spark, data_dir),
        [row for row in with_outcomes if row["outcome"] not in ACCEPTED_OUTCOMES],
    )


def test_registry_load(spark, data_dir):
    registry = data.registry(data_dir)
    registry.upsert_farms(data.rows(data_dir, "farm_feed"))
    registry.upsert_enterprises(data.rows(data_dir, "enterprise_feed"))
    outcomes = registry.load_movements(data.rows(data_dir, "movement_feed"))
    assert_rows(loads.load_registry(spark, data_dir), registry_model.summary(outcomes))


def test_load_is_idempotent(spark, data_dir):
    registry = data.registry(data_dir)
    feed = data.rows(data_dir, "movement_feed")
    expected = []
    for run_no in (1, 2):
        outcomes = registry.load_movements(feed)
        for source_file in {row["source_file"] for row in feed}:
            counts = load_counts(
                row for row in outcomes if row["source_file"] == source_file
            )
            expected.append((run_no, source_file, *counts, len(registry.movements)))
    assert not count_outcomes(outcomes)["inserted"]
    assert_rows(loads.rerun_load(spark, data_dir), expected)


def test_resumed_load_matches_uninterrupted_load(spark, data_dir):
    registry = data.registry(data_dir)
    groups = defaultdict(list)
    registry.load_movements(data.rows(data_dir, "movement_feed"))
    for row in registry.movements:
        year = row["move_date"] and row["move_date"].year
        groups[year, row["species"], row["origin_type"], row["dest_type"]].append(row)
    expected = [
        (
            *group,
            len(rows),
            len({row["permit_id"] for row in rows}),
            sum(map(values.heads, rows)),
        )
        for group, rows in groups.items()
    ]
    assert_rows(loads.resume_interrupted_load(spark, data_dir), expected)


def test_retry_rejected_movements(spark, data_dir):
    registry = data.registry(data_dir)
    feed = data.rows(data_dir, "movement_feed")
    first_attempt = zip(feed, registry.load_movements(feed))
    rejected = [
        raw | {"first_outcome": row["outcome"]}
        for raw, row in first_attempt
        if row["outcome"] not in ACCEPTED_OUTCOMES
    ]
    registry.upsert_farms(data.rows(data_dir, "farm_feed"))
    registry.upsert_enterprises(data.rows(data_dir, "enterprise_feed"))
    assert_rows(
        loads.retry_rejected_movements(spark, data_dir),
        registry.load_movements(rejected),
    )


def run_reference_model(data_dir, permits, registry=None):
    return (registry or data.registry(data_dir)).run(
        permits, data.directory(data_dir), data.centroids(data_dir)
    )


def test_end_to_end_run(spark, data_dir):
    *_, outcomes = run_reference_model(data_dir, data.permits(data_dir))
    assert_rows(
        runs.permits_to_movements(spark, data_dir), registry_model.summary(outcomes)
    )


def test_every_permit_is_accounted_for(spark, data_dir):
    permits, outcomes = data.permits(data_dir), {}
    for row in permits:
        has_site_types = all(
            values.site_type(row[f"{side}_type"]) for side in ("origin", "dest")
        )
        outcome = (
            (3, "other_species")
            if file_model.is_traceable(row)
            else (2, "missing_id" if has_site_types else "missing_type")
        )
        outcomes[row["file_name"], row["record_no"]] = (*outcome, None)
    for first, *duplicates in file_model.versions(permits).values():
        outcomes[first["file_name"], first["record_no"]] = (3, "conflict", None)
        outcomes.update(
            {
                (row["file_name"], row["record_no"]): (3, "copy", first["record_no"])
                for row in duplicates
            }
        )
    for row in run_reference_model(data_dir, permits)[-1]:
        outcomes[row["file_name"], row["record_no"]] = (5, row["outcome"], None)
    expected = [
        (*key, values.text(row["permit_id"]), *outcome)
        for row, (key, outcome) in zip(permits, outcomes.items())
    ]
    assert_rows(runs.account_for_permits(spark, data_dir), expected)


def test_resumed_run(spark, data_dir):
    *_, outcomes = run_reference_model(data_dir, data.permits(data_dir))
    expected = [
        row | {"heads": values.heads(row)}
        for row in outcomes
        if row["outcome"] == "inserted"
    ]
    assert_rows(runs.resume_from_stage(spark, data_dir), expected)


def test_selected_stages(spark, data_dir):
    feeds = (
        data.rows(data_dir, f"{entity}_feed")
        for entity in ("farm", "enterprise", "movement")
    )
    farms, enterprises, movements = data.registry(data_dir).reconcile_and_load(
        *feeds, data.directory(data_dir), data.centroids(data_dir)
    )
    outcome_labels = {
        "created": "created",
        "updated": "matched",
        "unchanged": "matched",
    }
    counts = Counter(("movement", row["outcome"]) for row in movements)
    for entity, rows in (("farm", farms), ("enterprise", enterprises)):
        counts.update(
            (entity, outcome_labels.get(row["outcome"], "rejected")) for row in rows
        )
    assert_rows(
        runs.run_selected_stages(spark, data_dir),
        [(*key, count) for key, count in counts.items()],
    )


def test_yearly_runs(spark, data_dir):
    registry = data.registry(data_dir)
    permits = data.permits(data_dir)
    expected = []
    for year in sorted({permit["file_year"] for permit in permits}):
        year_permits = [permit for permit in permits if permit["file_year"] == year]
        farms, enterprises, movements = run_reference_model(
            data_dir, year_permits, registry
        )
        created_counts = (
            count_outcomes(farms)["created"],
            count_outcomes(enterprises)["created"],
        )
        expected.append((year, *created_counts, *load_counts(movements)))
    assert_rows(runs.yearly_incremental_runs(spark, data_dir), expected)


def test_streaming_run_matches_one_run_per_micro_batch(spark, data_dir):
    summary = streams.stream_permits_to_movements(spark, data_dir)
    batch_by_file = {row["source_file"]: row["batch_no"] for row in dicts(summary)}
    registry, expected = data.registry(data_dir), []
    assert set(batch_by_file.values()) == {0, 1}
    for batch_no in (0, 1):
        batch_permits = [
            row
            for row in data.permits(data_dir)
            if batch_by_file.get(row["file_name"], 0) == batch_no
        ]
        *_, outcomes = run_reference_model(data_dir, batch_permits, registry)
        expected += [
            row | {"batch_no": batch_no} for row in registry_model.summary(outcomes)
        ]
    assert_rows(summary, expected)
