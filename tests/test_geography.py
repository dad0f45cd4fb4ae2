"""Test shape validation, centroid computation and enterprise geolocation."""

import json
import math
import random

import pytest

from droveway import schemas
from droveway.functions.geometry import edges
from droveway.operators import boundaries, enterprise_reconciliation
from droveway.sources.geojson import read_geojson_boundaries
from tests.examples import with_row_ids, ring, make_square, write_files
from tests.model import shapes
from tests.support import assert_rows, collect_column, table


def layer(*entries) -> list[dict]:
    return [
        {"shape_id": i, "adm2": adm2, "polygons": polygons}
        for i, (adm2, polygons) in enumerate(entries)
    ]


def verdicts(spark, rows):
    return collect_column(
        boundaries.check_shapes(table(spark, schemas.BOUNDARIES, rows)),
        "verdict",
        order="shape_id",
    )


def test_validate_shapes_classifies_each_defect(spark):
    valid_ring = make_square(0, 0)
    cases = [
        ("no_shape", None),
        ("no_shape", []),
        *(
            ("bad_ring", [[valid_ring], polygon])
            for polygon in (
                None,
                [],
                [None],
                [[]],
                [valid_ring[:-1]],
                [valid_ring, valid_ring[2:]],
            )
        ),
        *(
            ("bad_ring", [[ring((0, 0), (1, 0), (1, y))]])
            for y in (None, math.nan, math.inf)
        ),
        ("bad_ring", [[[*valid_ring[:2], None, *valid_ring[2:]]]]),
        ("crossing", [[ring((0, 0), (1, 1), (1, 0), (0, 1))]]),
        ("flat", [[ring((0, 0), (1, 1), (2, 2))]]),
        ("flat", [[valid_ring, ring((0, 0), (0, 0), (0, 0))]]),
        ("usable", [[valid_ring[::-1]]]),
        ("usable", [[ring((0, 0), (2, 0), (2, 2), (1, 0), (0, 2), (0, 2))]]),
    ]
    rows = layer(
        ("x", [[valid_ring]]), *(("05001.0", polygons) for _, polygons in cases)
    )
    assert verdicts(spark, rows) == ["no_code", *(verdict for verdict, _ in cases)]


def test_grid_index_finds_same_self_intersections_as_brute_force(spark):
    rng = random.Random(1)

    def make_circle_with_outlier(num_vertices):
        vertices = [
            (
                math.cos(math.tau * i / num_vertices),
                math.sin(math.tau * i / num_vertices),
            )
            for i in range(num_vertices)
        ]
        vertices[rng.randrange(num_vertices)] = (rng.uniform(-3, 3), rng.uniform(-3, 3))
        return ring(*vertices)

    rings = [make_circle_with_outlier(rng.choice([5, 30, 400])) for _ in range(100)]
    rings += [
        ring(*((rng.randrange(4), rng.randrange(4)) for _ in range(5)))
        for _ in range(200)
    ]
    rows = layer(*(("1", [[points]]) for points in rings))
    expected = [shapes.verdict(row) for row in rows]
    assert 50 < expected.count("crossing") < 250
    assert verdicts(spark, rows) == expected


@pytest.mark.parametrize("size", [2_000, 20_000])
def test_candidate_edge_pairs_stay_linear_with_outlier_vertex(spark, size):
    vertices = [
        (-75 + math.cos(math.tau * i / size) / 9, 4 + math.sin(math.tau * i / size) / 9)
        for i in range(size)
    ]
    vertices[size // 2] = (75, 4)
    rows = layer(("1", [[ring(*vertices)]]))
    shape_df = table(spark, schemas.BOUNDARIES, rows)
    rings = shape_df.selectExpr(
        "shape_id", "0 AS ring_no", f"{edges('polygons[0][0]')} AS edges"
    )
    assert boundaries.nearby_edges(rings).count() < 8 * size
    assert verdicts(spark, rows) == ["crossing"]


def test_oversized_shape_adds_one_candidate_per_point(spark):
    tiles = [(x / 10, y / 10) for x in range(30) for y in range(30)]
    rows = layer(
        *(("1", [[make_square(x, y)]]) for x, y in tiles),
        ("2", [[ring((0, 0), (1e6, 0), (1e6, 1e6))]]),
    )
    points = spark.createDataFrame(
        [(x + 0.04, y + 0.05) for x, y in tiles], ["lon", "lat"]
    )
    shapes_df = table(spark, schemas.BOUNDARIES, rows)
    baseline_count = boundaries.nearby_polygons(
        points, shapes_df.filter("adm2 = '1'")
    ).count()
    assert (
        boundaries.nearby_polygons(points, shapes_df).count()
        == baseline_count + len(tiles)
        < 8 * len(tiles)
    )
    assert_rows(
        boundaries.containing_shapes(points, shapes_df).select("shape_id"),
        [[i] for i in range(len(tiles))],
    )


def test_centroid_ignores_winding_duplicates_and_splitting_but_not_holes(spark):
    square = make_square(-73.0, 5.0)
    halves = ring((-73.0, 5.0), (-72.9, 5.0), (-72.9, 5.1)), ring(
        (-73.0, 5.0), (-73.0, 5.1), (-72.9, 5.1)
    )
    rows = layer(
        ("1", [[square]]),
        ("01", [[square]]),
        *(("2", [[half]]) for half in halves),
        (
            "3",
            [
                [square[::-1], make_square(-72.99, 5.01, 0.04)],
                [make_square(-75.0, 4.0)],
            ],
        ),
        ("4", None),
    )
    result = boundaries.municipality_centroids(table(spark, schemas.BOUNDARIES, rows))
    assert_rows(result, shapes.centroids(rows).values())
    single, split, _ = sorted(result.collect())
    assert (single.shapes, split.shapes) == (1, 2)
    assert split[2:] == pytest.approx(single[2:], rel=1e-9)
    assert single[2:] == pytest.approx((122.7, 5.05, -72.95), rel=1e-3)


@pytest.mark.parametrize("feature_per_line", [False, True])
def test_boundaries_are_read_from_geojson(spark, tmp_path, feature_per_line):
    shell = [[point["x"], point["y"], 0] for point in make_square(-75, 4)]
    geometries = [
        {"type": "Polygon", "coordinates": [shell]},
        {"type": "MultiPolygon", "coordinates": [[shell]] * 2},
    ]
    features = [
        {"properties": {"COD_MPIO": i}, "geometry": shape}
        for i, shape in enumerate([*geometries, None])
    ]
    collection = json.dumps({"features": features}, indent=1)
    path = write_files(
        tmp_path,
        {
            "layer": (
                "\n".join(map(json.dumps, features)) if feature_per_line else collection
            )
        },
    )
    result = read_geojson_boundaries(spark, path, feature_per_line=feature_per_line)
    assert result.schema.simpleString() == schemas.BOUNDARIES.simpleString()
    assert collect_column(result, "polygons", order="adm2") == [
        [[make_square(-75, 4)]],
        [[make_square(-75, 4)]] * 2,
        None,
    ]
    with pytest.raises(ValueError, match="municipality code"):
        read_geojson_boundaries(
            spark, path, adm2_property="other", feature_per_line=feature_per_line
        )


def test_point_in_polygon_excludes_holes(spark):
    rows = layer(
        ("1", [[make_square(0, 0, 9), make_square(3, 3, 3)]]),
        ("2", [[make_square(4, 4, 1)], [make_square(-1, -1, 2)]]),
    )
    points = spark.createDataFrame(
        [(0.5, 0.5), (3.5, 3.5), (4.5, 4.5), (-0.5, 0.0), (1e300, 0.0)], ["lon", "lat"]
    )
    result = boundaries.containing_shapes(
        points, boundaries.usable_shapes(table(spark, schemas.BOUNDARIES, rows))
    )
    assert_rows(result, [(0.5, 0.5, 0, 1), (4.5, 4.5, 1, 2), (-0.5, 0.0, 1, 2)])


def test_enterprises_are_located_by_directory_centroid_or_neighbour(spark):
    directory_rows = [
        ("CATTLE_FAIR", "1", "9", "Fair", 1.0, 1.5),
        ("SLAUGHTERHOUSE", "2", "9", "---INACTIVA---", 2.0, 2.5),
        ("COLLECTION_CENTER", "3", "9", "---", 3.0, 3.5),
        ("CATTLE_FAIR", "4", "9", "Borrows both", 4.0, None),
        ("CATTLE_FAIR", "5", "8", "Borrows one", 5.0, None),
        ("CATTLE_FAIR", "6", None, "Nowhere", None, None),
        ("CATTLE_FAIR", "7", None, "No municipality", 7.0, 7.5),
    ]
    directory = spark.createDataFrame(
        [
            (site_type, i, unit_id, *rest)
            for i, (site_type, unit_id, _, *rest) in enumerate(directory_rows)
        ],
        "site_type string, record_no long, unit_id string, site_name string, lat double, lon double",
    )
    unmatched_row = ("ENTERPRISE", "1", "9")
    mentions = with_row_ids(
        *(
            dict(zip(("site_type", "unit_id", "adm2"), row))
            for row in [*directory_rows, unmatched_row]
        )
    )
    centroids = spark.createDataFrame(
        [(8, 80.0, 85.0)], "adm2 long, lat double, lon double"
    )
    enriched = enterprise_reconciliation.enrich_mentions(
        table(spark, schemas.ENTERPRISE_FEED, mentions), directory
    )
    located = enterprise_reconciliation.fill_coordinates(enriched, centroids)
    assert_rows(
        enterprise_reconciliation.usable(located).select(
            "unit_id", "lat", "lon", "located_by"
        ),
        [
            ("1", 1.0, 1.5, "directory"),
            ("2", 2.0, 2.5, "directory"),
            ("7", 7.0, 7.5, "directory"),
        ]
        + [("4", 2.0, 2.5, "neighbour"), ("5", 5.0, 85.0, "centroid")],
    )
    dropped = enterprise_reconciliation.dropped(located).select(
        "first_row_id", "reason"
    )
    assert_rows(dropped, [(3, "unnamed"), (6, "unlocated"), (8, "unnamed")])
