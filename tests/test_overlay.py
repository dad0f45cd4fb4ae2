"""Polygon union, topology validation and reprojection of boundary layers."""

import json
import math
import random
from itertools import product

import pytest

from droveway import schemas
from droveway.functions.geometry import edges
from droveway.operators import boundaries
from droveway.queries import geography
from droveway.shapes import grid
from droveway.sources.geojson import read_geojson_boundaries, write_geojson
from tests.examples import ring, make_square, write_files
from tests.model import data, graphs, shapes
from tests.support import assert_rows, dicts, table
from tests.test_geography import layer


def make_ring(*vertices: tuple[float, float]) -> list[dict]:
    """Build a ring from offsets, in hundredths of a degree, from a point in Colombia."""
    return ring(
        *((round(-74 + x / 100, 9), round(5 + y / 100, 9)) for x, y in vertices)
    )


def make_box(x: float, y: float, size: float) -> list[dict]:
    return make_ring((x, y), (x + size, y), (x + size, y + size), (x, y + size))


def make_comb(num_teeth: int, angle: float) -> list[tuple[float, float]]:
    vertices = [
        (x, (2 * tooth + y) / num_teeth)
        for tooth in range(num_teeth)
        for x, y in ((0, 0), (2, 0), (2, 1), (0, 1))
    ]
    vertices += [(-1, 2), (-1, -1)]
    return [
        (
            x * math.cos(angle) - y * math.sin(angle),
            x * math.sin(angle) + y * math.cos(angle),
        )
        for x, y in vertices
    ]


def random_shapes(seed: int, count: int) -> list[dict]:
    """Generate small shapes on a coarse grid, four per municipality, so that they touch and overlap in every way."""
    rng = random.Random(seed)

    def random_triangle(x: int) -> list[dict]:
        return make_ring(*((x + rng.randrange(7), rng.randrange(7)) for _ in range(3)))

    def random_polygon(x: int) -> list[list[dict]]:
        if rng.random() < 0.6:
            return [random_triangle(x)]
        return [
            make_box(x, 0, 6),
            *(random_triangle(x) for _ in range(rng.randrange(3))),
        ]

    return layer(
        *(
            (str(i // 4), [random_polygon(i // 4 * 6) for _ in range(1 + (i % 4 == 0))])
            for i in range(count)
        )
    )


def test_classifies_each_topology_error(spark):
    shell = make_box(0, 0, 6)
    cases = [
        ("self_touching", [[make_ring((0, 0), (4, 0), (4, 4), (2, 0), (0, 4))]]),
        ("self_touching", [[make_ring((0, 0), (6, 0), (4, 0), (4, 4))]]),
        ("rings_cross", [[shell, make_box(5, 1, 2)]]),
        ("rings_cross", [[shell, make_box(0, 1, 2)]]),
        ("rings_cross", [[shell, make_ring((6, 0), (9, 3), (6, 6), (3, 3))]]),
        ("rings_cross", [[shell], [make_box(6, 1, 2)]]),
        ("hole_outside", [[shell, make_box(6, 6, 1)]]),
        ("hole_outside", [[make_box(1, 1, 1), shell]]),
        ("nested_holes", [[shell, make_box(2, 2, 1), make_box(1, 1, 4)]]),
        ("split_interior", [[shell, make_ring((0, 3), (3, 2), (6, 3))]]),
        (
            "split_interior",
            [
                [
                    shell,
                    make_ring((0, 3), (2, 2), (3, 3)),
                    make_ring((3, 3), (4, 2), (6, 3)),
                ]
            ],
        ),
        ("parts_overlap", [[shell], [make_box(1, 1, 1)]]),
        (
            "valid",
            [
                [
                    shell,
                    make_ring((0, 3), (0, 3), (2, 1), (2, 2)),
                    make_ring((0, 3), (2, 4), (2, 5)),
                ],
                [make_box(6, 6, 1)],
            ],
        ),
        (
            "valid",
            [[make_box(10, 0, 6)[::-1], make_box(11, 1, 4)], [make_box(12, 2, 1)]],
        ),
    ]
    neighbors = [
        [[make_box(13, 3, 2)]],
        [[make_box(16, 0, 1)]],
        [[make_box(16, 0, 1)]],
        [[make_box(4, 4, 1)]],
        [[make_box(16, 0, 1)[::-1]]],
    ]
    rows = layer(
        *(("1", polygons) for _, polygons in cases),
        *(("2", polygons) for polygons in neighbors),
        ("3", None),
    )
    verdicts = [verdict for verdict, _ in cases] + ["valid"] * 5
    overlaps = [None] * 12 + [1, 0, 0, 2, 2, 1, 2]
    expected = list(zip(range(19), verdicts, overlaps, strict=True))
    assert shapes.check_topology(rows) == expected
    assert_rows(
        boundaries.validate_topology(table(spark, schemas.BOUNDARIES, rows)), expected
    )


def test_topology_and_union_of_random_shapes_match_brute_force(spark):
    rows = random_shapes(1, 320)
    boundaries_df = table(spark, schemas.BOUNDARIES, rows)
    assert_rows(
        boundaries.validate_topology(boundaries_df), shapes.check_topology(rows)
    )
    assert_rows(
        boundaries.municipality_centroids(boundaries_df),
        shapes.centroids(rows).values(),
        tolerance=1e-8,
    )


def test_union_clips_holes_to_their_shell_and_counts_overlaps_once(spark):
    shell = make_box(0, 0, 4)
    rows = layer(
        ("1", [[shell]]),
        ("2", [[shell, make_box(100, 100, 20)]]),
        ("3", [[shell], [make_box(1, 1, 1)]]),
        ("3", [[make_box(1, 1, 2)]]),
        ("4", [[shell, make_box(1, 1, 2)]]),
        ("4", [[make_box(0.5, 0.5, 3)]]),
        ("5", [[make_box(1, 1, 1), shell]]),
    )
    *equivalent_rows, zero_area_row = sorted(
        boundaries.municipality_centroids(
            table(spark, schemas.BOUNDARIES, rows)
        ).collect()
    )
    assert all(
        row[2:] == pytest.approx(equivalent_rows[0][2:], rel=1e-12)
        for row in equivalent_rows
    )
    assert zero_area_row == (5, 1, 0.0, None, None)


def test_dissolved_parts_and_holes_match_flood_fill(spark):
    rng = random.Random(2)
    all_tiles = set(product(range(-1, 9), repeat=2))
    tile_sets = [
        {tile for tile in product(range(8), repeat=2) if rng.random() < 0.7}
        for _ in range(25)
    ]
    tile_sets.append(
        {
            (x, y)
            for x, y in product(range(7), repeat=2)
            if max(abs(x - 3), abs(y - 3)) % 2
        }
    )

    def find_components(tiles: set) -> set[frozenset]:
        return set(
            graphs.components(
                [[(x, y), *({(x + 1, y), (x, y + 1)} & tiles)] for x, y in tiles]
            ).values()
        )

    tile_shapes = [
        (str(i), [[make_box(*tile, 1)[:: rng.choice([1, -1])]]])
        for i, tiles in enumerate(tile_sets)
        for tile in tiles
    ]
    # Only the lower shape has a vertex midway along the shared edge, which bends it by millimetres once projected.
    sliver_shapes = [
        ("99", [[make_ring((0, 0), (1, 0), (2, 0), (2, -1), (0, -1))]]),
        ("99", [[make_box(0, 0, 2)]]),
    ]
    rows = layer(*tile_shapes, *sliver_shapes)
    invalid_rows = [
        {
            "shape_id": -1,
            "adm2": "0",
            "polygons": [[make_box(20, 0, 1), make_box(30, 0, 1)]],
        },
        {"shape_id": -2},
    ]
    tables = boundaries.dissolve(table(spark, schemas.BOUNDARIES, rows + invalid_rows))
    assert_rows(tables["left_out"], [("hole_outside", 1), ("no_code", 1)])

    actual = {row["adm2"]: row for row in dicts(tables["municipalities"])}
    expected_areas = shapes.centroids(rows)
    assert (actual[99]["parts"], actual[99]["holes"]) == (1, 0)
    for adm2, tiles in enumerate(tile_sets):
        hole_counts = sorted(
            len(find_components(all_tiles - part)) - 1
            for part in find_components(tiles)
        )
        perimeter = sum(
            (x + dx, y + dy) not in tiles
            for x, y in tiles
            for dx, dy in ((0, 1), (1, 0), (0, -1), (-1, 0))
        )
        row = actual[adm2]
        assert (row["parts"], row["holes"]) == (len(hole_counts), sum(hole_counts))
        assert sorted(len(polygon) - 1 for polygon in row["polygons"]) == hole_counts
        assert row["area_km2"] == pytest.approx(
            expected_areas[adm2]["area_km2"], rel=1e-8
        )
        assert row["outline_km"] == pytest.approx(1.1075 * perimeter, rel=1e-3)
        assert (
            shapes.classify_topology(
                [
                    [shapes.points(vertices).round(7) for vertices in rings]
                    for rings in row["polygons"]
                ]
            )
            == "valid"
        )


def test_boundary_layer_matches_reference_model(spark, data_dir):
    rows = data.rows(data_dir, "boundaries")
    expected = shapes.check_topology(rows)
    assert_rows(geography.check_shape_topology(spark, data_dir), expected)
    valid_ids = {shape_id for shape_id, verdict, _ in expected if verdict == "valid"}
    expected_areas = shapes.centroids(
        [row for row in rows if row["shape_id"] in valid_ids]
    ).values()
    assert_rows(
        geography.dissolve_municipalities(spark, data_dir).select("adm2", "area_km2"),
        expected_areas,
        tolerance=1e-7,
    )


@pytest.mark.parametrize("angle", [0, 0.7])
def test_comb_self_intersection_is_detected_with_few_comparisons_per_edge(spark, angle):
    vertices = make_comb(5000, angle)
    self_intersecting = [
        *vertices[:10_001],
        vertices[10_002],
        vertices[10_001],
        *vertices[10_003:],
    ]
    boundaries_df = table(
        spark,
        schemas.BOUNDARIES,
        layer(("1", [[ring(*vertices)]]), ("1", [[ring(*self_intersecting)]])),
    )
    segments = boundaries_df.selectExpr(
        "shape_id", f"inline({edges('polygons[0][0]')})"
    )
    indexed_segments = grid.SegmentGrid(segments, ["shape_id"])._residents
    entries = indexed_segments.selectExpr("*", "explode(array(true, false)) AS resides")
    cell_counts = (
        grid._subdivide_dense_cells(entries, "0D")
        .filter("resides")
        .groupBy("cell")
        .count()
    )
    assert cell_counts.selectExpr("sum(count * count)").first()[
        0
    ] < 4 * grid.MAX_SEGMENTS_PER_CELL * 2 * len(vertices)
    assert_rows(
        boundaries.check_shapes(boundaries_df).select("shape_id", "verdict"),
        [(0, "usable"), (1, "crossing")],
    )


def test_union_of_comb_and_overlapping_square(spark):
    rows = layer(
        ("1", [[make_ring(*make_comb(150, 0.7))]]), ("1", [[make_box(-0.3, 0.9, 0.7)]])
    )
    actual = boundaries.municipality_centroids(table(spark, schemas.BOUNDARIES, rows))
    assert_rows(actual, shapes.centroids(rows).values(), tolerance=1e-8)


@pytest.mark.parametrize("epsg", [None, 3116, 3857])
def test_geojson_round_trip_returns_degrees_for_supported_crs(spark, tmp_path, epsg):
    rows = layer(
        (
            "007",
            [
                [make_square(-75, 4), make_square(-74.99, 4.01, 0.01)],
                [make_square(-73, -2)],
            ],
        ),
        (None, None),
    )
    rows.append({"shape_id": 5, "adm2": "7", "polygons": [[make_square(-75, 4)]]})
    renamed_df = table(spark, schemas.BOUNDARIES, rows).withColumnRenamed(
        "adm2", "Cod_Mpio"
    )
    write_geojson(renamed_df, str(tmp_path / "layer"), epsg, features_per_file=2)
    features = [
        feature
        for path in tmp_path.glob("layer/part-*")
        for feature in json.loads(path.read_text())["features"]
    ]
    assert {
        feature["geometry"] and feature["geometry"]["type"] for feature in features
    } == {"MultiPolygon", "Polygon", None}
    actual = boundaries.shape_extents(
        read_geojson_boundaries(spark, str(tmp_path / "layer"), id_property="shape_id")
    )
    expected = [
        (0, 7, 2, 3, 15, -75.0, -2.0, -72.9, 4.1),
        (5, 7, 1, 1, 5, -75.0, 4.0, -74.9, 4.1),
    ]
    assert_rows(actual, [*expected, (1, None, 0, 0, 0, None, None, None, None)])


def test_reads_crs_per_file_and_rejects_unsupported_crs(spark, tmp_path):
    def make_feature_collection(crs: str, x: float, y: float) -> str:
        feature = {
            "properties": {"cod_mpio": crs},
            "geometry": {"type": "Polygon", "coordinates": [[[x, y]]]},
        }
        return json.dumps(
            {
                "features": [feature],
                "crs": {"type": "name", "properties": {"name": crs}},
            }
        )

    cases = {
        "urn:ogc:def:crs:OGC:1.3:CRS84": ((-75, 4), (-75.0, 4.0)),
        "urn:ogc:def:crs:EPSG::3116": (
            (1e6, 1e6),
            (shapes.ORIGIN_LON, shapes.ORIGIN_LAT),
        ),
        "EPSG:9377": ((5e6, 2e6), (-73.0, 4.0)),
        "epsg:3857": ((-10018754.171394622, 5621521.486192066), (-90.0, 45.0)),
    }
    folder = write_files(
        tmp_path,
        {
            f"{i}.json": make_feature_collection(crs, *cases[crs][0])
            for i, crs in enumerate(cases)
        },
    )
    actual = read_geojson_boundaries(spark, folder).selectExpr(
        "adm2", "inline(polygons[0][0])"
    )
    assert_rows(actual, [(crs, *lon_lat) for crs, (_, lon_lat) in cases.items()])
    with pytest.raises(ValueError, match="EPSG:21897"):
        read_geojson_boundaries(
            spark,
            write_files(
                tmp_path,
                {"other.json": make_feature_collection("EPSG:21897", 1e6, 1e6)},
            ),
        )
