"""Read and write shapes as GeoJSON, the format in which map servers export layers."""

import json
import re

from pyspark.sql import DataFrame, SparkSession

from droveway.frames.grouping import summarize
from droveway.frames.scratch import checkpoint_and_measure
from droveway.functions.projection import COORDINATE_SYSTEMS, CoordinateSystem
from droveway.functions.sql import column_list, literal

# Coordinates are first read as a JSON string, because a MultiPolygon nests them one level deeper than a Polygon.
_FEATURE_SCHEMA = "properties MAP<STRING, STRING>, geometry STRUCT<type: STRING, coordinates: STRING, crs: STRING>, crs STRING"
_POLYGONS_EXPR = """from_json(
    CASE geometry.type WHEN 'Polygon' THEN concat('[', geometry.coordinates, ']')
                       WHEN 'MultiPolygon' THEN geometry.coordinates END,
    'ARRAY<ARRAY<ARRAY<ARRAY<DOUBLE>>>>')"""
_WGS84_EPSG = 4326


def read_geojson_boundaries(
    spark: SparkSession,
    path: str,
    adm2_property: str = "cod_mpio",
    adm3_property: str = "adm3",
    feature_per_line: bool = False,
    id_property: str | None = None,
) -> DataFrame:
    """Read a GeoJSON file or folder into a ``boundaries`` table in WGS84 degrees.

    Property names are case-insensitive. Coordinates are reprojected from each file's declared ``crs``, which defaults
    to WGS84. Raises ``ValueError`` if the CRS is unsupported, or if there are features but none has the municipality
    code.

    Each feature collection is parsed by a single task, so split a large layer into several files or use one feature
    per line. Without an ``id_property``, the shape id is a hash of the feature. Repeated features are deduplicated.
    """
    documents = spark.read.schema(
        f"{_FEATURE_SCHEMA}, features ARRAY<STRUCT<{_FEATURE_SCHEMA}>>"
    ).json(path, multiLine=not feature_per_line, mode="FAILFAST")
    features = documents.selectExpr(
        "crs AS of_file",
        "inline(nvl(features, array(struct(properties, geometry, crs))))",
    )
    features = features.selectExpr(
        "properties", "geometry", "coalesce(geometry.crs, crs, of_file, 'null') AS crs"
    )
    features, declared_crs_json, is_adm2_missing = checkpoint_and_measure(
        features,
        "to_json(collect_set(crs))",
        f"NOT bool_or(nvl(size({_values(adm2_property)}), 0) > 0)",
    )
    if is_adm2_missing:
        raise ValueError(
            f"No feature in {path} has the municipality code {adm2_property!r}."
        )
    systems = {
        crs: _parse_crs(crs, path) for crs in ["null", *json.loads(declared_crs_json)]
    }
    reprojection_cases = " ".join(
        f"WHEN {literal(crs)} THEN {systems[crs].to_degrees('polygons')}"
        for crs in systems
    )
    points = "transform(ring, point -> struct(get(point, 0) AS x, get(point, 1) AS y))"
    shape_id = (
        f"bigint(get({_values(id_property)}, 0))"
        if id_property
        else "xxhash64(to_json(properties), geometry)"
    )
    polygons = f"transform({_POLYGONS_EXPR}, rings -> transform(rings, ring -> {points})) AS polygons"
    return (
        features.selectExpr("*", polygons)
        .selectExpr(
            f"{shape_id} AS shape_id",
            f"get({_values(adm2_property)}, 0) AS adm2",
            f"get({_values(adm3_property)}, 0) AS adm3",
            f"CASE crs {reprojection_cases} END AS polygons",
        )
        .distinct()
    )


def write_geojson(
    shapes: DataFrame,
    folder: str,
    epsg: int | None = None,
    features_per_file: int = 10_000,
) -> None:
    """Write ``polygons`` (in degrees) to a new folder as feature collections, with all other columns as properties.

    If ``epsg`` is given, coordinates are reprojected to that CRS and each file declares it. Null polygons produce a
    null geometry. Each file is built by a single task and holds up to roughly ``features_per_file`` features.
    """
    projected = COORDINATE_SYSTEMS[epsg or _WGS84_EPSG].from_degrees("polygons")
    positions = "transform(ring, point -> array(point.x, point.y))"
    coordinates = (
        f"transform({projected}, rings -> transform(rings, ring -> {positions}))"
    )
    geometry = """CASE WHEN nested IS NULL THEN 'null'
                       WHEN size(nested) = 1 THEN to_json(struct('Polygon' AS type, nested[0] AS coordinates))
                       ELSE to_json(struct('MultiPolygon' AS type, nested AS coordinates)) END"""
    properties = f"to_json(struct({column_list(shapes.drop('polygons').columns)}), map('ignoreNullFields', 'false'))"
    feature = f"""concat('{{"type":"Feature","properties":', properties, ',"geometry":', {geometry}, '}}') AS feature"""
    features = shapes.selectExpr(
        f"{properties} AS properties", f"{coordinates} AS nested"
    ).selectExpr(feature)
    features, count = checkpoint_and_measure(features, "count(*)")

    crs = (
        {
            "crs": {
                "type": "name",
                "properties": {"name": f"urn:ogc:def:crs:EPSG::{epsg}"},
            }
        }
        if epsg
        else {}
    )
    header = json.dumps(
        {"type": "FeatureCollection", **crs, "features": []}
    ).removesuffix("]}")
    collection = f"concat({literal(header)}, array_join(sort_array(collect_list(feature)), ',\\n'), ']}}')"
    # Without a grouping key, the global aggregation produces a collection even for empty input.
    group_keys = (
        [f"pmod(hash(feature), {count // features_per_file + 1})"]
        if count > features_per_file
        else []
    )
    summarize(features, group_keys, text=collection).select("text").write.option(
        "maxRecordsPerFile", 1
    ).text(folder)


def _parse_crs(crs: str, path: str) -> CoordinateSystem:
    if crs == "null" or "CRS84" in crs.upper():
        return COORDINATE_SYSTEMS[_WGS84_EPSG]
    numbers = re.findall(r"\d+", crs) if "EPSG" in crs.upper() else []
    if not numbers or int(numbers[-1]) not in COORDINATE_SYSTEMS:
        raise ValueError(
            f"{path} is in the coordinate system {crs}; known are EPSG {sorted(COORDINATE_SYSTEMS)}."
        )
    return COORDINATE_SYSTEMS[int(numbers[-1])]


def _values(property_name: str) -> str:
    return f"map_values(map_filter(properties, (key, value) -> lower(key) = {literal(property_name.lower())}))"
