"""Explicit schemas for the input, stage and registry tables. Readers never use schema inference."""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from droveway.vocabulary import (
    CODE_COLUMNS,
    COUNT_COLUMNS,
    RAW_PERMIT_COLUMNS,
    FARM_ID_COLUMNS,
    PERMIT_VALUE_COLUMNS,
    SITE_CODE_COLUMNS,
)

TEXT = StringType()
LONG = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
DATE = DateType()


def schema(columns: Iterable[str] = (), **types: DataType) -> StructType:
    """Build a schema from ``columns`` (strings unless overridden in ``types``), then append the rest of ``types``."""
    return StructType(
        [
            StructField(*field)
            for field in {**dict.fromkeys(columns, TEXT), **types}.items()
        ]
    )


def extend_schema(base: StructType, **types: DataType) -> StructType:
    """Return ``base`` with the given columns appended."""
    return StructType([*base, *schema(**types)])


def gained_identifiers(entity: str) -> StructType:
    """Return the schema for identifiers added to farms or enterprises after registration."""
    return schema(**{f"{entity}_id": LONG}, kind=TEXT, code=TEXT)


_ROW_COLUMNS = ("row_id", "source_file")
_AUDIT_SCHEMA = schema(
    enable=BooleanType(), created=TimestampType(), updated=TimestampType()
)
_EXTERNAL_IDS_TYPE = ArrayType(schema(["kind", "code"]))

# Input tables
LINES = schema(line_id=LONG, file_name=TEXT, line_bytes=BinaryType())
PERMITS = schema([*_ROW_COLUMNS, *RAW_PERMIT_COLUMNS], row_id=LONG)
FARM_FEED = schema(
    [*_ROW_COLUMNS, "site_type", *FARM_ID_COLUMNS.values(), "adm3"], row_id=LONG
)
ENTERPRISE_FEED = schema(
    [*_ROW_COLUMNS, "site_type", "unit_id", "adm2", "site_name", "lat", "lon"],
    row_id=LONG,
)
MOVEMENT_FIELDS = schema(
    [
        *_ROW_COLUMNS,
        "permit_id",
        "move_date",
        "origin_type",
        "dest_type",
        "species",
        *SITE_CODE_COLUMNS,
    ],
    row_id=LONG,
)
MOVEMENT_FEED = schema([*MOVEMENT_FIELDS.names, *COUNT_COLUMNS], row_id=LONG)

# Stage tables. Until reconciliation, ``row_id`` is a permit's record number within its file.
HEADER_AUDIT = schema(
    ["file_name", "file_year", "status", "missing_columns"],
    records=LONG,
    digest=TEXT,
    problem=TEXT,
)
INGESTED_PERMITS = schema(
    ["file_name", "record_no", "file_year", *PERMIT_VALUE_COLUMNS],
    record_no=LONG,
    move_date=DATE,
)
VALID_PERMITS = schema(
    [*_ROW_COLUMNS, "file_year", *PERMIT_VALUE_COLUMNS], row_id=LONG, move_date=DATE
)
DROPPED_PERMITS = extend_schema(VALID_PERMITS, verdict=TEXT)
FILES = schema(["source_file"])
DELIVERY = schema(["source_file", "digest"])
CURATED_MOVEMENTS = schema(
    VALID_PERMITS.names,
    row_id=LONG,
    move_date=DATE,
    **dict.fromkeys(CODE_COLUMNS, LONG),
)
FARM_MENTIONS = schema(
    row_id=LONG,
    side=TEXT,
    source_file=TEXT,
    file_year=TEXT,
    sit_code=LONG,
    producer_id=LONG,
    adm3=LONG,
)
ENTERPRISE_MENTIONS = schema(
    row_id=LONG,
    side=TEXT,
    source_file=TEXT,
    file_year=TEXT,
    site_type=TEXT,
    unit_id=LONG,
    adm2=LONG,
)
NEW_FARMS = schema([*_ROW_COLUMNS, "sit_code", "producer_id", "adm3"], row_id=LONG)
LOCATED_ENTERPRISES = schema(
    [
        "first_row_id",
        "source_file",
        "site_type",
        "unit_id",
        "adm2",
        "site_name",
        "lat",
        "lon",
        "located_by",
    ],
    first_row_id=LONG,
    adm2=LONG,
    lat=DOUBLE,
    lon=DOUBLE,
)
LOAD_SUMMARY = schema(
    source_file=TEXT,
    move_year=INT,
    total=LONG,
    matched=LONG,
    inserted=LONG,
    existing=LONG,
    errors=LONG,
)

# Registry tables
FARMS = schema(
    farm_id=LONG,
    adm3_id=LONG,
    ext_ids=_EXTERNAL_IDS_TYPE,
    farm_source=TEXT,
    value_chain=TEXT,
    log=_AUDIT_SCHEMA,
)
ENTERPRISES = schema(
    enterprise_id=LONG,
    site_type=TEXT,
    site_name=TEXT,
    lat=DOUBLE,
    lon=DOUBLE,
    adm2_id=LONG,
    ext_ids=_EXTERNAL_IDS_TYPE,
    value_chain=TEXT,
    log=_AUDIT_SCHEMA,
)
MOVEMENTS = schema(
    movement_id=LONG,
    permit_id=TEXT,
    move_date=DATE,
    species=TEXT,
    source_id=LONG,
    origin_type=TEXT,
    dest_type=TEXT,
    origin_farm_id=LONG,
    origin_enterprise_id=LONG,
    dest_farm_id=LONG,
    dest_enterprise_id=LONG,
    herd=ArrayType(schema(label=TEXT, amount=LONG)),
)
DATA_SOURCES = schema(source_id=LONG, source_name=TEXT, log=_AUDIT_SCHEMA)
ADMIN_UNITS = schema(
    admin_id=LONG, admin_level=INT, code=TEXT, admin_name=TEXT, parent_id=LONG
)
BOUNDARIES = schema(
    shape_id=LONG,
    adm2=TEXT,
    adm3=TEXT,
    polygons=ArrayType(ArrayType(ArrayType(schema(x=DOUBLE, y=DOUBLE)))),
)

# Tables that a data directory may contain, each stored as ``<name>.parquet``.
TABLES = {
    "permit_lines": LINES,
    "directory_lines": LINES,
    "feed_lines": LINES,
    "permits": PERMITS,
    "farm_feed": FARM_FEED,
    "enterprise_feed": ENTERPRISE_FEED,
    "movement_feed": MOVEMENT_FEED,
    "farms": FARMS,
    "enterprises": ENTERPRISES,
    "movements": MOVEMENTS,
    "data_sources": DATA_SOURCES,
    "admin_units": ADMIN_UNITS,
    "boundaries": BOUNDARIES,
}
