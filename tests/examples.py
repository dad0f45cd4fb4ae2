"""Minimal synthetic test data: two municipalities, one farm, one collection centre and their permits."""

from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from droveway.schemas import TABLES
from droveway.sources.registry import Registry
from droveway.vocabulary import COUNT_COLUMNS, COUNT_LABELS, PERMIT_HEADERS

CALVES = COUNT_COLUMNS[0]
CALVES_LABEL = COUNT_LABELS[0]
PAST_TIMESTAMP = datetime(2020, 1, 1, tzinfo=UTC)
AUDIT_LOG = {"enable": True, "created": PAST_TIMESTAMP, "updated": PAST_TIMESTAMP}

ADMIN_UNITS = [
    {"admin_id": 1, "admin_level": 1, "code": "01"},
    {"admin_id": 11, "admin_level": 2, "code": "0101", "parent_id": 1},
    {"admin_id": 12, "admin_level": 2, "code": "0202", "parent_id": 1},
    {"admin_id": 111, "admin_level": 3, "code": "010101", "parent_id": 11},
    {"admin_id": 122, "admin_level": 3, "code": "020202", "parent_id": 12},
]


def with_row_ids(*rows: dict, step: int = 1) -> list[dict]:
    """Add sequential row IDs and a default source file to feed rows, unless a row sets its own."""
    return [
        {"row_id": step * position, "source_file": "feed_2024.csv"} | row
        for position, row in enumerate(rows, 1)
    ]


def farm(farm_id: int, adm3_id: int | None = 111, **codes: str) -> dict:
    ext_ids = [{"kind": kind, "code": code} for kind, code in codes.items()]
    return {
        "farm_id": farm_id,
        "adm3_id": adm3_id,
        "ext_ids": ext_ids,
        "farm_source": "SAGARI",
        "log": AUDIT_LOG,
    }


def enterprise(
    enterprise_id: int,
    site_type: str | None,
    code: str,
    kind: str = "PRODUCTIONUNIT_ID",
    **fields,
) -> dict:
    record = {
        "enterprise_id": enterprise_id,
        "site_type": site_type,
        "ext_ids": [{"kind": kind, "code": code}],
    }
    return (
        record
        | {
            "site_name": "Centro Uno",
            "adm2_id": 12,
            "lat": 4.5,
            "lon": -75.0,
            "log": AUDIT_LOG,
        }
        | fields
    )


def make_permit(**overrides: str | None) -> dict:
    """Build a raw permit for a movement from the default farm to the default collection centre."""
    defaults = {
        "move_year": "2024",
        "move_month": "6",
        "move_day": "01",
        "permit_id": "G1",
        "species": "Bovina",
    }
    defaults |= {
        "origin_type": "PREDIO",
        "origin_sit": "100",
        "origin_producer": "1000",
        "origin_adm3": "010101",
    }
    defaults |= {
        "dest_type": "Concentración Ganadera",
        "dest_producer": "7",
        "dest_adm2": "0202",
        CALVES: "5",
    }
    return defaults | overrides


def make_feed_row(**overrides: str | None) -> dict:
    """Build a feed row for the same movement as ``make_permit``."""
    defaults = {
        "permit_id": "G1",
        "move_date": "2024-06-01",
        "species": "bovinos",
        CALVES: "5",
    }
    defaults |= {
        "origin_type": "FARM",
        "origin_sit": "100",
        "dest_type": "COLLECTION_CENTER",
        "dest_producer": "7",
    }
    return defaults | overrides


def movements(*specs: tuple) -> list[dict]:
    """Build stored movements from ``(origin, dest, date, head_count)``. IDs >= 9000 are slaughterhouses, else farms."""

    def site_fields(side: str, site_id: int | None) -> dict:
        is_farm = site_id is None or site_id < 9000
        column = f"{side}_farm_id" if is_farm else f"{side}_enterprise_id"
        return {
            f"{side}_type": "FARM" if is_farm else "SLAUGHTERHOUSE",
            column: site_id,
        }

    return [
        {
            "movement_id": i,
            "permit_id": f"M{i}",
            "move_date": move_date,
            "species": "bovinos",
            "source_id": 1,
        }
        | {
            "herd": [{"label": CALVES_LABEL, "amount": count}],
            **site_fields("origin", src),
            **site_fields("dest", dst),
        }
        for i, (src, dst, move_date, count) in enumerate(specs, 1)
    ]


def ring(*vertices: tuple[float, float]) -> list[dict]:
    return [{"x": x, "y": y} for x, y in (*vertices, vertices[0])]


def make_square(x: float, y: float, size: float = 0.1) -> list[dict]:
    return ring((x, y), (x + size, y), (x + size, y + size), (x, y + size))


def make_permit_file(permits: list[dict], headers: list[str] | None = None) -> str:
    headers = headers or list(PERMIT_HEADERS)
    records = (
        [row.get(PERMIT_HEADERS.get(header, header)) or "" for header in headers]
        for row in permits
    )
    return "".join("|".join(fields) + "\n" for fields in (headers, *records))


def write_files(directory: Path, files: dict[str, str | bytes]) -> str:
    directory.mkdir(exist_ok=True)
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(directory)


DEFAULT_TABLES = {
    "admin_units": ADMIN_UNITS,
    "boundaries": [
        {"shape_id": 1, "adm2": "0101", "polygons": [[make_square(-75.0, 4.0)]]}
    ],
    "farms": [farm(1, SIT_CODE="100", PRODUCER_ID="1000")],
    "enterprises": [enterprise(2, "COLLECTION_CENTER", "7")],
    "data_sources": [{"source_id": 1, "source_name": "SIGMA", "log": AUDIT_LOG}],
}


def create_data_dir(directory: Path, **tables: list[dict]) -> str:
    """Write the test tables as Parquet, with ``tables`` overriding the defaults, and return the directory path."""
    directory.mkdir(exist_ok=True)
    for name, schema in TABLES.items():
        arrow_table = pa.Table.from_pylist(
            (DEFAULT_TABLES | tables).get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, directory / f"{name}.parquet")
    return str(directory)


def registry(spark: SparkSession, directory: Path, **tables: list[dict]) -> Registry:
    return Registry(
        spark, create_data_dir(directory / "base", **tables), str(directory / "changes")
    )
