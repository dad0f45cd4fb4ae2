"""Reference implementation of source file parsing and pipeline stages 1 to 3."""

import csv
import re
from collections import Counter, defaultdict

from droveway.vocabulary import (
    CODE_COLUMNS,
    DIRECTORY_HEADERS,
    PERMIT_HEADERS,
    PERMIT_VALUE_COLUMNS,
    SIDES,
    UNKNOWN_ADM3,
)
from tests.model import values


def contents(lines):
    lines_by_file = defaultdict(list)
    for line in sorted(lines, key=lambda line: line["line_id"]):
        lines_by_file[line["file_name"]].append(line["line_bytes"])
    return {
        name: b"\n".join(file_lines)
        for name, file_lines in sorted(lines_by_file.items())
    }


def parse(content, encoding):
    decoded = content.removeprefix(b"\xef\xbb\xbf").decode(encoding)
    header, *data_lines = (line.removesuffix("\r") for line in decoded.split("\n"))
    return [
        next(csv.reader([line], delimiter="|"))
        for line in (header, *filter(values.trim, data_lines))
    ]


def ingest(lines):
    permits, audit = [], []
    for name, content in contents(lines).items():
        file_metadata = {
            "file_name": name,
            "file_year": values.file_year(name),
            "missing_columns": None,
            "records": None,
        }
        if "/" in name or not re.search("[0-9]{4}", name) or not name.endswith(".txt"):
            audit.append(file_metadata | {"status": "ignored"})
            continue
        try:
            header, *records = parse(content, "utf-8")
        except UnicodeDecodeError:
            header = None
        if header is None or any(len(record) > len(header) for record in records):
            audit.append(file_metadata | {"status": "unreadable"})
            continue
        missing = ",".join(
            required for required in PERMIT_HEADERS if required not in header
        )
        status = "incomplete" if missing else "complete"
        audit.append(
            file_metadata
            | {"status": status, "missing_columns": missing, "records": len(records)}
        )
        for record_no, record in enumerate(records, 1):
            fields = dict(reversed(list(zip(header, record))))
            raw = {
                column: fields.get(required)
                for required, column in PERMIT_HEADERS.items()
            }
            permit = {column: values.fold(value) for column, value in raw.items()}
            permit["move_date"] = values.parse_date_parts(
                raw["move_year"], raw["move_month"], raw["move_day"]
            )
            permits.append(
                file_metadata
                | permit
                | {"record_no": record_no, "species": values.species(raw["species"])}
            )
    return permits, audit


def directory(lines):
    parsers = (values.clean_id, values.text, values.coordinate, values.coordinate)
    entries, files = [], contents(lines)
    for site_type, candidates in DIRECTORY_HEADERS.items():
        header, *records = parse(files.get(f"{site_type}.txt", b""), "latin-1")
        header = [values.trim(name).upper() for name in header]
        matched_headers = [
            next((name for name in aliases if name in header), None)
            for aliases in candidates
        ]
        for record_no, record in enumerate(records, 1):
            fields = dict(reversed(list(zip(header, record))))
            entry = {
                column: parser(fields.get(name))
                for column, parser, name in zip(
                    candidates._fields, parsers, matched_headers
                )
            }
            entries.append(entry | {"site_type": site_type, "record_no": record_no})
    return entries


def is_traceable(permit):
    site_types = {side: values.site_type(permit[f"{side}_type"]) for side in SIDES}
    farm_sides = [side for side in SIDES if site_types[side] == "FARM"]
    if None in site_types.values():
        return False
    if farm_sides:
        return all(
            permit[f"{side}_sit"] or permit[f"{side}_producer"] for side in farm_sides
        )
    return all(permit[f"{side}_producer"] for side in SIDES)


def versions(permits):
    """Standardise the traceable cattle and buffalo permits and group duplicates within each file."""
    duplicate_groups = defaultdict(list)
    for permit in permits:
        if is_traceable(permit) and permit["species"] in ("bovinos", "bufalinos"):
            row = permit | {
                column: values.parse_integer(permit[column]) for column in CODE_COLUMNS
            }
            row |= {
                "permit_id": values.text(row["permit_id"]),
                "source_file": row["file_name"],
            }
            for side in SIDES:
                row[f"{side}_type"] = values.site_type(row[f"{side}_type"])
                if row[f"{side}_adm3"] is None:
                    row[f"{side}_adm3"] = UNKNOWN_ADM3
            duplicate_groups[
                tuple(row[column] for column in ("file_name", *PERMIT_VALUE_COLUMNS))
            ].append(row)
    return duplicate_groups


def curate(permits):
    duplicate_groups = versions(permits)
    version_counts = Counter(key[:2] for key in duplicate_groups if key[1] is not None)
    return with_row_ids(
        duplicates[0]
        for key, duplicates in duplicate_groups.items()
        if version_counts[key[:2]] < 2
    )


def mentions(movements):
    farms, enterprises, seen = [], [], set()
    endpoints = [(row, side) for side in SIDES for row in movements]
    for row, side in sorted(endpoints, key=lambda pair: pair[0]["source_file"]):
        sit = row[f"{side}_sit"]
        producer = row[f"{side}_producer"]
        farm_key = (row["source_file"], sit, producer if sit is None else None)
        if row[f"{side}_type"] != "FARM":
            enterprises.append(
                {
                    "site_type": row[f"{side}_type"],
                    "unit_id": producer,
                    "adm2": row[f"{side}_adm2"],
                }
            )
        elif farm_key not in seen or (sit is None and producer is None):
            seen.add(farm_key)
            farms.append(
                {"sit_code": sit, "producer_id": producer, "adm3": row[f"{side}_adm3"]}
            )
    return with_row_ids(farms), with_row_ids(enterprises)


def with_row_ids(rows):
    return [row | {"row_id": row_id} for row_id, row in enumerate(rows, 1)]
