"""Reference implementation of CSV feed ingestion, using a character-by-character parser."""

from collections import defaultdict

from droveway.vocabulary import DESCRIPTIVE_HEADERS, FEED_HEADERS
from tests.model import files, values

FEED_FILE_RULES = {
    "farms": ("farm", "new_farms_to_create"),
    "enterprise": ("enterprise", "new_enterprise"),
    "movement": ("movement", "movement_data_base"),
}


def records(content: bytes) -> list[list[str]] | None:
    """Parse CSV bytes into the header row followed by the records, or return None if the file is unreadable."""
    try:
        text = (content.decode("utf-8-sig") + "\n").replace("\r\n", "\n")
    except UnicodeDecodeError:
        return None
    rows = []
    fields = [""]
    raw_record = ""
    state = "field starts"
    for char in text:
        raw_record += char
        if state == "quoted":
            state = "after quote" if char == '"' else state
            fields[-1] += char.strip('"')
        elif char == '"' and state != "plain":
            fields[-1] += '"' * (state == "after quote")
            state = "quoted"
        elif char == ",":
            fields, state = [*fields, ""], "field starts"
        elif char == "\n":
            rows += [fields] if values.trim(raw_record) else []
            fields = [""]
            raw_record = ""
            state = "field starts"
        else:
            fields[-1], state = fields[-1] + char, "plain"
    return (
        rows
        if rows and not raw_record and max(map(len, rows)) == len(rows[0])
        else None
    )


def get_feed_entity(path: str) -> str | None:
    folder, _, file_name = path.rpartition("/")
    entity, required_substring = FEED_FILE_RULES.get(folder, (None, ""))
    extension = file_name[-4:].lower() if entity == "movement" else file_name[-4:]
    return (
        entity
        if required_substring in file_name.lower() and extension == ".csv"
        else None
    )


def read(lines) -> tuple[list[tuple], dict[str, list[dict]]]:
    """Return the per-file audit rows and the feed records grouped by entity."""
    audit, feeds = [], defaultdict(list)
    for path, content in files.contents(lines).items():
        entity, parsed = get_feed_entity(path), records(content)
        if not (entity and parsed):
            audit.append(
                (path, entity, "unreadable" if entity else "ignored", None, None)
            )
            continue
        header, *rows = parsed
        if entity == "movement":
            header = [
                values.trim(name).replace("'", "").replace('"', "") for name in header
            ]
            if "DATE" not in header:
                audit.append((path, entity, "no_date_column", None, None))
                continue
        extra_columns = [
            name
            for name in dict.fromkeys(header)
            if name not in (*FEED_HEADERS[entity], *DESCRIPTIVE_HEADERS)
        ]
        row_dicts = [dict(reversed(list(zip(header, row)))) for row in rows]
        numeric_columns = [
            name
            for name in extra_columns
            if any(values.number(row.get(name)) is not None for row in row_dicts)
        ]
        audit.append(
            (
                path,
                entity,
                "ready",
                len(rows),
                ";".join(numeric_columns) if entity == "movement" else None,
            )
        )
        feeds[entity] += [
            {column: row.get(name) for name, column in FEED_HEADERS[entity].items()}
            | {
                "source_file": path,
                "record_no": record_no,
                "row_id": f"{path}#{record_no}",
            }
            | {"own_counts": {name: row.get(name) for name in extra_columns}}
            for record_no, row in enumerate(row_dicts, 1)
        ]
    return audit, feeds
