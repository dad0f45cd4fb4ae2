"""Read the farm, enterprise and movement CSV feeds sent by field offices.

The folders also contain conflict files, extracts and backups, so feed files are selected by name, and an audit reports
the status of every file.
"""

from pyspark.sql import DataFrame, SparkSession

from droveway.frames.columns import QUOTE_CHARS, empty_table
from droveway.frames.grouping import summarize
from droveway.frames.joins import checkpoint_and_size, lookup
from droveway.frames.ordering import FileOrder
from droveway.functions.numbers import is_number
from droveway.functions.sql import first_that_applies, literal, literals, matches
from droveway.functions.text import trim
from droveway.schemas import LINES
from droveway.sources.csv_files import CsvFiles, header_positions
from droveway.sources.filesystem import Folder
from droveway.sources.lines import archived_lines, folder_lines
from droveway.sources.tables import read_table
from droveway.vocabulary import DESCRIPTIVE_HEADERS, FEED_FILE_PATTERNS, FEED_HEADERS

# Human-readable reference for locating a feed record in its source file.
RECORD_NAME = "concat(source_file, '#', record_no)"

_ENTITY_EXPR = first_that_applies(
    {
        entity: matches("file_name", pattern)
        for entity, pattern in FEED_FILE_PATTERNS.items()
    }
)
_IS_FEED_FILE = f"({_ENTITY_EXPR} IS NOT NULL)"


def read_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read lines from a folder's ``feed_lines.parquet`` archive, falling back to its files; empty if the folder is missing."""
    if Folder(spark, folder).exists("feed_lines.parquet"):
        return archived_lines(read_table(spark, folder, "feed_lines"))
    if Folder(spark, folder).exists():
        return folder_lines(spark, folder, _IS_FEED_FILE)
    return archived_lines(empty_table(spark, LINES))


class FeedFiles:
    """Parses the feed files in a DataFrame of lines. Their names start with ``farms/``, ``enterprise/`` or ``movement/``."""

    def __init__(self, lines: DataFrame):
        csv = CsvFiles(lines, _IS_FEED_FILE)
        self._records = csv.records
        self._files, self._size = checkpoint_and_size(_layouts(csv.files))

    def audit(self) -> DataFrame:
        """Return each file's entity and status and, for ready files, the record count and the count columns in use."""
        numeric_columns = (
            f"filter(counted, own -> {is_number('get(fields, own.position)')})"
        )
        used_count_columns = summarize(
            self._ready("movement")
            .selectExpr("file_name", f"inline({numeric_columns})")
            .distinct(),
            ["file_name"],
            labels="array_join(sort_array(collect_list(struct(position, name))).name, ';')",
        )
        return self._files.join(used_count_columns, "file_name", "left").selectExpr(
            "file_name",
            "entity",
            "status",
            "IF(status = 'ready', records, NULL) AS records",
            "IF(status = 'ready' AND entity = 'movement', coalesce(labels, ''), NULL) AS count_columns",
        )

    def require_readable(self, *entities: str) -> None:
        """Raise ``ValueError`` if any feed file for the given entities is unreadable."""
        if unreadable_file := self._files.filter(
            f"entity IN ({literals(entities)}) AND status = 'unreadable'"
        ).first():
            raise ValueError(
                f"{unreadable_file.file_name} cannot be read; mend it or take it out of the feed."
            )

    def feeds(self) -> dict[str, DataFrame]:
        """Return the records of each entity's ready files, with a ``row_id`` ordered by file name and ``record_no``.

        Count columns vary between movement files, so they are returned in ``own_counts`` as an array of label and cell
        structs. Fields that the load does not use are kept in ``other_fields`` to help diagnose rejected records.
        """
        file_order = FileOrder(self._files.selectExpr("file_name AS source_file"))

        def labelled_cells_expr(columns: str) -> str:
            return f"transform({columns}, own -> struct(own.name AS label, get(fields, own.position) AS cell))"

        def build_feed(entity: str) -> DataFrame:
            known_fields = (
                f"get(fields, positions[{i}]) AS {name}"
                for i, name in enumerate(FEED_HEADERS[entity].values())
            )
            count_fields = (
                [f"{labelled_cells_expr('counted')} AS own_counts"]
                if entity == "movement"
                else []
            )
            other_fields = f"{labelled_cells_expr('unused')} AS other_fields"
            return self._ready(entity).selectExpr(
                "file_name AS source_file",
                "record_no",
                *known_fields,
                *count_fields,
                other_fields,
            )

        return {
            entity: file_order.number(build_feed(entity)) for entity in FEED_HEADERS
        }

    def _ready(self, entity: str) -> DataFrame:
        ready_files = self._files.filter(
            f"status = 'ready' AND entity = {literal(entity)}"
        )
        return lookup(
            self._records, ready_files, ["file_name"], "inner", table_bytes=self._size
        )


def _layouts(files: DataFrame) -> DataFrame:
    """Add each file's ``entity``, ``status``, known column ``positions``, and its ``counted`` and ``unused`` columns."""
    cleaned_header = f"transform(header, field -> translate({trim('field')}, {literal(QUOTE_CHARS)}, ''))"
    status = first_that_applies(
        {
            "ignored": "entity IS NULL",
            "unreadable": "NOT readable",
            "no_date_column": "entity = 'movement' AND NOT array_contains(names, 'DATE')",
        },
        otherwise="ready",
    )
    position_cases = " ".join(
        f"WHEN '{entity}' THEN {header_positions(names, 'names')}"
        for entity, names in FEED_HEADERS.items()
    )
    columns = "transform(names, (name, position) -> named_struct('name', name, 'position', position))"
    non_count_headers = (
        f"array({literals([*FEED_HEADERS['movement'], *DESCRIPTIVE_HEADERS])})"
    )
    is_count_column = f"NOT array_contains({non_count_headers}, own.name) AND array_position(names, own.name) = own.position + 1"
    unused_columns = f"filter(array_except({columns}, counted), own -> NOT array_contains(positions, own.position))"
    return (
        files.selectExpr("*", f"{_ENTITY_EXPR} AS entity")
        .selectExpr("*", f"IF(entity = 'movement', {cleaned_header}, header) AS names")
        .selectExpr(
            "*", f"{status} AS status", f"CASE entity {position_cases} END AS positions"
        )
        .selectExpr(
            "*",
            f"filter({columns}, own -> entity = 'movement' AND {is_count_column}) AS counted",
        )
        .selectExpr("* EXCEPT (header, names, readable)", f"{unused_columns} AS unused")
    )
