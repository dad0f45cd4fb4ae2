"""Read facility directories: Latin-1 files with the names and coordinates of centres, slaughterhouses and fairs."""

from pyspark.sql import DataFrame, SparkSession

from droveway.frames.columns import empty_table
from droveway.functions.numbers import clean_id, parse_coordinate
from droveway.functions.sql import literal, literals
from droveway.functions.text import clean_text, trim
from droveway.schemas import LINES
from droveway.sources.delimited import DelimitedFiles
from droveway.sources.filesystem import Folder
from droveway.sources.lines import archived_lines, folder_lines
from droveway.sources.tables import read_table
from droveway.vocabulary import DIRECTORY_HEADERS, DirectoryHeaders

_IS_DIRECTORY_FILE = (
    f"file_name IN ({literals(f'{site_type}.txt' for site_type in DIRECTORY_HEADERS)})"
)
_SITE_TYPE_EXPR = "substring_index(file_name, '.', 1)"


def read_directory(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a delivery's facilities from its ``directory_lines.parquet`` archive, falling back to its ``info`` folder."""
    delivery = Folder(spark, input_dir)
    if delivery.exists("directory_lines.parquet"):
        lines = archived_lines(read_table(spark, input_dir, "directory_lines"))
    elif delivery.exists("info"):
        lines = folder_lines(spark, f"{input_dir}/info", _IS_DIRECTORY_FILE)
    else:
        lines = archived_lines(empty_table(spark, LINES))
    return parse_directories(lines)


def parse_directories(lines: DataFrame) -> DataFrame:
    """Parse the ``<site type>.txt`` files into one row per record: site type, record number, unit ID, name, coordinates.

    Missing files and columns are tolerated, but a file that is unreadable or has no key column raises an error.
    """
    files = DelimitedFiles(lines.filter(_IS_DIRECTORY_FILE), "ISO-8859-1")
    positions = f"array({', '.join(map(_header_position, DirectoryHeaders._fields))}) AS positions"
    layouts = files.files.selectExpr(
        "* EXCEPT (header)",
        f"{_SITE_TYPE_EXPR} AS site_type",
        f"transform(header, name -> upper({trim('name')})) AS header",
    ).selectExpr("*", positions)

    if invalid_file := layouts.filter(
        "error IS NOT NULL OR positions[0] IS NULL"
    ).first():
        if invalid_file.error:
            raise OSError(
                f"{invalid_file.file_name} cannot be read. {invalid_file.error}"
            )
        raise ValueError(
            f"{invalid_file.file_name} has no key column; its headers are {invalid_file.header}."
        )

    return files.records(layouts, DirectoryHeaders._fields).selectExpr(
        f"{_SITE_TYPE_EXPR} AS site_type",
        "record_no",
        f"{clean_id('unit_id')} AS unit_id",
        f"{clean_text('site_name')} AS site_name",
        f"{parse_coordinate('lat')} AS lat",
        f"{parse_coordinate('lon')} AS lon",
    )


def _header_position(column: str) -> str:
    """Return a SQL expression for the position in ``header`` of a column's first matching alias for the ``site_type``."""
    alias_cases = " ".join(
        f"WHEN {literal(site_type)} THEN array({literals(getattr(headers, column))})"
        for site_type, headers in DIRECTORY_HEADERS.items()
    )
    matching_aliases = f"filter(CASE site_type {alias_cases} END, name -> array_contains(header, name))"
    return f"array_position(header, get({matching_aliases}, 0))"
