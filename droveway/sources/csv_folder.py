"""Export a table as a folder of CSV files, and read such a folder back without data loss."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from droveway.frames.columns import QUOTE_CHARS, conform_to_schema, empty_table
from droveway.frames.joins import checkpoint_and_lookup
from droveway.functions.sql import literal, quoted
from droveway.functions.text import trim
from droveway.sources.csv_files import CsvFiles, header_positions
from droveway.sources.filesystem import Folder
from droveway.sources.lines import folder_lines

# Use RFC 4180 quoting and disable trimming: Spark's writer strips whitespace around values by default.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quoteAll": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_IS_CSV = "endswith(lower(file_name), '.csv')"

# Keep files small enough to open in a spreadsheet.
_RECORDS_PER_FILE = 500_000


def write_csv_folder(df: DataFrame, folder: str, split_by: str) -> None:
    """Write UTF-8 CSV files with headers, partitioned by ``split_by``. The files keep all columns, including that one."""
    (
        df.selectExpr("*", f"{quoted(split_by)} AS _{split_by}")
        .write.options(**_CSV_OPTIONS, maxRecordsPerFile=_RECORDS_PER_FILE)
        .partitionBy(f"_{split_by}")
        .csv(folder)
    )


def read_csv_folder(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read all CSV files under a folder into one DataFrame, matching columns by header name. Empty strings become null.

    A missing or empty folder returns an empty DataFrame. An unreadable file raises an error, since the result
    would be incomplete without it.
    """
    if not Folder(spark, folder).exists():
        return empty_table(spark, schema)
    csv = CsvFiles(
        folder_lines(spark, folder, _IS_CSV), _IS_CSV, exact_line_breaks=True
    )
    if unreadable_file := csv.files.filter(f"{_IS_CSV} AND NOT readable").first():
        raise ValueError(
            f"{unreadable_file.file_name} in {folder} cannot be read as CSV."
        )
    unquoted = f"translate(field, {literal(QUOTE_CHARS)}, '')"
    positions = header_positions(
        schema.names, f"transform(header, field -> {trim(unquoted)})"
    )
    records = checkpoint_and_lookup(
        csv.records,
        csv.files.selectExpr("file_name", f"{positions} AS positions"),
        ["file_name"],
    )
    columns = (
        f"nullif(get(fields, positions[{i}]), '') AS {quoted(name)}"
        for i, name in enumerate(schema.names)
    )
    return conform_to_schema(records.selectExpr(*columns), schema)
