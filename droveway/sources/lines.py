"""Read delivered text files into one DataFrame of lines: ``file_name``, ``block``, ``line_bytes`` and ``error``.

Each file is split into blocks, ordered by ascending ``block`` and small enough for one task. Lines are kept as bytes so
that encoding errors are detected instead of being masked by replacement characters. A row with a non-null ``error``
represents the part of a block that could not be read.

A delivery is either a folder of files, whose blocks are read sequentially, or an archive: an unordered Parquet table
with one row per line, where ``line_id`` defines the line order.
"""

import json
import uuid
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from droveway.frames.ordering import extract_block_id
from droveway.sources.filesystem import Folder
from droveway.sources.folder_source import FolderSource, list_files

# Without this setting, an availableNow query would stop after replaying an uncommitted batch instead of catching up.
_AVAILABLE_NOW_WRAPPER_CONF = "spark.sql.streaming.triggerAvailableNowWrapper.enabled"

_format_names: WeakKeyDictionary[SparkSession, str] = WeakKeyDictionary()


def archived_lines(archive: DataFrame) -> DataFrame:
    """Return the lines of an archive table, whose ``line_id`` defines their order."""
    block_expr = f"{extract_block_id('line_id')} AS block"
    return archive.selectExpr(
        "file_name", block_expr, "line_id", "line_bytes", "string(NULL) AS error"
    )


def list_folder_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file_name`` of every file under a folder, including hidden and empty files."""
    return _names(spark, list(list_files(Folder(spark, folder).resolved_uri)))


def folder_lines(
    spark: SparkSession, folder: str, file_filter: str = "true"
) -> DataFrame:
    """Read the lines of the files currently under a folder, in parallel blocks.

    Files whose ``file_name`` does not satisfy the ``file_filter`` SQL predicate are not opened. Like zero-byte files,
    they yield one empty line so that they still appear in an audit.
    """
    listing = list_files(Folder(spark, folder).resolved_uri)
    for (name,) in (
        _names(spark, list(listing)).filter(f"({file_filter}) IS NOT TRUE").collect()
    ):
        listing[name] = [0]
    bytes_per_core = (
        sum(size for size, *_ in listing.values())
        // spark.sparkContext.defaultParallelism
    )
    options = _source_options(spark, folder, bytes_per_core)
    return (
        spark.read.format(_register_source(spark))
        .options(**options, listing=json.dumps(listing))
        .load()
    )


def stream_folder_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the lines of files as they arrive, regardless of name or age. A file never spans micro-batches.

    Move files in once they are complete, or write them under a name that the job ignores and then rename them. A file
    is read only once while its name remains in the folder. To reprocess it, remove it until the stream has polled the
    folder again, or give it a new name.
    """
    spark.conf.set(
        _AVAILABLE_NOW_WRAPPER_CONF,
        spark.conf.get(_AVAILABLE_NOW_WRAPPER_CONF, None) or "true",
    )
    options = _source_options(spark, folder)
    return spark.readStream.format(_register_source(spark)).options(**options).load()


def with_line_id(lines: DataFrame) -> DataFrame:
    """Add a ``line_id`` in read order if there is none. Lines without one must come directly from a scan."""
    if "line_id" in lines.columns:
        return lines
    return lines.selectExpr("*", "monotonically_increasing_id() AS line_id")


def fail_on_read_error(value_expr: str) -> str:
    """Wrap a SQL expression so that it raises on rows with a read error.

    Use this in a second pass over a file that was readable, where a new error must not be mistaken for end of file.
    """
    message_expr = "concat(file_name, ' could be read at first but not again. ', error)"
    return f"IF(error IS NULL, {value_expr}, raise_error({message_expr}))"


def _names(spark: SparkSession, file_names: list[str]) -> DataFrame:
    return spark.createDataFrame(
        pa.table({"file_name": pa.array(file_names, pa.string())})
    )


def _register_source(spark: SparkSession) -> str:
    """Register the data source once per session and return its format name.

    The name has a random suffix because Spark rejects a name that another session or thread has just registered.
    """
    if spark not in _format_names:
        format_name = f"{FolderSource.name()}_{uuid.uuid4().hex[:8]}"

        class NamedSource(FolderSource):
            @classmethod
            def name(cls) -> str:
                return format_name

        spark.dataSource.register(NamedSource)
        _format_names[spark] = format_name
    return _format_names[spark]


def _source_options(
    spark: SparkSession, folder: str, bytes_per_core: int = 2**63
) -> dict[str, str | int]:
    """Return the source options: the folder URI and a block size derived from Spark's file split settings."""
    sql_conf = spark._jsparkSession.sessionState().conf()
    block_bytes = min(
        sql_conf.filesMaxPartitionBytes(),
        max(sql_conf.filesOpenCostInBytes(), bytes_per_core, 1),
    )
    return {"uri": Folder(spark, folder).resolved_uri, "block_bytes": block_bytes}
