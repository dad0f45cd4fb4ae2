"""A versioned store of immutable Parquet tables with atomic multi-table commits.

Each version is a numbered subdirectory that becomes visible to readers once its commit marker exists::

    3_curate/000001/movements/_file_year=2023/part-...
    3_curate/000001/report/...
    3_curate/000001/_MANIFEST.json
    3_curate/000001/_SAVED

A job that fails halfway therefore commits nothing, and a job can write the next version of a table that it
is still reading. The manifest lists the active file groups of all tables. A single writer is assumed.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import copy
from functools import partial
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from droveway.frames import joins
from droveway.frames.columns import empty_table
from droveway.frames.scratch import checkpoint_and_measure
from droveway.session import run_concurrently
from droveway.sources import manifest
from droveway.sources.buckets import Buckets, parse_bucket_id, files_of_buckets
from droveway.sources.filesystem import Folder, escape_glob
from droveway.sources.manifest import FileGroup, TableSnapshot


class Output(NamedTuple):
    """A DataFrame to save, with its write options.

    ``split_by`` partitions the table by one or more columns, and ``buckets`` buckets it by a key instead.
    ``skip_if_empty`` writes no data file if there are no rows. The maximum value of ``id_column`` is recorded in
    the manifest.

    The remaining options apply to append tables. ``replaces_earlier`` overwrites all earlier versions, and
    ``replaces_parts`` overwrites the partitions with the given values (as strings). When a partition or bucket would
    reach ``gather_at`` file groups, its small ones are compacted with the new rows, applying ``fold`` to the union.
    """

    table: DataFrame
    split_by: str | Sequence[str] = ()
    skip_if_empty: bool = False
    id_column: str | None = None
    replaces_earlier: bool = False
    replaces_parts: Collection[str | None] = ()
    buckets: Buckets | None = None
    gather_at: int | None = None
    fold: Callable[[DataFrame], DataFrame] | None = None


Outputs = Mapping[str, DataFrame | Output]


class Store:
    """Reads and writes the versioned tables under one root directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._since = 1
        self._known: tuple[int, dict[str, TableSnapshot]] = 0, {}

    def newest(self) -> "Store":
        """Return a view of the store restricted to the latest committed version."""
        version, view = self._current()[0], copy(self)
        view._since = max(version, 1)
        return view

    @contextmanager
    def new_version(
        self, label: str = ""
    ) -> Iterator[Callable[[Outputs], dict[str, DataFrame]]]:
        """Start a version and yield a function that writes tables and returns them read back from storage.

        All writes are committed atomically when the block exits without an error.
        """
        (base_version, snapshots), version = self._current(), self._last_started() + 1
        self.folder.touch(f"{version:06d}/_STARTED")
        snapshots = dict(snapshots)

        def write_table(name: str, output: DataFrame | Output) -> DataFrame:
            output = output if isinstance(output, Output) else Output(output)
            snapshots[name] = self._write(
                version, name, output, snapshots.get(name, TableSnapshot())
            )
            return self._read([f"{version:06d}/{name}"], output.table.schema)

        def write_tables(outputs: Outputs) -> dict[str, DataFrame]:
            write_tasks = (
                partial(write_table, name, output) for name, output in outputs.items()
            )
            return dict(zip(outputs, run_concurrently(self.spark, *write_tasks)))

        yield write_tables
        if self._current()[0] != base_version:
            raise RuntimeError(
                f"Another writer has published in {self.folder.path}; version {version} is abandoned."
            )
        self.folder.write(
            f"{version:06d}/_MANIFEST.json", manifest.serialize_manifest(snapshots)
        )
        self.folder.touch(
            f"{version:06d}/_SAVED-{label}" if label else f"{version:06d}/_SAVED"
        )
        self._known = version, snapshots

    def save(self, outputs: Outputs, label: str = "") -> dict[str, DataFrame]:
        """Commit the tables as one version and return them read back from storage."""
        with self.new_version(label) as write_tables:
            return write_tables(outputs)

    def has_saved(self, label: str = "") -> bool:
        """Return whether a version with this label (or any version, if no label is given) has been committed."""
        if not label:
            return self._current()[0] >= self._since
        return any(
            int(marker.split("/")[0]) >= self._since
            for marker in self.folder.find(f"[0-9]*/_SAVED-{label}")
        )

    def holds(self, name: str) -> bool:
        """Return whether the table exists in any visible version."""
        return self.describe(name).last_version >= self._since

    def describe(self, name: str) -> TableSnapshot:
        """Return the table's snapshot from the latest manifest."""
        return self._current()[1].get(name, TableSnapshot())

    def latest(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read only the latest version of a table. ``schema`` defaults to the schema it was saved with."""
        snapshot = self.describe(name)
        file_groups = [
            group for group in snapshot.pieces if group.version == snapshot.last_version
        ]
        return self._read(
            self._paths(name, file_groups), schema or self._saved_schema(name)
        )

    def appended(
        self, name: str, schema: StructType | None = None, pruned_by: str | None = None
    ) -> DataFrame:
        """Read an append table across all of its versions.

        If the table is partitioned by ``pruned_by``, filters on that column use partition pruning.
        """
        snapshot = self.describe(name)
        schema = schema or self._saved_schema(name)
        if not (pruned_by and (paths := self._paths(name, snapshot.pieces))):
            return self._read(
                self._paths(name, snapshot.pieces), schema, snapshot.buckets
            )
        partition_field = StructField(f"_{pruned_by}", schema[pruned_by].dataType)
        # Each version is a separate partition root, which Spark would otherwise reject as a conflicting layout.
        reader = self.spark.read.options(
            basePath=self.folder.path, ignoreInvalidPartitionPaths=True
        )
        df = reader.schema(StructType([*schema, partition_field])).parquet(
            *map(self._glob, paths)
        )
        return df.withColumn(pruned_by, F.col(partition_field.name)).select(
            schema.names
        )

    def matching(
        self, name: str, keys_df: DataFrame, schema: StructType | None = None
    ) -> DataFrame:
        """Return the rows of a bucketed table whose key appears in the single-column ``keys_df``.

        Only the buckets of those keys are scanned, and within their sorted files only the min/max key range.
        The stored rows are not shuffled: a small key set is broadcast, and a large one is shuffled to the buckets.
        """
        snapshot = self.describe(name)
        schema = schema or self._saved_schema(name)
        if not snapshot.pieces:
            return empty_table(self.spark, schema)
        key = snapshot.buckets.key
        keys_df = (
            keys_df.select(keys_df[0].cast(schema[key].dataType).alias(key))
            .dropna()
            .distinct()
        )
        metrics = (
            f"to_json(collect_set({snapshot.buckets.of_row}))",
            f"min({key})",
            f"max({key})",
        )
        keys_df, size, buckets, min_key, max_key = checkpoint_and_measure(
            keys_df, joins.size_in_bytes(keys_df), *metrics
        )
        buckets = set(json.loads(buckets))
        paths = self._paths(
            name, [group for group in snapshot.pieces if group.part in buckets]
        )
        df = self._read(paths, schema, snapshot.buckets).filter(
            F.col(key).between(min_key, max_key)
        )
        return df.join(
            keys_df.hint("broadcast" if size <= joins.BROADCAST_BYTES else "merge"),
            key,
            "left_semi",
        )

    def by_year(
        self,
        name: str,
        schema: StructType,
        year: str | None = None,
        **filters: Collection[str],
    ) -> DataFrame:
        """Read a table in which each version overwrites the file years it covers, optionally for one year only.

        If the table has other partition columns before the year, ``filters`` gives the partition values to read.
        """
        # A version covers a year if any of its tables does, so a rerun can also clear that year in one table.
        year_versions = {
            group.value: group.version
            for group in sorted(self._yearly())
            if year in (None, group.value)
        }
        file_groups = [
            group
            for group in self._yearly(name)
            if year_versions.get(group.value) == group.version
        ]
        for column, values in filters.items():
            file_groups = [
                group for group in file_groups if group.values[column] in values
            ]
        return self._read(self._paths(name, file_groups), schema)

    def years(self, name: str | None = None) -> list[str]:
        """Return the sorted file years with rows in any version of the table, or of any table if none is named."""
        return sorted({group.value for group in self._yearly(name)})

    def highest_id(self, name: str, column: str) -> int:
        """Return the maximum id across all versions, at least 0. Scans files only if a version did not record it."""
        if (max_id := self.describe(name).highest_id) is not None:
            return max_id
        ids_df = self._read([f"[0-9]*/{name}"], StructType().add(column, "long"))
        return ids_df.selectExpr(f"greatest(max({column}), 0)").first()[0]

    def remembered(self, name: str, compute: Callable[[], Sequence[int]]) -> list[int]:
        """Return integers that never change, computing them on first use and persisting them for later jobs."""
        if cache_files := self.folder.find(f"_notes/{name}=*"):
            return [int(value) for value in cache_files[0].split("=")[-1].split("_")]
        values = list(compute())
        self.folder.touch(f"_notes/{name}={'_'.join(map(str, values))}")
        return values

    def _current(self) -> tuple[int, dict[str, TableSnapshot]]:
        """Return the latest committed version number and its manifest."""
        for version in range(self._last_started(), self._known[0], -1):
            if self.folder.find(f"{version:06d}/_SAVED*"):
                self._known = version, manifest.deserialize_manifest(
                    self.folder.read(f"{version:06d}/_MANIFEST.json")
                )
                break
        return self._known

    def _last_started(self) -> int:
        """Find the last started version by exponential search, which relies on version numbers having no gaps."""
        version, step = self._known[0], 1
        while step:
            exists = self.folder.exists(f"{version + step:06d}")
            version, step = (
                (version + step, 2 * step) if exists else (version, step // 2)
            )
        return version

    def _saved_schema(self, name: str) -> StructType:
        if (schema := self.describe(name).schema) is None:
            raise ValueError(f"No table {name} has been saved in {self.folder.path}.")
        return StructType.fromJson(schema)

    def _yearly(self, name: str | None = None) -> list[FileGroup]:
        snapshots = [self.describe(name)] if name else self._current()[1].values()
        file_groups = (
            group
            for snapshot in snapshots
            for group in snapshot.pieces
            if group.version >= self._since
        )
        return [group for group in file_groups if "file_year" in group.values]

    def _write(
        self, version: int, name: str, output: Output, previous: TableSnapshot
    ) -> TableSnapshot:
        """Write a table's data files and return its updated snapshot for the manifest."""
        df = output.table
        id_observation = Observation()
        table_dir = f"{version:06d}/{name}"
        existing = [] if output.replaces_earlier else previous.pieces
        retained = [
            group for group in existing if group.value not in output.replaces_parts
        ]
        if to_compact := (
            manifest.select_groups_to_compact(retained, output.gather_at)
            if output.gather_at
            else []
        ):
            df = df.union(self._read(self._paths(name, to_compact), df.schema))
            df = output.fold(df) if output.fold else df
        partition_columns = (
            [output.split_by] if isinstance(output.split_by, str) else output.split_by
        )
        is_compacted = bool(to_compact or output.replaces_parts)
        if output.buckets:
            df = df.repartition(output.buckets.count, output.buckets.key)
        elif is_compacted:
            df = df.hint("rebalance", *partition_columns)
        if output.id_column:
            df = df.observe(
                id_observation, F.expr(f"greatest(max({output.id_column}), 0) AS id")
            )

        if output.buckets:
            output.buckets.write(df, f"{self.folder.uri}/{table_dir}")
        else:
            # Partition by column copies so the originals stay in the files and several versions can be read together.
            # A partitioned write also creates files only as rows arrive, which avoids a separate emptiness check.
            partition_exprs = {f"_{column}": column for column in partition_columns}
            if output.skip_if_empty and not partition_exprs:
                partition_exprs["_rows"] = "'all'"
            output_df = df.selectExpr(
                "*",
                *(f"{expr} AS {column}" for column, expr in partition_exprs.items()),
            )
            output_df.write.partitionBy(list(partition_exprs)).parquet(
                f"{self.folder.path}/{table_dir}"
            )

        tracks_max_id = output.id_column and previous.highest_id is not None
        return TableSnapshot(
            last_version=version,
            times_saved=previous.times_saved + 1,
            schema=output.table.schema.jsonValue(),
            buckets=output.buckets,
            pieces=sorted({*retained} - {*to_compact})
            + self._written(version, name, output, is_compacted),
            is_whole=previous.is_whole or output.replaces_earlier,
            whole_parts=list(
                dict.fromkeys([*previous.whole_parts, *output.replaces_parts])
            ),
            highest_id=(
                max(previous.highest_id, id_observation.get["id"])
                if tracks_max_id
                else None
            ),
        )

    def _written(
        self, version: int, name: str, output: Output, is_compacted: bool
    ) -> list[FileGroup]:
        parts = defaultdict(list)
        for path, size in self.folder.files(f"{version:06d}/{name}").items():
            if path.endswith(".parquet"):
                parts[
                    parse_bucket_id(path) if output.buckets else path.rpartition("/")[0]
                ].append(size)
        return [
            FileGroup(version, part, len(sizes), sum(sizes), len(parts), is_compacted)
            for part, sizes in parts.items()
        ]

    def _paths(self, name: str, file_groups: Sequence[FileGroup]) -> list[str]:
        """Return a minimal list of glob patterns covering the file groups visible in this view."""
        paths = []
        visible = sorted(group for group in file_groups if group.version >= self._since)
        for (version, total_parts), groups in groupby(
            visible, key=lambda group: (group.version, group.out_of)
        ):
            table_dir, parts = f"{version:06d}/{name}", [group.part for group in groups]
            if len(parts) == total_parts:
                paths.append(table_dir)
            elif isinstance(parts[0], int):
                paths.append(f"{table_dir}/{files_of_buckets(parts)}")
            else:
                paths += (f"{table_dir}/{escape_glob(part)}" for part in parts)
        return paths

    def _read(
        self, paths: list[str], schema: StructType, bucket_spec: Buckets | None = None
    ) -> DataFrame:
        if not paths:
            return empty_table(self.spark, schema)
        if bucket_spec:
            return bucket_spec.read(
                self.spark,
                f"{escape_glob(self.folder.uri)}/{{{','.join(paths)}}}",
                schema,
            )
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", "true")
            .parquet(*map(self._glob, paths))
        )

    def _glob(self, pattern: str) -> str:
        return f"{escape_glob(self.folder.path)}/{pattern}"
