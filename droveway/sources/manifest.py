"""The manifest of a store's current files, saved with each version so that readers need not scan earlier versions."""

import json
from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from droveway.sources.buckets import Buckets

SMALL_FILE_BYTES = 16 * 2**20


class FileGroup(NamedTuple):
    """The files that one version wrote for one partition or bucket of a table.

    ``part`` is a partition subfolder, a bucket number, or empty. ``out_of`` is the number of file groups the version
    wrote, and ``is_packed`` is whether their rows were consolidated into full-size files.
    """

    version: int
    part: str | int
    files: int
    size: int
    out_of: int
    is_packed: bool

    @property
    def value(self) -> str | None:
        """The value of the last partition column, or None for the null partition."""
        value = str(self.part).split("=")[-1]
        return None if value == "__HIVE_DEFAULT_PARTITION__" else value

    @property
    def values(self) -> dict[str, str]:
        """The raw value of each partition column, as it appears in the partition path."""
        return dict(
            segment.removeprefix("_").split("=")
            for segment in str(self.part).split("/")
            if "=" in segment
        )


class TableSnapshot(NamedTuple):
    """The state of a table as of a given version.

    ``is_whole`` is true once a version has overwritten the entire table; ``whole_parts`` lists the partition values
    that were overwritten individually. ``highest_id`` is None if a version did not record its maximum id.
    """

    last_version: int = 0
    times_saved: int = 0
    schema: dict | None = None
    buckets: Buckets | None = None
    pieces: Sequence[FileGroup] = ()
    is_whole: bool = False
    whole_parts: Sequence[str | None] = ()
    highest_id: int | None = 0


def serialize_manifest(snapshots: dict[str, TableSnapshot]) -> str:
    return json.dumps(
        {name: snapshot._asdict() for name, snapshot in snapshots.items()}
    )


def deserialize_manifest(text: str) -> dict[str, TableSnapshot]:
    def parse_snapshot(pieces: list, buckets: list | None, **kwargs) -> TableSnapshot:
        return TableSnapshot(
            pieces=[FileGroup(*group) for group in pieces],
            buckets=buckets and Buckets(*buckets),
            **kwargs
        )

    return {name: parse_snapshot(**fields) for name, fields in json.loads(text).items()}


def select_groups_to_compact(
    file_groups: Iterable[FileGroup], threshold: int
) -> list[FileGroup]:
    """Return the file groups to compact in each partition where one more group would reach the threshold.

    Compaction is size-tiered: a group larger than all smaller ones combined is skipped. A row is therefore rewritten
    only when its group at least doubles in size, and frequent small appends never rewrite the bulk of a table.
    """
    selected = []
    for partition_groups in _group_by_partition(file_groups):
        if len(partition_groups) + 1 >= threshold:
            partition_groups.sort(key=lambda group: group.size)
            while len(partition_groups) > 2 and 2 * partition_groups[-1].size > sum(
                g.size for g in partition_groups
            ):
                partition_groups.pop()
            selected += partition_groups
    return selected


def scattered_parts(file_groups: Iterable[FileGroup]) -> list[str | None]:
    """Return the values of the partitions that have multiple small files.

    A packed file group counts as at most one small file, since it cannot be compacted further.
    """

    def count_small_files(group: FileGroup) -> int:
        return (
            0
            if group.size >= group.files * SMALL_FILE_BYTES
            else 1 if group.is_packed else group.files
        )

    return [
        groups[0].value
        for groups in _group_by_partition(file_groups)
        if sum(map(count_small_files, groups)) > 1
    ]


def _group_by_partition(file_groups: Iterable[FileGroup]) -> Iterable[list[FileGroup]]:
    groups_by_partition = defaultdict(list)
    for group in file_groups:
        groups_by_partition[group.part].append(group)
    return groups_by_partition.values()
