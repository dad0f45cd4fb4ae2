"""Load a data directory for the reference model. Results are cached across tests and must not be mutated."""

from functools import cache

from tests.model import files, shapes
from tests.model.registry import InMemoryRegistry
from tests.support import read_rows

rows = cache(read_rows)


def registry(data_dir: str) -> InMemoryRegistry:
    return InMemoryRegistry(
        *(
            rows(data_dir, name)
            for name in ("farms", "enterprises", "movements", "admin_units")
        )
    )


@cache
def permits(data_dir: str) -> list[dict]:
    return files.ingest(rows(data_dir, "permit_lines"))[0]


@cache
def directory(data_dir: str) -> list[dict]:
    return files.directory(rows(data_dir, "directory_lines"))


@cache
def centroids(data_dir: str) -> dict[int, dict]:
    return shapes.centroids(rows(data_dir, "boundaries"))
