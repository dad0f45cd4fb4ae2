"""Multi-probe locality-sensitive hashing (LSH) with p-stable hashes, for maximum inner product search.

Vectors are scaled into the unit ball and mapped onto a sphere with one extra dimension, where a larger inner product
means a smaller Euclidean distance (Neyshabur and Srebro, 2015). Each hash is a Gaussian projection quantized into slots
(Datar et al., 2004), and a table's bucket is a tuple of those slots. A near neighbour outside the query's bucket most
likely lies just across the slot boundaries closest to the query, so those buckets are probed too, in ascending order
of squared distance to their boundaries (Lv et al., 2007).
"""

import heapq
from dataclasses import dataclass

import numpy as np

# A bucket key modulo this value is the index of its table.
MAX_TABLES = 256


@dataclass(frozen=True)
class IndexOptions:
    """LSH index parameters. More tables, probes or width increase recall; more hashes make buckets smaller.

    Each table stores a copy of the vectors, so the defaults use few tables and many probes. ``width`` is the slot
    width as a multiple of the neighbour distance. That distance is estimated by an exact search on at most
    ``sample_queries`` queries, so recall does not depend on the scale or density of the data.
    """

    tables: int = 4
    hashes: int = 10
    probes: int = 512
    width: float = 2.8
    sample_queries: int = 64
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.tables, self.hashes, self.probes, self.width, self.sample_queries)
            <= 0
            or self.tables > MAX_TABLES
        ):
            raise ValueError(
                f"An index needs positive sizes and at most {MAX_TABLES} tables."
            )


@dataclass(frozen=True)
class HashFamily:
    """Hash functions for all tables, for vectors with norm at most ``radius``. Seeded, so identical in every task."""

    options: IndexOptions
    radius: float
    slot_width: float

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in each table."""
        scaled = vectors / self.radius
        extra_coord = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
        return self._locate(np.column_stack([scaled, extra_coord]))[0]

    def probes(self, queries: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe for each query across all tables, most likely first."""
        options, num_queries = self.options, len(queries)
        base_keys, slot_offsets, multipliers = self._locate(
            np.column_stack([_l2_normalize(queries), np.zeros(num_queries)])
        )
        perturbations = perturbation_sets(
            options.hashes, -(-2 * options.probes // options.tables)
        ).T
        boundary_distances = np.dstack([slot_offsets, 1 - slot_offsets])
        key_deltas = np.hstack([-multipliers, multipliers])[None]
        boundary_order = np.argsort(boundary_distances, axis=2)
        costs = (
            np.take_along_axis(boundary_distances, boundary_order, 2) ** 2
            @ perturbations
        )
        keys = (
            np.take_along_axis(key_deltas, boundary_order, 2) @ perturbations
            + base_keys[:, :, None]
        )
        probe_indices = np.argsort(costs.reshape(num_queries, -1), axis=1)[
            :, : options.probes
        ]
        return np.take_along_axis(keys.reshape(num_queries, -1), probe_indices, 1)

    def separates(self, dimensions: int) -> bool:
        """Return whether any slot boundary intersects the sphere. If not, each table hashes all vectors to one bucket."""
        projections, shifts, _ = self._draw(dimensions + 1)
        return bool(
            (
                np.linalg.norm(projections, axis=0) >= np.minimum(shifts, 1 - shifts)
            ).any()
        )

    def _draw(self, dimensions: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Generate projections, shifts and key multipliers. Projections for fewer dimensions are a prefix of those for more."""
        rng = np.random.default_rng(self.options.seed)
        shape = (self.options.tables, self.options.hashes)
        shifts = rng.random(shape)
        multipliers = rng.integers(-(2**63), 2**63, shape) * MAX_TABLES
        return (
            rng.standard_normal((dimensions, *shape)) / self.slot_width,
            shifts,
            multipliers,
        )

    def _locate(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the points' bucket keys, their fractional offsets within each slot, and the key delta per slot step."""
        projections, shifts, multipliers = self._draw(points.shape[1])
        slots, slot_offsets = np.divmod(
            np.tensordot(points, projections, 1) + shifts, 1
        )
        return (
            (slots.astype(np.int64) * multipliers).sum(axis=2)
            + np.arange(len(multipliers)),
            slot_offsets,
            multipliers,
        )


def perturbation_sets(num_hashes: int, num_sets: int) -> np.ndarray:
    """Return the ``num_sets`` sets of slot boundaries with the lowest expected crossing cost, as rows of a 0/1 matrix.

    Column ``j`` is the query's ``j``-th nearest boundary. It bounds the same slot as column ``2 * num_hashes - 1 - j``,
    so no set contains both. The first set is empty and corresponds to the query's own bucket.
    """
    num_boundaries = 2 * num_hashes
    sets, heap = [()], [(2, (0,))]
    while heap and len(sets) < num_sets:
        _, candidate = heapq.heappop(heap)
        if not any(
            num_boundaries - 1 - boundary in candidate for boundary in candidate
        ):
            sets.append(candidate)
        if (next_boundary := candidate[-1] + 1) < num_boundaries:
            for successor in (
                (*candidate[:-1], next_boundary),
                (*candidate, next_boundary),
            ):
                heapq.heappush(
                    heap,
                    (
                        sum((boundary + 1) * (boundary + 2) for boundary in successor),
                        successor,
                    ),
                )
    return np.array(
        [
            [boundary in candidate for boundary in range(num_boundaries)]
            for candidate in sets
        ],
        np.int64,
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=-1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=-1, keepdims=True)
