"""p-stable LSH tables for maximum inner product search, with multi-probe queries.

An extra coordinate maps all vectors onto a sphere, where the largest inner product is the smallest distance
(Neyshabur and Srebro, 2015). A bucket is identified by the slots floor((a.x + b) / w) of several Gaussian
projections a (Datar et al., 2004). A query also probes buckets that are one slot off in some projections, closest
boundaries first, as those are the most likely to contain its neighbours (Lv et al., "Multi-Probe LSH", 2007).
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

from cratecast.functions.draws import SEED

# Slot width, as a multiple of the RMS distance between a query and its neighbours.
SLOT_WIDTH = 2.0
TARGET_BUCKET_ROWS = 64
MAX_HASHES = 32
MAX_PROBES = 256


def project_to_sphere(vectors: np.ndarray, radius: float | np.ndarray) -> np.ndarray:
    """Project vectors with a norm of at most `radius` onto the unit sphere by adding one dimension."""
    scaled = vectors / radius
    return np.column_stack([scaled, np.sqrt((1 - (scaled**2).sum(axis=1)).clip(0))])


def project_queries_to_sphere(queries: np.ndarray) -> np.ndarray:
    """Normalize queries onto the same unit sphere. A query's norm does not affect the ranking of its results."""
    return project_to_sphere(queries, np.linalg.norm(queries, axis=1, keepdims=True))


@dataclass(frozen=True)
class HashTables:
    """LSH functions indexed by table, hash and dimension, already divided by the slot width."""

    directions: np.ndarray
    shifts: np.ndarray
    # A bucket key is the dot product of its slots and these odd multipliers, so an adjacent key takes one addition.
    strides: np.ndarray
    radius: float
    probes: int

    @classmethod
    def draw(
        cls,
        tables: int,
        num_hashes: int,
        num_dims: int,
        radius: float,
        slot_width: float = 1.0,
    ) -> HashTables:
        """Create random single-probe tables. With zero hashes, each table has one bucket and the search is exact."""
        rng = np.random.default_rng(SEED)
        directions = (
            rng.standard_normal((tables, num_hashes, num_dims + 1)) / slot_width
        )
        return cls(
            directions,
            rng.random((tables, num_hashes)),
            rng.integers(2**63, size=num_hashes) | 1,
            radius,
            1,
        )

    @classmethod
    def tune(
        cls,
        queries: np.ndarray,
        neighbours: np.ndarray,
        num_rows: int,
        radius: float,
        tables: int,
        recall: float,
    ) -> HashTables:
        """Return the most selective tables that reach the target `recall`, using as few probes as possible.

        `queries` and `neighbours` are aligned, with one row per ground-truth (query, neighbour) pair.
        """
        points = project_to_sphere(neighbours, radius)
        rms_distance = math.sqrt(
            ((project_queries_to_sphere(queries) - points) ** 2).sum(axis=1).mean()
        )
        full_tables = cls.draw(
            tables,
            MAX_HASHES,
            queries.shape[1],
            radius,
            SLOT_WIDTH * max(rms_distance, 0.01),
        )
        slots = np.floor(full_tables._positions(points))
        # The slot collision rate of unrelated rows determines how many hashes give the target bucket size.
        collision_rate = np.clip(
            (slots == np.roll(slots, len(slots) // 2, axis=0)).mean(), 0.01, 0.99
        )
        unique_queries, query_indices = np.unique(queries, axis=0, return_inverse=True)
        for num_hashes in range(
            min(
                MAX_HASHES,
                math.ceil(math.log(TARGET_BUCKET_ROWS / num_rows, collision_rate)),
            ),
            0,
            -1,
        ):
            hash_params = (
                full_tables.directions[:, :num_hashes],
                full_tables.shifts[:, :num_hashes],
                full_tables.strides[:num_hashes],
            )
            candidate = cls(*hash_params, radius, MAX_PROBES)
            sequences = candidate.probe_sequences(unique_queries)
            neighbour_buckets = candidate.buckets(neighbours)
            required_probes = np.full(len(neighbours), np.inf)
            for table in range(tables):
                pair_indices, probe_indices = np.nonzero(
                    sequences[query_indices, table] == neighbour_buckets[:, table, None]
                )
                np.minimum.at(required_probes, pair_indices, probe_indices + 1)
            if (
                num_probes := np.quantile(required_probes, recall, method="higher")
            ) <= MAX_PROBES:
                return replace(candidate, probes=int(num_probes))
        return cls.draw(1, 0, queries.shape[1], radius)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket key of each vector in each table."""
        return (
            np.floor(self._positions(project_to_sphere(vectors, self.radius))).astype(
                np.int64
            )
            @ self.strides
        )

    def probe_sequences(self, queries: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe for each query and table, lowest cost first.

        A bucket's cost is the sum of the squared distances to the slot boundaries crossed. Costs are additive over
        the hashes, so pruning to the lowest-cost buckets after each hash does not change the final result.
        """
        slots, fractions = np.divmod(
            self._positions(project_queries_to_sphere(queries)), 1
        )
        keys = (slots.astype(np.int64) @ self.strides)[..., None]
        costs = np.zeros(keys.shape)
        for index, stride in enumerate(self.strides):
            lower_distance = fractions[..., index, None]
            keys = np.concatenate([keys, keys - stride, keys + stride], axis=-1)
            costs = np.concatenate(
                [costs, costs + lower_distance**2, costs + (1 - lower_distance) ** 2],
                axis=-1,
            )
            best_indices = np.argsort(costs, axis=-1, kind="stable")[..., : self.probes]
            keys = np.take_along_axis(keys, best_indices, -1)
            costs = np.take_along_axis(costs, best_indices, -1)
        return keys

    def _positions(self, points: np.ndarray) -> np.ndarray:
        return np.tensordot(points, self.directions, axes=(1, 2)) + self.shifts
