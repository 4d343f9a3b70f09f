"""Locality-sensitive hashing of unit vectors into the cells of the E8 lattice.

Each hash table randomly projects a vector onto blocks of eight coordinates and quantizes each block to the nearest
lattice point (Conway and Sloane, 1982), giving the vector's home cell. The closest neighbouring cells are also
probed (multi-probe LSH).
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import lru_cache
from itertools import product

import numpy as np

# The 240 shortest vectors of E8: the offsets from a cell to the cells that share a face with it.
NEIGHBOURS = np.array(
    [point for point in product((-1, 0, 1), repeat=8) if sum(map(abs, point)) == 2]
    + [point for point in product((-0.5, 0.5), repeat=8) if sum(point) % 2 == 0]
)
_DOUBLED_NEIGHBOURS = (2 * NEIGHBOURS).astype(np.int64)
_VECTORS_PER_CELL = 256
_CELLS_PER_BLOCK = (64, 1024)
_TRIAL_PAIRS = 10_000


def find_nearest_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point to each row: the closer of the integer and half-integer candidates."""
    integer = _nearest_with_even_sum(points)
    half_integer = _nearest_with_even_sum(points - 0.5) + 0.5
    integer_is_closer = ((points - integer) ** 2).sum(axis=1) <= (
        (points - half_integer) ** 2
    ).sum(axis=1)
    return np.where(integer_is_closer[:, None], integer, half_integer)


@dataclass(frozen=True)
class LatticeHash:
    """``tables`` independent projections onto ``blocks`` copies of E8; a larger ``scale`` makes the cells smaller."""

    tables: int
    blocks: int
    scale: float
    probes: int
    seed: int

    @classmethod
    def sized_for(
        cls, n_vectors: int, threshold: float, recall: float, probes: int, seed: int
    ) -> LatticeHash:
        """Size cells for a few hundred unrelated vectors each, with enough tables for ``recall`` at ``threshold``.

        Under Gaussian projections, collisions depend only on the angle between two vectors, so the per-table
        collision probability can be estimated from simulated pairs without reading any data.
        """
        n_cells = max(n_vectors / _VECTORS_PER_CELL, _CELLS_PER_BLOCK[0])
        blocks = math.ceil(math.log(n_cells, _CELLS_PER_BLOCK[1]))
        # Two unrelated vectors collide in a block with probability 1 / (4 pi scale^2)^4.
        base_hash = cls(
            1,
            blocks,
            math.sqrt(n_cells ** (0.25 / blocks) / (4 * math.pi)),
            probes,
            seed,
        )
        rng = np.random.default_rng(seed)
        left, noise = rng.normal(0, base_hash.scale, (2, _TRIAL_PAIRS, 8 * blocks))
        shift = rng.uniform(0, 2, left.shape)
        right = threshold * left + math.sqrt(1 - threshold**2) * noise
        a, b = (
            base_hash._cells_of(points + shift, _build_projection(base_hash, 0, 1)[2])
            for points in (left, right)
        )
        collision_prob = np.clip(
            (probes_home_cell(a, b) | probes_home_cell(b, a)).mean(),
            1 / _TRIAL_PAIRS,
            0.999,
        )
        return replace(
            base_hash, tables=math.ceil(math.log(1 - recall, 1 - collision_prob))
        )

    def cells(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Return the 64-bit ids of each vector's home cell and probed cells.

        Cell ids differ between tables and between vectors of different dimensionality.
        """
        matrix, shift, hash_coeffs = _build_projection(self, table, vectors.shape[1])
        return self._cells_of(
            vectors @ matrix / np.linalg.norm(vectors, axis=1, keepdims=True) + shift,
            hash_coeffs,
        )

    def _cells_of(self, points: np.ndarray, hash_coeffs: np.ndarray) -> np.ndarray:
        block_points = points.reshape(-1, 8)
        centres = find_nearest_points(block_points)
        probe_scores = ((block_points - centres) @ NEIGHBOURS.T).reshape(
            len(points), -1
        )
        home_cell = (2 * centres).astype(np.int64).reshape(points.shape) @ hash_coeffs[
            1:
        ] + hash_coeffs[0]
        neighbour_offsets = (
            hash_coeffs[1:].reshape(-1, 8) @ _DOUBLED_NEIGHBOURS.T
        ).ravel()
        cells = [home_cell]
        for _ in range(self.probes):
            closest = probe_scores.argmax(axis=1)
            probe_scores[np.arange(len(points)), closest] = -np.inf
            cells.append(home_cell + neighbour_offsets[closest])
        return np.stack(cells, axis=1)


def probes_home_cell(query_cells: np.ndarray, target_cells: np.ndarray) -> np.ndarray:
    """Check, row by row, whether the query's cells include the target's home cell."""
    return (query_cells == target_cells[:, :1]).any(axis=1)


@lru_cache(maxsize=256)
def _build_projection(
    hashing: LatticeHash, table: int, dimensions: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rng = np.random.default_rng([hashing.seed, table, dimensions])
    width = 8 * hashing.blocks
    hash_coeffs = rng.integers(-(2**63), 2**63, width + 1)
    return (
        rng.normal(0, hashing.scale, (dimensions, width)),
        rng.uniform(0, 2, width),
        hash_coeffs,
    )


def _nearest_with_even_sum(points: np.ndarray) -> np.ndarray:
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    worst_dims = np.abs(points - rounded)[odd_rows].argmax(axis=1)
    rounded[odd_rows, worst_dims] += np.where(
        points[odd_rows, worst_dims] >= rounded[odd_rows, worst_dims], 1, -1
    )
    return rounded
