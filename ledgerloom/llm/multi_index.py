"""Inverted multi-index (Babenko and Lempitsky, 2012) over L2-normalized vectors.

Each half of a vector has its own codebook, and a cell is a pair of codes. K centroids per half
give K * K cells, while assigning a vector to a cell takes only 2 * K distance computations.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np

KMEANS_STEPS = 12
_DISTANCES_PER_CHUNK = 2**20


@dataclass(frozen=True)
class MultiIndex:
    """Codebooks for the first and second halves of a vector, with one centroid per row."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, codes: int) -> "MultiIndex":
        """Fit both codebooks by k-means on a shuffled sample of at least ``codes`` unit vectors."""
        return cls(
            *(_kmeans(half, codes) for half in np.array_split(sample, 2, axis=1))
        )

    @property
    def cells(self) -> int:
        """The number of cells in the grid."""
        return len(self.first) * len(self.second)

    @property
    def dimension(self) -> int:
        """The dimensionality of the input vectors."""
        return self.first.shape[1] + self.second.shape[1]

    def traverse(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield arrays of one cell id per vector, in order of increasing distance.

        Uses the multi-sequence algorithm. With both codebooks sorted by distance, the next cell
        is always the first unvisited cell in some row of the grid, so only those are queued.
        """
        halves = np.array_split(vectors, 2, axis=1)
        first_dists, second_dists = map(
            _compute_centroid_distances, halves, (self.first, self.second)
        )
        row_codes = first_dists.argsort(kind="stable")
        column_codes = second_dists.argsort(kind="stable")
        row_dists = np.sort(first_dists)
        column_dists = np.pad(
            np.sort(second_dists), ((0, 0), (0, 1)), constant_values=np.inf
        )
        vec_idx = np.arange(len(vectors))
        next_column = np.zeros(row_dists.shape, int)
        queue = row_dists + column_dists[:, :1]
        for rank in range(self.cells):
            row = queue[:, : rank + 1].argmin(axis=1)
            column = next_column[vec_idx, row]
            yield row_codes[vec_idx, row] * len(self.second) + column_codes[
                vec_idx, column
            ]
            next_column[vec_idx, row] += 1
            queue[vec_idx, row] = (
                row_dists[vec_idx, row] + column_dists[vec_idx, column + 1]
            )

    def nearest_cells(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """Return the ``count`` nearest cells for each vector, starting with its assigned cell."""
        chunks = (
            vectors[span] for span in _make_chunk_slices(len(vectors), len(self.first))
        )
        return np.vstack(
            [np.column_stack(list(islice(self.traverse(c), count))) for c in chunks]
        )

    def visits_for_recall(
        self,
        queries: np.ndarray,
        neighbours: tuple[np.ndarray, ...],
        target_recall: float,
    ) -> int:
        """Return the number of cells to probe per query to reach ``target_recall``.

        ``neighbours`` holds three parallel arrays: the query's row index, a cell id, and the
        weight of that query's true neighbours in the cell.
        """

        def count_probes(span: slice) -> int:
            in_chunk = (span.start <= neighbours[0]) & (neighbours[0] < span.stop)
            rows, cells, weights = (column[in_chunk] for column in neighbours)
            missed = np.ones(len(rows), bool)
            for num_probes, probed_cells in enumerate(self.traverse(queries[span]), 1):
                missed &= probed_cells[rows - span.start] != cells
                if weights[missed].sum() <= (1 - target_recall) * weights.sum():
                    return num_probes
            return self.cells

        return max(map(count_probes, _make_chunk_slices(len(queries), len(self.first))))


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _make_chunk_slices(num_rows: int, codes: int) -> list[slice]:
    """Return row slices that bound the memory used by each chunk's distance matrix."""
    chunk_size = _DISTANCES_PER_CHUNK // codes
    return [
        slice(start, start + chunk_size) for start in range(0, num_rows, chunk_size)
    ]


def _compute_centroid_distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Compute squared point-to-centroid distances, omitting each point's constant norm term."""
    return (codebook**2).sum(axis=1) - 2 * points @ codebook.T


def _kmeans(points: np.ndarray, codes: int) -> np.ndarray:
    codebook = points[:codes].copy()
    chunks = [points[span] for span in _make_chunk_slices(len(points), codes)]
    for _ in range(KMEANS_STEPS):
        labels = np.concatenate(
            [
                _compute_centroid_distances(chunk, codebook).argmin(axis=1)
                for chunk in chunks
            ]
        )
        sums = np.zeros_like(codebook)
        counts = np.bincount(labels, minlength=codes)
        np.add.at(sums, labels, points)
        codebook[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return codebook
