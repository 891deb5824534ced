"""Sparse feature vectors in NumPy, with conversion to and from their DataFrame representation."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.workers import build_list_array, records

VECTOR_TYPE = "array<struct<feature: int, value: float>>"


@dataclass(frozen=True)
class SparseVectors:
    """A batch of ``count`` sparse vectors in coordinate (COO) format, sorted by row and then by feature."""

    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray
    count: int

    @classmethod
    def tally(cls, rows: np.ndarray, features: np.ndarray, count: int) -> SparseVectors:
        """Count the occurrences of each feature in each row."""
        keys, occurrences = np.unique(
            rows.astype(np.int64) << 32 | features, return_counts=True
        )
        return cls(keys >> 32, keys & 0xFFFFFFFF, occurrences.astype(np.float64), count)

    @classmethod
    def from_arrow(cls, column: pa.ChunkedArray) -> SparseVectors:
        """Build vectors from a collected Arrow column of ``VECTOR_TYPE``."""
        entries = pc.list_flatten(column)
        rows = np.repeat(
            np.arange(len(column)), pc.list_value_length(column).to_numpy()
        )
        features, values = (
            pc.struct_field(entries, name).to_numpy() for name in ("feature", "value")
        )
        return cls(rows, features.astype(np.int64), values, len(column))

    def to_arrow(self) -> pa.Array:
        """Convert the vectors to an Arrow column of ``VECTOR_TYPE``."""
        entries = records(
            feature=self.features.astype(np.int32), value=self.values.astype(np.float32)
        )
        return build_list_array(self.rows, entries, self.count)

    def starts(self) -> np.ndarray:
        """Return each row's start offset followed by the total entry count, like a CSR ``indptr`` array."""
        return np.searchsorted(self.rows, np.arange(self.count + 1))

    def take(self, row_indices: np.ndarray) -> SparseVectors:
        """Select the rows at ``row_indices``, reindexed in that order."""
        starts = self.starts()
        rows, entry_indices = spans(starts[row_indices], starts[row_indices + 1])
        return SparseVectors(
            rows,
            self.features[entry_indices],
            self.values[entry_indices],
            len(row_indices),
        )

    def normalised(self) -> SparseVectors:
        """Return the vectors scaled to unit L2 norm."""
        norms = np.sqrt(np.bincount(self.rows, self.values**2, self.count))
        return replace(self, values=self.values / norms[self.rows])

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each vector with the dense vector ``weights``."""
        return np.bincount(self.rows, self.values * weights[self.features], self.count)

    def weighted_sum(self, weights: np.ndarray, num_features: int) -> np.ndarray:
        """Return the dense sum of all vectors, each scaled by its row's weight."""
        return np.bincount(
            self.features, self.values * weights[self.rows], num_features
        )


def spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open integer ranges in order, returning the range index and value of each element."""
    lengths = ends - starts
    range_indices = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_indices,
        np.arange(len(range_indices)) + (ends - np.cumsum(lengths))[range_indices],
    )
