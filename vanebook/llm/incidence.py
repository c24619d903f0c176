"""Sparse text-by-shingle incidence matrices and multiplication of their row blocks."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from vanebook.llm.words import (
    RollingHash,
    Words,
    counts_to_offsets,
    concat_ranges,
    mark_run_starts,
)

_LOWERCASE_TABLE = bytes(range(256)).lower()
_PANEL_COLUMNS = 1024


class Incidence(NamedTuple):
    """Sparse matrix storing each text's sorted, distinct 64-bit shingle hashes in a flat array, with per-text counts."""

    shingles: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, width: int) -> "Incidence":
        """Build the matrix from ASCII-lowercased shingles of ``width`` words.

        A shorter text produces one shingle, or none if it has no words.
        """
        words = Words.of(texts)
        hashes = Words(
            words.data.translate(_LOWERCASE_TABLE),
            words.starts,
            words.ends,
            words.first,
        ).hashes()
        lengths = np.minimum(words.counts, width)
        counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
        shingles = RollingHash(hashes).of_runs(
            concat_ranges(words.first[:-1], counts), np.repeat(lengths, counts)
        )
        for row in np.split(shingles, np.cumsum(counts)):
            row.sort()
        row_indices = cls(shingles, counts).owners
        is_run_start = mark_run_starts(row_indices, shingles)
        return cls(
            shingles[is_run_start],
            np.bincount(row_indices[is_run_start], minlength=len(counts)),
        )

    @classmethod
    def from_arrow(cls, shingle_lists: pa.ListArray) -> "Incidence":
        return cls(
            shingle_lists.flatten().to_numpy(),
            shingle_lists.value_lengths().to_numpy().astype(np.int64),
        )

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            counts_to_offsets(self.sizes).astype(np.int32), self.shingles.view(np.int64)
        )

    @property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def overlaps(self, other: "Incidence") -> np.ndarray:
        """Count the shingles shared by each pair of rows by multiplying this matrix by the transpose of ``other``.

        Columns are processed one panel at a time, and only each panel's non-empty rows are multiplied.
        """
        columns, col_indices = np.unique(
            np.concatenate([self.shingles, other.shingles]), return_inverse=True
        )
        operands = zip(
            (self.owners, other.owners), np.split(col_indices, [len(self.shingles)])
        )
        counts = np.zeros((len(self.sizes), len(other.sizes)), np.int64)
        for (rows, panel), (other_rows, other_panel) in zip(
            *(_iter_dense_panels(*operand, len(columns)) for operand in operands)
        ):
            counts[np.ix_(rows, other_rows)] += (panel @ other_panel.T).astype(np.int64)
        return counts


def _iter_dense_panels(row_indices: np.ndarray, col_indices: np.ndarray, width: int):
    """For each panel of columns, yield the indices of its non-empty rows and those rows as a dense matrix."""
    order = np.argsort(col_indices)
    for entries in np.split(
        order,
        np.searchsorted(
            col_indices[order], np.arange(_PANEL_COLUMNS, width, _PANEL_COLUMNS)
        ),
    ):
        nonempty_rows, local_row_indices = np.unique(
            row_indices[entries], return_inverse=True
        )
        panel = np.zeros((len(nonempty_rows), min(width, _PANEL_COLUMNS)), np.float32)
        panel[local_row_indices, col_indices[entries] % _PANEL_COLUMNS] = 1
        yield nonempty_rows, panel


def find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest node ID in each node's connected component, given edges between ``src`` and ``dst``."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    return roots
