"""Vectorized word splitting and hashing for Arrow batches, with no per-word Python code."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE_BYTES = b" \t\n\x0b\x0c\r"

# The intermediate arrays for a slice of this size use tens of megabytes.
SLICE_BYTES = 2 << 20

_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of about ``max_bytes``. Texts are never split; an oversized text gets its own slice."""
    ends = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    )
    start = 0
    while start < len(texts):
        limit = max_bytes + (ends[start - 1] if start else 0)
        stop = max(start + 1, int(np.searchsorted(ends, limit, "right")))
        yield slice(start, stop)
        start = stop


def concat_text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated texts, each followed by a space, and their offsets. Nulls are treated as empty."""
    padded = pc.binary_join_element_wise(
        texts.cast(pa.binary()).fill_null(b""), b"", b" "
    )
    offsets = np.frombuffer(padded.buffers()[1], np.int32, len(padded) + 1)
    return padded.buffers()[2][: offsets[-1]].to_pybytes(), offsets


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def mark_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first position and wherever any key differs from its previous value."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_run_start


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a permutation of 64-bit values in which every bit affects all others."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Words:
    """The words of a text batch as byte ranges of ``data``. Text ``i`` has word indices ``first[i]:first[i + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITESPACE_BYTES) -> "Words":
        data, offsets = concat_text_bytes(texts)
        in_word = np.frombuffer(
            data.translate(bytes(byte not in separators for byte in range(256))), bool
        )
        bounds = np.flatnonzero(np.diff(in_word, prepend=False))
        return cls(
            data, bounds[::2], bounds[1::2], np.searchsorted(bounds[::2], offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes in 8-byte chunks."""
        lengths = self.ends - self.starts
        chunk_counts = (lengths + 7) >> 3
        chunk_offsets = concat_ranges(0, chunk_counts) << 3
        uint64_view = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )
        values = uint64_view[np.repeat(self.starts, chunk_counts) + chunk_offsets]
        remaining = np.repeat(lengths, chunk_counts) - chunk_offsets
        values &= _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        values = mix64(
            mix64(values) + remaining.astype(np.uint64) * np.uint64(_GOLDEN_RATIO_64)
        )
        return np.diff(
            np.cumsum(values)[counts_to_offsets(chunk_counts)[1:] - 1],
            prepend=np.uint64(0),
        )

    def strings(self) -> pa.Array:
        offsets = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        ).astype(np.int32)
        with_separators = pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(self.data)
        )
        return with_separators.take(np.arange(0, len(with_separators), 2))


class RollingHash:
    """Computes the Rabin-Karp hash modulo 2**64 of any subarray in constant time. ``base`` must be odd."""

    def __init__(self, values: np.ndarray, base: int = _GOLDEN_RATIO_64):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            values * np.cumprod(np.full(len(values), base, np.uint64)),
            out=self._sums[1:],
        )
        self._shifts = np.cumprod(
            np.full(len(values), pow(base, -1, 1 << 64), np.uint64)
        )

    def of_runs(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return (self._sums[starts + lengths] - self._sums[starts]) * self._shifts[
            starts
        ]

    def of_every_run(self, length: int) -> np.ndarray:
        sums = self._sums[length:] - self._sums[:-length]
        return sums * self._shifts[: len(sums)]
