"""Splits benchmark items into pieces and finds exact matches of those pieces in texts.

By the pigeonhole principle, an item split into k + 1 pieces keeps at least one intact after any k edits. However,
thousands of items may share a template, and a text containing it would be compared with all of them. A piece shared by
many items therefore counts only when an item-specific fragment occurs nearby. This causes no false negatives, because
the item-specific text is also split into k + 1 parts.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from vanebook.llm.words import RollingHash, concat_ranges, mark_run_starts

# Performance tuning only; these do not affect the results.
TEMPLATE_USES, HITS_PER_BATCH = 16, 1 << 18


class Hits(NamedTuple):
    """Piece matches: word positions (``places``), item indices (``items``) and implied item starts (``aligned``)."""

    places: np.ndarray
    items: np.ndarray
    aligned: np.ndarray


class PieceIndex:
    """Index of item pieces. Item ``i`` is ``word_hashes[offsets[i]:offsets[i + 1]]``, split into ``n_pieces[i]``."""

    def __init__(
        self, word_hashes: np.ndarray, offsets: np.ndarray, n_pieces: np.ndarray
    ):
        rolling_hash = RollingHash(word_hashes)
        item_lengths = np.diff(offsets)

        def hash_runs(runs: _Runs) -> np.ndarray:
            return rolling_hash.of_runs(offsets[runs.items] + runs.starts, runs.lengths)

        pieces = _Runs.whole(item_lengths).cut(n_pieces)
        _, inverse_indices, hash_counts = np.unique(
            hash_runs(pieces), return_inverse=True, return_counts=True
        )
        is_frequent = hash_counts[inverse_indices] > TEMPLATE_USES
        rare_pieces = pieces.where(~is_frequent)
        n_rare = np.bincount(rare_pieces.items, minlength=len(item_lengths))
        # Subdivide an item's rare pieces to compensate for its frequent ones, provided they have enough words.
        n_fragments = _Runs.whole(n_pieces).cut(n_rare).lengths
        is_templated = (0 < n_rare) & (n_rare < n_pieces)
        is_templated[rare_pieces.items[n_fragments > rare_pieces.lengths]] = False
        fragments = rare_pieces.cut(
            np.where(
                is_templated[rare_pieces.items] & (n_fragments > 1), n_fragments, 0
            )
        )

        is_template_piece = is_frequent & is_templated[pieces.items]
        run_groups = (
            pieces.where(~is_template_piece),
            pieces.where(is_template_piece),
            fragments,
        )
        self._plain, self._templates, self._fragments = (
            _NgramHashTable(runs, hash_runs(runs)) for runs in run_groups
        )
        self._reach = int((item_lengths + n_pieces)[is_templated].max(initial=0))

    def hits(self, word_hashes: np.ndarray) -> Iterator[Hits]:
        """Yield the piece matches found in the texts' ``word_hashes``, in batches of bounded size."""
        rolling_hash = RollingHash(word_hashes)
        yield from self._plain.hits(self._plain.occurrences(rolling_hash))
        template_positions = self._templates.occurrences(rolling_hash)[0]
        if len(template_positions):
            fragment_matches = self._fragments.occurrences(rolling_hash)
            low, high = (
                np.searchsorted(template_positions, fragment_matches[0] + shift)
                for shift in (-self._reach, self._reach)
            )
            yield from self._fragments.hits(fragment_matches[:, low < high])


class _Runs(NamedTuple):
    """Runs of consecutive words, stored as parallel arrays of item index, offset within the item, and length."""

    items: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def whole(cls, lengths: np.ndarray) -> "_Runs":
        return cls(np.arange(len(lengths)), np.zeros_like(lengths), lengths)

    def where(self, mask: np.ndarray) -> "_Runs":
        return _Runs(*(values[mask] for values in self))

    def cut(self, n_parts: np.ndarray) -> "_Runs":
        """Split run ``i`` into ``n_parts[i]`` nearly equal parts, dropping runs with zero parts."""
        run_indices = np.repeat(np.arange(len(n_parts)), n_parts)
        part_indices = concat_ranges(0, n_parts)
        starts, ends = (
            self.lengths[run_indices] * boundary // n_parts[run_indices]
            for boundary in (part_indices, part_indices + 1)
        )
        return _Runs(
            self.items[run_indices], self.starts[run_indices] + starts, ends - starts
        )


class _NgramHashTable:
    """Word runs sorted by hash, with a prefilter on the leading bits that skips binary search for most positions."""

    def __init__(self, runs: _Runs, hashes: np.ndarray):
        order = np.argsort(hashes)
        prefix_bits = min(len(hashes).bit_length() + 10, 24)
        self._hashes = hashes[order]
        self._items = runs.items[order]
        self._starts = runs.starts[order]
        self._lengths = np.unique(runs.lengths).tolist()
        self._sieve = np.zeros(1 << prefix_bits, bool)
        self._shift = 64 - prefix_bits
        self._sieve[hashes >> self._shift] = True

    def occurrences(self, rolling_hash: RollingHash) -> np.ndarray:
        """Return a (3, n) array of ascending word positions, first matching run indices, and matching run counts."""
        matches = [np.empty((3, 0), np.int64)]
        for length in self._lengths:
            hashes = rolling_hash.of_every_run(length)
            positions = np.flatnonzero(
                self._sieve[(hashes >> self._shift).view(np.int64)]
            )
            low, high = (
                np.searchsorted(self._hashes, hashes[positions], side)
                for side in ("left", "right")
            )
            matches.append(np.stack([positions, low, high - low])[:, low < high])
        matches = np.hstack(matches)
        return matches[:, np.argsort(matches[0])]

    def hits(self, occurrences: np.ndarray) -> Iterator[Hits]:
        batch_starts = np.flatnonzero(
            mark_run_starts(np.cumsum(occurrences[2]) // HITS_PER_BATCH)
        )
        for positions, first_runs, counts in np.split(
            occurrences, batch_starts, axis=1
        )[1:]:
            positions = np.repeat(positions, counts)
            run_indices = concat_ranges(first_runs, counts)
            yield Hits(
                positions,
                self._items[run_indices],
                positions - self._starts[run_indices],
            )
