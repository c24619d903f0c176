"""Encodes batches of texts as token ids using a ``tokenizers`` vocabulary file."""

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from vanebook.llm.words import Words, counts_to_offsets, concat_ranges, iter_text_slices

_MAX_REMEMBERED_BYTES = 48 << 20
_BYTES_PER_CALL = 64 << 10


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes whole texts, without special tokens, truncation or padding."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text."""
        ids, counts = [np.empty(0, np.uint32)], []
        for chunk in iter_text_slices(texts, _BYTES_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                texts[chunk].to_pylist(), add_special_tokens=False
            )
            ids.append(
                np.fromiter(
                    chain.from_iterable(encoding.ids for encoding in encodings),
                    np.uint32,
                )
            )
            counts.extend(map(len, encodings))
        return np.concatenate(ids), np.array(counts, np.int64)


class WordEncoder(TextEncoder):
    """Encodes each distinct word once and caches its token ids, up to a fixed memory limit.

    The output matches whole-text encoding for tokenizers that split on whitespace and discard it.
    """

    def __init__(self, path: str):
        super().__init__(path)
        self._words = pa.array([], pa.string())
        self._ids = np.empty(0, np.uint32)
        self._offsets = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(texts)
        dict_encoded = words.strings().dictionary_encode()
        entries = self._entries(dict_encoded.dictionary)
        starts = self._offsets[entries]
        counts = self._offsets[entries + 1] - self._offsets[entries]
        word_indices = dict_encoded.indices.to_numpy()
        ids = self._ids[concat_ranges(starts[word_indices], counts[word_indices])]
        self._forget_latest()
        return ids, np.diff(counts_to_offsets(counts[word_indices])[words.first])

    def _entries(self, distinct_words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and caching any that are missing."""
        positions = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        entries = np.full(len(distinct_words), -1)
        entries[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        new_words = distinct_words.filter(entries < 0)
        entries[entries < 0] = len(self._words) + np.arange(len(new_words))
        ids, counts = super().encode(new_words)
        self._words, self._ids, self._offsets = (
            pa.concat_arrays([self._words, new_words]),
            np.concatenate([self._ids, ids]),
            np.concatenate([self._offsets, self._offsets[-1] + np.cumsum(counts)]),
        )
        return entries

    def _forget_latest(self) -> None:
        """Evict entries until the cache fits its limit, newest first because frequent words tend to appear early."""
        while (
            self._words.nbytes + self._ids.nbytes + self._offsets.nbytes
            > _MAX_REMEMBERED_BYTES
        ):
            n_retained = len(self._words) * 3 // 4
            self._words, self._offsets = (
                self._words[:n_retained],
                self._offsets[: n_retained + 1],
            )
            self._ids = self._ids[: self._offsets[-1]]
        # Arrow's memory pool would otherwise retain the allocations of all earlier, smaller word arrays.
        pa.default_memory_pool().release_unused()


@lru_cache(maxsize=1)
def encoder_for(path: str, by_word: bool) -> TextEncoder:
    """Return an encoder that is cached per process and reused across tasks."""
    return WordEncoder(path) if by_word else TextEncoder(path)
