"""Word-level tokenization cache that lets a task encode each distinct word only once."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ID_LIST_TYPE = pa.list_(pa.int32())

_TEXT_BYTES_AT_ONCE = 1 << 20
_WORD_BYTES_PER_BATCH = 128 << 10
_CACHE_BYTES = 16 << 20


def slice_by_bytes(values: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Split an array into consecutive chunks exceeding `max_bytes` by at most their last value."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // max_bytes, prepend=-1)
    )
    return (values[start:end] for start, end in pairwise([*starts, len(values)]))


def flat_bytes(values: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of non-null values and their offsets within that view."""
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(values) + 1, 4 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class WordCache:
    """Caches token ids per word, for tokenizers whose tokens never span a word and the next space.

    `encode_words` maps an array of UTF-8 words, including their leading spaces, to lists of ids.
    Once the cache is full, uncached words are re-encoded for each chunk they appear in.
    """

    def __init__(self, encode_words: Callable[[pa.BinaryArray], pa.ListArray]):
        self._encode_words = encode_words
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], ID_LIST_TYPE)

    def encode(self, texts: pa.BinaryArray) -> Iterator[pa.ListArray]:
        """Yield the token ids of each text, in chunks of about one megabyte of input."""
        for chunk in slice_by_bytes(texts, _TEXT_BYTES_AT_ONCE):
            words, first_word_indices = _split_words(chunk.cast(pa.binary()))
            dict_encoded = words.dictionary_encode()
            ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
            yield pa.ListArray.from_arrays(
                ids.offsets.take(first_word_indices), ids.values
            )

    def _look_up(self, words: pa.BinaryArray) -> pa.ListArray:
        # Build the hash table on the chunk's words (the smaller side) and probe it with the cache.
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        encoded = map(self._encode_words, slice_by_bytes(misses, _WORD_BYTES_PER_BATCH))
        ids = pa.concat_arrays([self._ids, *encoded])
        if self._words.nbytes + self._ids.nbytes < _CACHE_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, misses]), ids
        return ids.take(cache_indices)


def word_breaks(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets in UTF-8 data where a space follows a non-whitespace character.

    The mask includes the end offset. Only characters that are never whitespace under any
    definition count: printable ASCII, and two-byte characters from U+00C0 onwards.
    """
    spaces = np.flatnonzero(data[2:] == ord(" ")) + 2
    last, lead = data[spaces - 1], data[spaces - 2]
    is_break = np.zeros(len(data) + 1, bool)
    is_break[spaces] = (last > 0x20) & (last < 0x7F) | (lead >= 0xC3) & (lead < 0xE0)
    return is_break


def _split_words(texts: pa.BinaryArray) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split texts at word breaks, returning the words and the index of each text's first word."""
    data, text_offsets = flat_bytes(texts)
    is_boundary = word_breaks(data)
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, buffers
    ), offsets.searchsorted(text_offsets)
