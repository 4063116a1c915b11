"""Vectorized word operations on flat Arrow arrays with offsets, and a cache of word encodings."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh32_intdigest

from .tasks import slice_by_budget

CACHE_BYTES = 64 << 20
_ID_LIST_TYPE = pa.list_(pa.int32())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def get_raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes in a string or binary array, along with the value offsets."""
    values = values.cast(pa.binary())
    offsets = np.frombuffer(
        values.buffers()[1], np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    return (
        np.frombuffer(values.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap a numeric array as an Arrow binary array sliced at `offsets`, without copying the data."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_id_list_array(id_lists: Sequence[Sequence[int]]) -> pa.ListArray:
    """Convert Python lists of IDs to an Arrow list array."""
    offsets = lengths_to_offsets(
        np.fromiter(map(len, id_lists), np.int64, len(id_lists))
    )
    return pa.ListArray.from_arrays(
        offsets, np.fromiter(chain.from_iterable(id_lists), np.int32, offsets[-1])
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning a flat binary array of words and the per-text offsets."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().cast(pa.binary())
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    is_word = pc.binary_length(words).to_numpy() > 0
    return (
        (words, offsets)
        if is_word.all()
        else (words.filter(is_word), lengths_to_offsets(is_word)[offsets])
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 32-bit hash of each word."""
    dict_array = pc.dictionary_encode(words)
    unique_words = dict_array.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxh32_intdigest, unique_words), np.uint32, len(unique_words)
    )[dict_array.indices.to_numpy()]


class WordCache:
    """LFU cache that calls the encoder only on misses. When full, it evicts entries down to half its capacity."""

    def __init__(
        self,
        encode: Callable[[Sequence[bytes]], Sequence[Sequence[int]]],
        most_bytes: int = CACHE_BYTES,
    ):
        self._encode = encode
        self._most_bytes = most_bytes
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], _ID_LIST_TYPE)
        self._uses = np.zeros(0, np.int32)

    def encode(
        self, words: pa.Array, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode words, returning a flat array of token IDs and the per-text offsets into it."""
        dict_array = pc.dictionary_encode(words)
        cache_indices = self._entries(dict_array.dictionary)
        id_lists = self._ids.take(cache_indices).take(dict_array.indices)
        self._uses[cache_indices] += 1
        if self._words.nbytes + self._ids.nbytes > self._most_bytes:
            self._forget()
        return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()[offsets].astype(
            np.int64
        )

    def _entries(self, unique_words: pa.Array) -> np.ndarray:
        input_indices = (
            pc.index_in(self._words, value_set=unique_words).fill_null(-1).to_numpy()
        )
        hit_indices = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(unique_words), -1)
        cache_indices[input_indices[hit_indices]] = hit_indices
        new_words = unique_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        chunks = slice_by_budget(pc.binary_length(new_words).to_numpy(), 1 << 15)
        new_ids = [
            to_id_list_array(
                self._encode(new_words[chunk].to_numpy(zero_copy_only=False))
            )
            for chunk in chunks
        ]
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._ids, *new_ids])
        self._uses = np.pad(self._uses, (0, len(new_words)))
        return cache_indices

    def _forget(self) -> None:
        by_frequency = np.argsort(-self._uses, kind="stable")
        entry_bytes = (
            pc.binary_length(self._words).to_numpy()
            + 4 * pc.list_value_length(self._ids).to_numpy()
            + 8
        )
        keep_idx = by_frequency[
            np.cumsum(entry_bytes[by_frequency]) <= self._most_bytes // 2
        ]
        self._words, self._ids, self._uses = (
            self._words.take(keep_idx),
            self._ids.take(keep_idx),
            self._uses[keep_idx] // 2,
        )
