"""Load vocabulary files and batch-encode texts with the `tokenizers` library."""

from __future__ import annotations

import os
import re
from collections.abc import Sequence
from functools import lru_cache
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Encoding, Tokenizer

from .words import WordCache, to_binary_array, get_raw_bytes, split_words

DEFAULT_TOKENIZER = "word_bpe_49k.json"
# One sample of each character class that pre-tokenizers and normalisers distinguish.
_PROBE_STRINGS = ("word", "Word", "7", "...", "'s", "é", "\u0301", "語")


def read_vocabulary_file(
    path: str | None, default_name: str = DEFAULT_TOKENIZER
) -> bytes:
    """Read a vocabulary file as bytes to ship to executors. Defaults to `default_name` under `TOKENIZER_DIR`."""
    return (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)
    ).read_bytes()


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space before each full stop or comma after a lowercase letter, to greatly reduce word cardinality."""
    data, offsets = get_raw_bytes(texts)
    prev_indices = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    split_points = (
        prev_indices[
            (data[prev_indices] >= ord("a")) & (data[prev_indices] <= ord("z"))
        ]
        + 1
    )
    return to_binary_array(
        np.insert(data, split_points, ord(" ")),
        offsets + np.searchsorted(split_points, offsets),
    ).view(pa.string())


class TextEncoder:
    """Encodes texts to token ids without adding special tokens, truncating or padding."""

    def __init__(self, definition: bytes):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.n_ids = max(self._tokenizer.get_vocab().values()) + 1
        self.special_strings = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._cache = WordCache(self._ids) if self._goes_word_by_word() else None

    def _ids(self, texts: Sequence[bytes]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(
            [text.decode() for text in texts], add_special_tokens=False
        )
        return [encoding.ids for encoding in encodings]

    def _goes_word_by_word(self) -> bool:
        """Check that splitting on whitespace and before punctuation preserves the ids, so words can be cached."""
        words = [probe.encode() for probe in _PROBE_STRINGS]
        cases = list(product(words, (b" ", b"\t", b"\n", b"\v", b"\f", b"\r"), words))
        cases += [
            (left + b"s", b"", punct + right)
            for left, punct, right in product(words, (b".", b","), words)
        ]
        left_ids, _, right_ids = map(self._ids, zip(*cases))
        concatenated_ids = [left + right for left, right in zip(left_ids, right_ids)]
        has_multiword_special = any(
            re.search(r"\s|[a-z][.,]", special) for special in self.special_strings
        )
        return (
            not has_multiword_special
            and self._ids([b"".join(case) for case in cases]) == concatenated_ids
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the offsets that delimit each text."""
        if self._cache:
            return self._cache.encode(*split_words(_separate_punctuation(texts)))
        id_lists = pa.array(
            [self.with_offsets(text).ids for text in texts.to_pylist()],
            pa.list_(pa.int32()),
        )
        return id_lists.values.to_numpy(), id_lists.offsets.to_numpy().astype(np.int64)

    def with_offsets(self, text: str) -> Encoding:
        """Encode a single text, including each token's character span and pre-token index."""
        return self._tokenizer.encode(text, add_special_tokens=False)


@lru_cache(maxsize=1)
def text_encoder(definition: bytes) -> TextEncoder:
    """Return the per-process encoder, cached across tasks. It is single-threaded, as Spark gives each task one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(definition)
