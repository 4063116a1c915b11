"""Parse byte-level vocabularies and split texts at boundaries that no token can span.

The resulting segments are encoded independently, so the encoding of a repeated segment can be cached.
Safe split points come from a lookup table indexed by two adjacent bytes. Skipping a split never changes the result.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from itertools import pairwise
from string import ascii_letters, whitespace
from typing import Any

import numpy as np
import pyarrow as pa

from .words import to_binary_array, get_raw_bytes

DEFAULT_BYTE_TOKENIZER = "byte_bpe_50k.json"

# Byte-level vocabularies map printable Latin-1 bytes to themselves and all other bytes to code points from U+0100 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted(set(range(0x100)) - set(_PRINTABLE_BYTES)))
}


def parse_byte_level_bpe(definition: bytes) -> dict[str, Any]:
    """Parse a tokenizer JSON definition. Raises `ValueError` unless it is plain byte-level BPE."""
    tokenizer = json.loads(definition)
    model = tokenizer["model"]
    pre_tokenizer = tokenizer.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_features = {
        "a model other than BPE": model.get("type", "BPE") != "BPE",
        "a normalizer": tokenizer.get("normalizer"),
        "no byte-level pre-tokenizer": pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True),
        "a prefix space": pre_tokenizer.get("add_prefix_space"),
        "added tokens that depend on their surroundings": any(
            token[option]
            for token in tokenizer["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
        "no token for some bytes": any(
            character not in model["vocab"] for character in CHAR_TO_BYTE
        ),
    } | {option: model.get(option) for option in unsupported_options}
    if violations := [
        feature for feature, is_present in unsupported_features.items() if is_present
    ]:
        raise ValueError(
            f"not a plain byte-level BPE tokenizer: it has {', '.join(violations)}"
        )
    return tokenizer


def get_token_bytes(tokenizer: dict[str, Any]) -> pa.Array:
    """Return the bytes of each token in a parsed tokenizer, indexed by token id. Unused ids map to empty bytes."""
    added_tokens = {
        token["id"]: token["content"].encode() for token in tokenizer["added_tokens"]
    }
    vocab_entries = (
        (token_id, entry)
        for entry, token_id in tokenizer["model"]["vocab"].items()
        if token_id not in added_tokens
    )
    id_to_bytes = added_tokens | {
        token_id: bytes(map(CHAR_TO_BYTE.__getitem__, entry))
        for token_id, entry in vocab_entries
    }
    return pa.array(
        [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)],
        pa.binary(),
    )


def build_safe_split_table(protected_strings: Iterable[bytes]) -> np.ndarray:
    """Flag the byte pairs that are always a byte-level pre-token boundary and occur in none of `protected_strings`.

    A pre-token ends after its last letter and wherever whitespace begins. The pre-tokenizer has no lookbehind and
    uses lookahead only from whitespace, so the two sides of such a split are independent.
    """

    def build_byte_mask(byte_values: Iterable[int]) -> np.ndarray:
        return np.isin(np.arange(0x100), list(byte_values))

    is_letter = build_byte_mask(ascii_letters.encode())
    may_end_whitespace = build_byte_mask(
        character.encode()[-1]
        for character in map(chr, range(0x3001))
        if character.isspace()
    )
    split_table = np.outer(
        is_letter, build_byte_mask(range(0x80)) & ~is_letter
    ) | np.outer(~may_end_whitespace, build_byte_mask(whitespace.encode()))
    for pair in {pair for string in protected_strings for pair in pairwise(string)}:
        split_table[pair] = False
    return split_table


def split_segments(
    texts: pa.Array, split_table: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly, returning a flat binary array of segments and each text's offset into it."""
    data, offsets = get_raw_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = split_table.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)
