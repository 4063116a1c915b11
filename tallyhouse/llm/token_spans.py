"""Compute token byte spans for a byte-level tokenizer (A) and a SentencePiece model (B).

Both libraries report spans in whole characters. This is exact unless a character is split across several tokens, in
which case A assigns the full character to each token and B assigns it to the last byte-fallback token. Exact boundaries
are kept, and boundaries inside a character are derived by subtracting decoded byte lengths from the next exact one.
"""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto
from tokenizers import Tokenizer

from .segments import (
    parse_byte_level_bpe,
    build_safe_split_table,
    split_segments,
    get_token_bytes,
)
from .words import (
    WordCache,
    to_binary_array,
    lengths_to_offsets,
    offsets_to_run_ids,
    get_raw_bytes,
)

# A cached token is packed into a 32-bit integer: its id, its span size, and a low bit that is set for tokenizer B.
_SIZE_BITS = 10
_MAX_VOCAB_SIZE = 1 << (30 - _SIZE_BITS)


class TokenBatch(NamedTuple):
    """Flattened tokens for a batch of texts. `ends` are byte offsets across the batch; `offsets` are token offsets."""

    ids: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def refine_end_offsets(
    coarse_ends: np.ndarray, is_exact: np.ndarray, decoded_sizes: np.ndarray
) -> np.ndarray:
    """Return each token's end offset: the next exact end minus the decoded size of the tokens up to that end."""
    indices = np.arange(len(is_exact))
    next_exact = np.minimum.accumulate(
        np.where(is_exact, indices, len(indices) - 1)[::-1]
    )[::-1]
    cumulative_sizes = np.cumsum(decoded_sizes, dtype=np.int64)
    return coarse_ends[next_exact] - (cumulative_sizes[next_exact] - cumulative_sizes)


def _build_lossless_model(model_bytes: bytes) -> ModelProto:
    """Validate the model and disable its dummy prefix. The caller prepends the space so A and B span the same text."""
    model = ModelProto.FromString(model_bytes)
    spec = model.normalizer_spec
    if spec.precompiled_charsmap or spec.remove_extra_whitespaces:
        raise ValueError(
            "a SentencePiece model that normalises texts cannot be aligned byte for byte"
        )
    if not spec.add_dummy_prefix or model.trainer_spec.treat_whitespace_as_suffix:
        raise ValueError("the SentencePiece model has to put a space before each text")
    spec.add_dummy_prefix = False
    return model


def _piece_to_bytes(piece: ModelProto.SentencePiece) -> bytes:
    return (
        bytes.fromhex(piece.piece[3:5])
        if piece.type == piece.BYTE
        else piece.piece.replace("▁", " ").encode()
    )


def _check_round_trip(
    tokens: TokenBatch, token_bytes: pa.Array, texts: pa.Array
) -> np.ndarray:
    data, ends = get_raw_bytes(token_bytes.take(tokens.ids))
    return pc.equal(to_binary_array(data, ends[tokens.offsets]), texts).to_numpy(
        zero_copy_only=False
    )


class TokenizerPair:
    """Runs both tokenizers, splitting texts at boundaries no token can span and caching the results per segment."""

    def __init__(self, definition: bytes, model: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        bpe_config = parse_byte_level_bpe(definition)
        model_proto = _build_lossless_model(model)
        # Disable the post-processor, which would trim whitespace from the offsets.
        self._a = Tokenizer.from_str(
            json.dumps(
                bpe_config | dict.fromkeys(("post_processor", "truncation", "padding"))
            )
        )
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_proto=model_proto.SerializeToString())
        self._strings = get_token_bytes(bpe_config), pa.array(
            map(_piece_to_bytes, model_proto.pieces), pa.binary()
        )
        self._sizes = [
            pc.binary_length(token_bytes).to_numpy() for token_bytes in self._strings
        ]
        if any(
            len(sizes) > _MAX_VOCAB_SIZE or sizes.max() >> _SIZE_BITS
            for sizes in self._sizes
        ):
            raise ValueError(
                f"a vocabulary may have {_MAX_VOCAB_SIZE} tokens of under {1 << _SIZE_BITS} bytes"
            )
        self._cuts = build_safe_split_table(self._strings[1].to_pylist())
        self._cache = WordCache(self._packed_tokens)
        self.n_ids = max(map(len, self._sizes))

    def _a_tokens(
        self, texts: list[str], data: np.ndarray, starts: np.ndarray
    ) -> TokenBatch:
        encodings = self._a.encode_batch(texts, add_special_tokens=False)
        offsets = lengths_to_offsets([len(encoding) for encoding in encodings])
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int64
        )
        spans = chain.from_iterable(
            chain.from_iterable(encoding.offsets for encoding in encodings)
        )
        char_starts = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        first_char_indices = np.searchsorted(char_starts, starts)[
            offsets_to_run_ids(offsets), None
        ]
        begins, ends = char_starts[
            np.fromiter(spans, np.int64).reshape(-1, 2) + first_char_indices
        ].T
        is_exact = ends <= np.append(begins[1:], len(data))
        return TokenBatch(
            ids, refine_end_offsets(ends, is_exact, self._sizes[0][ids]), offsets
        )

    def _b_tokens(self, texts: list[str], starts: np.ndarray) -> TokenBatch:
        encodings = [
            proto.pieces
            for proto in self._b.encode(texts, return_type="proto", num_threads=1)
        ]
        offsets = lengths_to_offsets([len(pieces) for pieces in encodings])
        fields = chain.from_iterable(
            (piece.id, piece.begin, piece.end)
            for pieces in encodings
            for piece in pieces
        )
        ids, begins, ends = np.fromiter(fields, np.int64).reshape(-1, 3).T
        return TokenBatch(
            ids,
            refine_end_offsets(
                ends + starts[offsets_to_run_ids(offsets)],
                ends > begins,
                self._sizes[1][ids],
            ),
            offsets,
        )

    def _packed_tokens(self, segments: Sequence[bytes]) -> list[list[int]]:
        """Return A's then B's packed tokens for each segment, or an empty list if either fails to round-trip it."""
        segment_array = pa.array(segments, pa.binary())
        texts = [segment.decode() for segment in segments]
        data, starts = get_raw_bytes(segment_array)
        token_batches = self._a_tokens(texts, data, starts), self._b_tokens(
            texts, starts
        )
        is_lossless, packed = np.ones(len(texts), bool), []
        for tokenizer_idx, tokens in enumerate(token_batches):
            is_lossless &= _check_round_trip(
                tokens, self._strings[tokenizer_idx], segment_array
            )
            packed_values = (
                (tokens.ids << _SIZE_BITS | np.diff(tokens.ends, prepend=0)) << 1
                | tokenizer_idx
            ).tolist()
            packed.append(
                [
                    packed_values[start:end]
                    for start, end in pairwise(tokens.offsets.tolist())
                ]
            )
        return [
            a + b if lossless else []
            for a, b, lossless in zip(*packed, is_lossless.tolist())
        ]

    def tokens(self, texts: pa.Array) -> tuple[TokenBatch, TokenBatch]:
        """Encode each space-prefixed text with A and B. Texts that are empty or fail either round trip get no tokens."""
        texts = texts.cast(pa.binary())
        prefixed = pc.if_else(
            pc.equal(texts, b""), texts, pc.binary_join_element_wise(b"", texts, b" ")
        )
        packed, offsets = self._cache.encode(*split_segments(prefixed, self._cuts))
        sizes = packed >> 1 & (1 << _SIZE_BITS) - 1
        is_complete = np.diff(
            lengths_to_offsets(sizes)[offsets]
        ) == 2 * pc.binary_length(prefixed).to_numpy().astype(np.int64)
        is_valid = is_complete.repeat(np.diff(offsets))
        is_b = (packed & 1).astype(bool)
        a, b = (
            TokenBatch(
                packed[indices] >> _SIZE_BITS + 1,
                np.cumsum(sizes[indices]),
                np.searchsorted(indices, offsets),
            )
            for indices in (
                np.flatnonzero(is_valid & ~is_b),
                np.flatnonzero(is_valid & is_b),
            )
        )
        return a, b
