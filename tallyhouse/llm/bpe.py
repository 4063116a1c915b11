"""Byte-level BPE (Sennrich, Haddow and Birch, 2016; Radford et al., 2019) of a corpus, in one pass without a shuffle.

Merging and decoding are implemented here from the vocabulary and merge list; a pre-token of n bytes takes O(n log n)
time. Only pre-tokenization is delegated to the `tokenizers` library, because what counts as a letter depends on the
Unicode version, and the ids must match those the model was trained on.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import lru_cache, partial
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.functions.expressions import cols

from .corpus import read_table, select_clean_text
from .segments import (
    DEFAULT_BYTE_TOKENIZER,
    parse_byte_level_bpe,
    build_safe_split_table,
    split_segments,
    get_token_bytes,
)
from .tasks import Columns, map_blocks
from .tokenizer import read_vocabulary_file
from .words import WordCache, to_binary_array, lengths_to_offsets, get_raw_bytes

_NO_SYMBOL = -1


def merge_symbols(
    initial_ids: Iterable[int],
    ranks: Mapping[tuple[int, int], int],
    merged_ids: Sequence[int],
) -> list[int]:
    """Repeatedly merge the lowest-rank adjacent pair (leftmost on ties) into `merged_ids[rank]` until none is left.

    The symbols form a doubly linked list, and a min-heap holds the rank and position of every pair. Stale entries left
    by a merge are deleted lazily: an entry is skipped if the pair now at its position has a different rank.
    """
    # The trailing sentinel also precedes the first symbol, via index -1.
    symbols = [*initial_ids, _NO_SYMBOL]
    get_rank = ranks.get
    prev_pos = list(range(-1, len(symbols) - 1))
    next_pos = list(range(1, len(symbols) + 1))
    heap = [
        (rank, pos)
        for pos, rank in enumerate(map(get_rank, pairwise(symbols)))
        if rank is not None
    ]
    heapify(heap)
    while heap:
        rank, pos = heappop(heap)
        second_pos = next_pos[pos]
        if get_rank((symbols[pos], symbols[second_pos])) != rank:
            continue
        symbol, left, right = merged_ids[rank], prev_pos[pos], next_pos[second_pos]
        symbols[pos], symbols[second_pos] = symbol, _NO_SYMBOL
        next_pos[pos], prev_pos[right] = right, pos
        if (rank := get_rank((symbols[left], symbol))) is not None:
            heappush(heap, (rank, left))
        if (rank := get_rank((symbol, symbols[right]))) is not None:
            heappush(heap, (rank, pos))
    return [symbol for symbol in symbols if symbol != _NO_SYMBOL]


class BytePairCodec:
    """Byte-level BPE encoder and decoder. Added token strings, such as end-of-text, are encoded as their own ids."""

    def __init__(self, definition: bytes):
        tokenizer = parse_byte_level_bpe(definition)
        vocab = tokenizer["model"]["vocab"]
        raw_merges = tokenizer["model"]["merges"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in raw_merges
        ]
        self._ranks = {
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._merged = [vocab[left + right] for left, right in merges]
        self._byte_id = {
            token: token_id for token, token_id in vocab.items() if len(token) == 1
        }.get
        self._pre_tokens = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._strings = get_token_bytes(tokenizer)
        self._added = {
            token["content"]: token["id"] for token in tokenizer["added_tokens"]
        }
        longest_first = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._added_token = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self._cuts = build_safe_split_table(content.encode() for content in self._added)
        self._cache = WordCache(
            lambda segments: [
                self._segment_ids(segment.decode()) for segment in segments
            ]
        )

    def _segment_ids(self, segment: str) -> list[int]:
        token_ids = []
        for part in self._added_token.split(segment):
            if part in self._added:
                token_ids.append(self._added[part])
                continue
            for pre_token, _ in self._pre_tokens(part):
                token_ids += merge_symbols(
                    map(self._byte_id, pre_token), self._ranks, self._merged
                )
        return token_ids

    def encode(self, values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        return self._cache.encode(*split_segments(values, self._cuts))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode the ids between consecutive offsets into strings, replacing invalid UTF-8 with U+FFFD."""
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._strings):
            raise ValueError(
                f"the vocabulary has the ids 0 to {len(self._strings) - 1} only"
            )
        data, byte_offsets = get_raw_bytes(self._strings.take(ids))
        binary_texts = to_binary_array(data, byte_offsets[offsets])
        try:
            return binary_texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in binary_texts.to_pylist()],
                pa.string(),
            )


@lru_cache(maxsize=1)
def _load_codec(definition: bytes) -> BytePairCodec:
    """Load the codec, cached per process for reuse across tasks."""
    return BytePairCodec(definition)


def _load_validated_definition(path: str | None) -> bytes:
    definition = read_vocabulary_file(path, DEFAULT_BYTE_TOKENIZER)
    parse_byte_level_bpe(definition)
    return definition


def _encode(values: pa.Array, definition: bytes, and_decode: bool) -> Columns:
    codec = _load_codec(definition)
    ids, offsets = codec.encode(values)
    decoded = {"decoded": codec.decode(ids, offsets)} if and_decode else {}
    return {"ids": pa.ListArray.from_arrays(offsets, ids), **decoded}


def _decode(values: pa.Array, definition: bytes) -> Columns:
    offsets = lengths_to_offsets(pc.list_value_length(values).to_numpy())
    return {
        "text": _load_codec(definition).decode(values.flatten().to_numpy(), offsets)
    }


def encode_bpe(
    docs: DataFrame, tokenizer: str | None = None, and_decode: bool = False
) -> DataFrame:
    """Return `doc_id` and token `ids` for each row, plus the round-tripped text as `decoded` if `and_decode` is set.

    No special tokens are added, and texts are never truncated or padded. Null and empty texts have no ids. Ties are
    merged leftmost first. Duplicate rows and null document ids get no special handling, extra columns are ignored
    regardless of name, and empty input returns no rows.
    """
    encode = partial(
        _encode, definition=_load_validated_definition(tokenizer), and_decode=and_decode
    )
    return map_blocks(
        select_clean_text(docs),
        "text",
        encode,
        "ids ARRAY<INT>" + (", decoded STRING" if and_decode else ""),
    )


def decode_bpe(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Decode rows of `doc_id` and `ids` into `doc_id` and `text`, keeping added tokens in the output.

    Null token ids and null arrays produce no text, arrays are never truncated, and an incomplete UTF-8 sequence
    becomes U+FFFD. An out-of-vocabulary id raises an error. Duplicate rows are preserved, extra columns are ignored
    regardless of name, and empty input returns no rows.
    """
    ids = encoded.selectExpr(
        "doc_id", "CAST(coalesce(array_compact(ids), array()) AS ARRAY<INT>) AS ids"
    )
    return map_blocks(
        ids,
        "ids",
        partial(_decode, definition=_load_validated_definition(tokenizer)),
        "text STRING",
    )


def document_bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer: str | None = None
) -> DataFrame:
    """Round-trip every document through byte-level BPE and return digests for comparison with another encoder."""
    return encode_bpe(
        read_table(spark, data_dir, "documents"), tokenizer, and_decode=True
    ).select(
        *cols(
            "doc_id",
            n_tokens="bigint(size(ids))",
            ids_sha256="sha2(concat_ws(',', CAST(ids AS ARRAY<STRING>)), 256)",
            decoded_sha256="sha2(decoded, 256)",
        )
    )
