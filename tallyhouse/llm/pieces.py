"""SentencePiece encoding and decoding of a corpus. Each runs in a single pass without a shuffle."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from .corpus import read_table, select_clean_text
from .tasks import Columns, map_blocks, release_memory
from .tokenizer import read_vocabulary_file
from .transducer import compile_model, parse_model
from .words import lengths_to_offsets

DEFAULT_MODEL = "piece_bpe_32k.model"
# Encoding and decoding use roughly 30 times the block size in memory.
_BLOCK_BYTES = 1 << 20


def _load_validated_model(path: str | None) -> bytes:
    model_bytes = read_vocabulary_file(path, DEFAULT_MODEL)
    parse_model(model_bytes)
    return model_bytes


def _encode(values: pa.Array, model: bytes) -> Columns:
    encoder, decoder = compile_model(model)
    ids, offsets = encoder.encode(values)
    # The segment cache was just reallocated to a larger buffer, so release the freed memory.
    release_memory()
    return {
        "piece_ids": pa.ListArray.from_arrays(offsets, ids),
        "n_pieces": np.diff(offsets),
        "round_trip": pc.equal(decoder.decode(ids, offsets), values),
    }


def _decode_block(values: pa.Array, model: bytes) -> Columns:
    offsets = lengths_to_offsets(pc.list_value_length(values).to_numpy())
    return {
        "text": compile_model(model)[1].decode(values.flatten().to_numpy(), offsets)
    }


def encode_pieces(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Encode each document, returning `doc_id`, `piece_ids` (without BOS/EOS ids), `n_pieces` and `round_trip`.

    `round_trip` says whether decoding reproduces the text. It is false only where the model's normaliser is lossy, as
    with a literal U+2581. Null and empty texts produce no pieces, and long texts are never truncated. Duplicate rows
    and null ids are encoded normally, extra columns are ignored regardless of name, and empty input returns no rows.
    """
    encode = partial(_encode, model=_load_validated_model(model))
    schema = "piece_ids ARRAY<INT>, n_pieces BIGINT, round_trip BOOLEAN"
    return map_blocks(select_clean_text(docs), "text", encode, schema, _BLOCK_BYTES)


def decode_pieces(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """Decode each row's `piece_ids`, returning `doc_id` and `text`.

    Control ids, null ids and null lists produce no text. An out-of-vocabulary id raises an error. Long lists are never
    truncated, duplicate rows are preserved, extra columns are ignored, and empty input returns no rows.
    """
    ids_df = encoded.selectExpr(
        "doc_id",
        "CAST(coalesce(array_compact(piece_ids), array()) AS ARRAY<INT>) AS ids",
    )
    return map_blocks(
        ids_df,
        "ids",
        partial(_decode_block, model=_load_validated_model(model)),
        "text STRING",
    )


def document_pieces(
    spark: SparkSession, data_dir: str, *, model: str | None = None
) -> DataFrame:
    """Encode every document with a SentencePiece model and check that it round-trips."""
    return encode_pieces(read_table(spark, data_dir, "documents"), model)
