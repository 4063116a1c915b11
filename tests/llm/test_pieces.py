from __future__ import annotations

import random
from collections import Counter
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tallyhouse.llm.pieces import (
    DEFAULT_MODEL,
    decode_pieces,
    document_pieces,
    encode_pieces,
)
from tallyhouse.llm.tokenizer import read_vocabulary_file
from tallyhouse.llm.transducer import PieceEncoder, compile_model, parse_model

from .samples import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    generate_edge_case_text,
    edge_case_text_strategy,
)


@cache
def model_file() -> bytes:
    return read_vocabulary_file(None, DEFAULT_MODEL)


@cache
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model_file())


def test_sample_piece_ids_match_sentencepiece(spark, sample_dir, sample):
    encoded = {
        row["doc_id"]: library().encode(row["text"]) for row in sample("documents")
    }
    expected = Counter(
        (doc_id, tuple(ids), len(ids), True) for doc_id, ids in encoded.items()
    )
    assert collect_row_counts(document_pieces(spark, sample_dir)) == expected


@settings(max_examples=500)
@given(edge_case_text_strategy | st.text("a -=", max_size=70))
def test_shortest_path_encoding_matches_sentencepiece_bpe(text):
    assert compile_model(model_file())[0].encode(pa.array([text]))[
        0
    ].tolist() == library().encode(text)


@settings(max_examples=300)
@given(st.lists(st.integers(0, 300) | st.integers(0, 31_999), max_size=8))
def test_decoding_arbitrary_ids_matches_sentencepiece(ids):
    decoded = compile_model(model_file())[1].decode(
        np.array(ids, np.int32), np.array([0, len(ids)])
    )
    assert decoded.to_pylist() == [library().decode_ids(ids) or ""]


@pytest.mark.parametrize(
    ("prefix", "squeeze", "rules"), list(product([True, False], repeat=3))
)
def test_unigram_encoding_matches_sentencepiece_across_normalizer_options(
    prefix, squeeze, rules
):
    # Synthetic unigram model: the public vocabulary, with scores that sum without floating-point error.
    model = ModelProto.FromString(model_file())
    rng = random.Random(0)
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece in model.pieces[259:]:
        piece.score = -rng.randrange(1024, 8192) / 1024
    (
        model.normalizer_spec.add_dummy_prefix,
        model.normalizer_spec.remove_extra_whitespaces,
    ) = (prefix, squeeze)
    if rules:
        nfkc = ModelProto.FromString(
            SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
        )
        model.normalizer_spec.precompiled_charsmap = (
            nfkc.normalizer_spec.precompiled_charsmap
        )
    texts = ["", " ", "ﬁne ① Ｗｉｄｅ"]
    texts += [
        generate_edge_case_text(seed, 25).replace("▁", "").replace("ab" * 40, "")
        for seed in range(300)
    ]
    ids, offsets = PieceEncoder(model).encode(pa.array(texts))
    reference = SentencePieceProcessor(model_proto=model.SerializeToString())
    assert [
        doc_pieces.tolist() for doc_pieces in np.split(ids, offsets[1:-1])
    ] == reference.encode(texts, num_threads=1)


def test_rejects_model_without_byte_fallback():
    model = ModelProto.FromString(model_file())
    model.trainer_spec.byte_fallback = False
    with pytest.raises(ValueError, match="byte fallback"):
        parse_model(model.SerializeToString())


def test_edge_case_rows_round_trip(table):
    encoded_df = encode_pieces(table(EDGE_CASE_ROWS))
    expected = Counter(
        (doc_id, tuple(library().encode(text or "")), True)
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert (
        collect_row_counts(encoded_df, "doc_id", "piece_ids", "round_trip") == expected
    )
    assert collect_row_counts(decode_pieces(encoded_df)) == Counter(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS
    )


def test_literal_whitespace_marker_is_reported_as_lossy(table):
    assert collect_row_counts(encode_pieces(table([(1, "a▁b")])), "round_trip") == {
        (False,): 1
    }


def test_null_and_control_ids_decode_to_empty_text(table):
    rows = [(1, None), (2, []), (None, [1, None, *library().encode("hello"), 2])]
    decoded_df = decode_pieces(table(rows, "doc_id BIGINT, piece_ids ARRAY<BIGINT>"))
    assert collect_row_counts(decoded_df) == Counter(
        [(1, ""), (2, ""), (None, "hello")]
    )


def test_handles_empty_input(table):
    assert decode_pieces(encode_pieces(table([]))).count() == 0
