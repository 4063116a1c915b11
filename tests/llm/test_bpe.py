from __future__ import annotations

import json
import time
from collections import Counter
from hashlib import sha256
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tallyhouse.llm.bpe import (
    BytePairCodec,
    decode_bpe,
    document_bpe_round_trip,
    encode_bpe,
    merge_symbols,
)
from tallyhouse.llm.segments import DEFAULT_BYTE_TOKENIZER

from .samples import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    generate_edge_case_text,
    edge_case_text_strategy,
)


@pytest.fixture(scope="module")
def definition(vocabularies) -> bytes:
    return (vocabularies / DEFAULT_BYTE_TOKENIZER).read_bytes()


@pytest.fixture(scope="module")
def codec(definition) -> BytePairCodec:
    return BytePairCodec(definition)


@pytest.fixture(scope="module")
def library(definition) -> Tokenizer:
    return Tokenizer.from_buffer(definition)


def encode_texts(codec: BytePairCodec, texts: list[str]) -> list[list[int]]:
    ids, offsets = codec.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


def expected(library: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in library.encode_batch_fast(texts, add_special_tokens=False)
    ]


@settings(max_examples=400)
@given(
    st.lists(st.integers(0, 2), max_size=40),
    st.permutations(list(product(range(5), repeat=2))),
    st.data(),
)
def test_priority_queue_merge_matches_naive_merge(symbols, pairs, data):
    ranks = {pair: rank for rank, pair in enumerate(pairs[:12])}
    merged_ids = data.draw(st.lists(st.integers(0, 4), min_size=12, max_size=12))
    expected_symbols = list(symbols)
    while candidates := [
        (ranks[pair], index)
        for index, pair in enumerate(pairwise(expected_symbols))
        if pair in ranks
    ]:
        rank, index = min(candidates)
        expected_symbols[index : index + 2] = [merged_ids[rank]]
    assert merge_symbols(symbols, ranks, merged_ids) == expected_symbols


@settings(max_examples=300)
@given(st.lists(edge_case_text_strategy, max_size=5))
def test_encoding_matches_library_and_round_trips(codec, library, texts):
    assert encode_texts(codec, texts) == expected(library, texts)
    assert (
        codec.decode(*codec.encode(pa.array(texts, pa.string()))).to_pylist() == texts
    )


def test_segmentation_preserves_ids_across_unicode(codec, library):
    code_points = [*range(0x3100), *range(0xE000, 0x110000, 101)]
    texts = [
        f"a{char}  {char}\n\nb {char} 's{char}'t" for char in map(chr, code_points)
    ]
    texts += [generate_edge_case_text(seed, 200) for seed in range(300)]
    assert encode_texts(codec, texts) == expected(library, texts)


@given(st.lists(st.integers(0, 50256) | st.integers(90, 260), max_size=12))
def test_decoding_arbitrary_ids_matches_library(codec, library, ids):
    actual = codec.decode(np.array(ids, np.int32), np.array([0, len(ids)]))
    assert actual.to_pylist() == [library.decode(ids, skip_special_tokens=False)]


def test_long_pre_token_encodes_in_subquadratic_time(codec, library):
    texts = ["a" * 300_000, "thenation" * 30_000]
    start_time = time.process_time()
    actual = encode_texts(codec, texts)
    assert time.process_time() - start_time < 20
    assert actual == expected(library, texts)


def test_supports_custom_added_tokens_and_string_format_merges(definition):
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.add_special_tokens(["<|end", "end of turn."])
    config = json.loads(tokenizer.to_str())
    config["model"]["merges"] = [" ".join(merge) for merge in config["model"]["merges"]]
    texts = ["the end of turn.  <|end <|endoftext|>the end of turn, then"]
    assert encode_texts(BytePairCodec(json.dumps(config).encode()), texts) == expected(
        tokenizer, texts
    )


def test_sample_document_digests_match_library(spark, sample_dir, sample, library):
    def compute_digests(text):
        ids = library.encode(text or "", add_special_tokens=False).ids
        hash_inputs = ",".join(map(str, ids)), library.decode(
            ids, skip_special_tokens=False
        )
        return len(ids), *(sha256(value.encode()).hexdigest() for value in hash_inputs)

    expected_rows = Counter(
        (row["doc_id"], *compute_digests(row["text"])) for row in sample("documents")
    )
    assert (
        collect_row_counts(document_bpe_round_trip(spark, sample_dir)) == expected_rows
    )


def test_edge_case_rows_round_trip(table, library):
    encoded_df = encode_bpe(table(EDGE_CASE_ROWS))
    assert collect_row_counts(encoded_df) == Counter(
        (doc_id, tuple(expected(library, [text or ""])[0]))
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert collect_row_counts(decode_bpe(encoded_df)) == Counter(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS
    )
    assert "Exchange" not in encoded_df._jdf.queryExecution().executedPlan().toString()


def test_decode_handles_edge_case_id_lists(table):
    schema = "doc_id BIGINT, ids ARRAY<BIGINT>"
    partial_char_id = 127
    rows = [(1, None), (2, []), (3, [64, None, 50256]), (None, [partial_char_id, 64])]
    assert collect_row_counts(decode_bpe(table(rows, schema))) == Counter(
        [(1, ""), (2, ""), (3, "a<|endoftext|>"), (None, "�a")]
    )
    with pytest.raises(PythonException, match="0 to 50256"):
        decode_bpe(table([(1, [50257])], schema)).collect()


def test_handles_empty_input(table):
    assert decode_bpe(encode_bpe(table([]))).count() == 0


def test_rejects_unsupported_tokenizer(table, vocabularies):
    with pytest.raises(ValueError, match="a normalizer"):
        encode_bpe(table([]), str(vocabularies / "word_bpe_49k.json"))
