from __future__ import annotations

import re
from collections import Counter
from hashlib import sha256
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto
from tokenizers import Tokenizer

from tallyhouse.llm.alignment import (
    Alignment,
    align_tokens,
    count_links,
    document_token_alignment,
    score_alignments,
)
from tallyhouse.llm.pieces import DEFAULT_MODEL
from tallyhouse.llm.segments import CHAR_TO_BYTE, DEFAULT_BYTE_TOKENIZER
from tallyhouse.llm.token_spans import TokenizerPair, refine_end_offsets

from .samples import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    generate_text,
    generate_edge_case_text,
    edge_case_text_strategy,
)


class ReferenceAligner:
    """Reference aligner that tokenizes unsegmented texts with both libraries and aligns tokens by their bytes only."""

    def __init__(self, folder):
        self._a = Tokenizer.from_file(str(folder / DEFAULT_BYTE_TOKENIZER))
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_file=str(folder / DEFAULT_MODEL))

    def _piece(self, token_id: int) -> bytes:
        piece = self._b.id_to_piece(token_id)
        return (
            bytes([int(piece[3:5], 16)])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )

    def spans(self, text: str | None) -> dict[str, list]:
        a_encoding = self._a.encode(f" {text}", add_special_tokens=False)
        b_ids = self._b.encode(text or "")
        token_bytes = [
            bytes(map(CHAR_TO_BYTE.get, token)) for token in a_encoding.tokens
        ], list(map(self._piece, b_ids))
        if not text or any(
            b"".join(tokens) != f" {text}".encode() for tokens in token_bytes
        ):
            return {
                name: []
                for name in (
                    "a_ids",
                    "a_ends",
                    "b_ids",
                    "b_ends",
                    "group_ends",
                    "links",
                )
            }
        a_ends, b_ends = (list(accumulate(map(len, tokens))) for tokens in token_bytes)
        token_index_by_byte = (
            [index for index, token in enumerate(tokens) for _ in token]
            for tokens in token_bytes
        )
        links = [
            {"a": a_index, "b": b_index}
            for a_index, b_index in sorted(set(zip(*token_index_by_byte)))
        ]
        group_ends = sorted(set(a_ends) & set(b_ends))
        return {
            "a_ids": a_encoding.ids,
            "a_ends": a_ends,
            "b_ids": b_ids,
            "b_ends": b_ends,
            "group_ends": group_ends,
            "links": links,
        }

    def scores(self, rows) -> tuple[Counter, Counter]:
        doc_spans = [self.spans(text) for _, text in rows]
        doc_pairs = [
            [
                (spans["a_ids"][link["a"]], spans["b_ids"][link["b"]])
                for link in spans["links"]
            ]
            for spans in doc_spans
        ]
        counts = Counter(pair for pairs in doc_pairs for pair in pairs)
        max_counts = Counter()
        report = Counter()
        for (_, b_id), count in counts.items():
            max_counts[b_id] = max(max_counts[b_id], count)
        for (doc_id, _), spans, pairs in zip(rows, doc_spans, doc_pairs):
            sizes = (
                len(spans[name]) for name in ("a_ids", "b_ids", "group_ends", "links")
            )
            n_best = sum(counts[pair] == max_counts[pair[1]] for pair in pairs)
            report[
                doc_id,
                *sizes,
                n_best,
                sum(map(counts.get, pairs)),
                groups_digest(spans),
            ] += 1
        return report, Counter(
            (*pair, count, count == max_counts[pair[1]])
            for pair, count in counts.items()
        )


def groups_digest(spans: dict[str, list]) -> str:
    def serialize_groups(side: str) -> list[str]:
        token_count_by_end = {
            end: index + 1 for index, end in enumerate(spans[f"{side}_ends"])
        }
        bounds = pairwise([0, *map(token_count_by_end.get, spans["group_ends"])])
        return [
            ",".join(map(str, spans[f"{side}_ids"][start:end])) for start, end in bounds
        ]

    serialized = ";".join(
        map("|".join, zip(serialize_groups("a"), serialize_groups("b")))
    )
    return serialized and sha256(serialized.encode()).hexdigest()


@pytest.fixture(scope="module")
def plain(vocabularies) -> ReferenceAligner:
    return ReferenceAligner(vocabularies)


@pytest.fixture(scope="module")
def align(vocabularies):
    tokenizer_pair = TokenizerPair(
        *(
            (vocabularies / name).read_bytes()
            for name in (DEFAULT_BYTE_TOKENIZER, DEFAULT_MODEL)
        )
    )
    return lambda texts: Alignment(
        *tokenizer_pair.tokens(pa.array(texts, pa.string())), tokenizer_pair.n_ids
    )


def test_mid_character_offsets_are_computed_from_character_end():
    is_exact = np.array([True, False, False, True, True])
    assert refine_end_offsets(
        np.array([2, 7, 7, 7, 9]), is_exact, np.array([2, 3, 1, 1, 2])
    ).tolist() == [2, 5, 6, 7, 9]


def test_aligns_character_split_by_both_tokenizers(align):
    (actual,) = pa.table(align(["a𝄞"]).spans()).to_pylist()
    assert (actual["a_ends"], actual["b_ends"], actual["group_ends"]) == (
        [2, 4, 5, 6],
        [2, 3, 4, 5, 6],
        [2, 4, 5, 6],
    )
    assert [(link["a"], link["b"]) for link in actual["links"]] == [
        (0, 0),
        (1, 1),
        (1, 2),
        (2, 3),
        (3, 4),
    ]


@settings(max_examples=300)
@given(
    st.lists(
        edge_case_text_strategy
        | edge_case_text_strategy.map(lambda text: text.replace("▁", "")),
        min_size=1,
        max_size=5,
    )
)
def test_spans_and_digests_match_reference(align, plain, texts):
    alignment = align(texts)
    expected = list(map(plain.spans, texts))
    assert pa.table(alignment.spans()).to_pylist() == expected
    assert alignment.summary()["groups_sha256"] == list(map(groups_digest, expected))


def test_segmentation_preserves_spans_across_unicode(align, plain):
    code_points = [*range(0x3100), *range(0xE000, 0x110000, 997)]
    texts = [f"{char}a{char}  {char}\n\nb {char} 's" for char in map(chr, code_points)]
    texts += [
        generate_edge_case_text(seed, 200).replace("▁", "<s><0x41>")
        for seed in range(200)
    ]
    assert pa.table(align(texts).spans()).to_pylist() == list(map(plain.spans, texts))


def test_sample_document_scores_match_reference(spark, sample_dir, sample, plain):
    report, _ = plain.scores(
        [(row["doc_id"], row["text"]) for row in sample("documents")]
    )
    assert collect_row_counts(document_token_alignment(spark, sample_dir)) == report


@pytest.mark.parametrize("most_broadcast_pairs", [0, 100, 1_000_000])
def test_edge_case_scores_are_independent_of_broadcast_limit(
    table, plain, configure, most_broadcast_pairs
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = [*EDGE_CASE_ROWS, (200, "a literal ▁ is lost")]
    assert (
        collect_row_counts(
            score_alignments(table(rows), most_broadcast_pairs=most_broadcast_pairs)
        )
        == plain.scores(rows)[0]
    )


def test_translation_table_keeps_ties(table, plain):
    rows = [(n, generate_text(n, 30)) for n in range(20)]
    actual = collect_row_counts(count_links(table(rows)))
    assert actual == plain.scores(rows)[1]
    assert max(Counter(b_id for _, b_id, _, is_best in actual if is_best).values()) > 1


def test_edge_case_spans_match_reference(table, plain):
    actual = align_tokens(table(EDGE_CASE_ROWS)).toArrow().to_pylist()
    assert actual == [
        {"doc_id": doc_id, **plain.spans(text)} for doc_id, text in EDGE_CASE_ROWS
    ]


def test_handles_empty_input_and_null_text(table):
    assert [
        operator(table([])).count()
        for operator in (align_tokens, count_links, score_alignments)
    ] == [0, 0, 0]
    assert collect_row_counts(score_alignments(table([(1, None)]))) == Counter(
        [(1, 0, 0, 0, 0, 0, 0, "")]
    )


def test_rejects_model_with_lossy_normalization(table, vocabularies, tmp_path):
    model = ModelProto.FromString((vocabularies / DEFAULT_MODEL).read_bytes())
    model.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "lossy.model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="byte for byte"):
        align_tokens(table([]), model=str(tmp_path / "lossy.model"))
