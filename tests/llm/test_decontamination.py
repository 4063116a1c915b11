from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import latent
from tallyhouse.llm.decontamination import (
    ContaminationConfig,
    compute_lcs_lengths,
    compute_lcs_weight,
    contaminated_documents,
    drop_contaminated,
    find_contamination,
)
from tallyhouse.llm.words import to_binary_array

from .samples import EDGE_CASE_ROWS, VOCABULARY, collect_row_counts, generate_text

ITEM_SCHEMA = "item_id BIGINT, text STRING"
BENCHMARK_ITEMS = [
    (item_id, generate_text(5000 + item_id, 15 + item_id % 50))
    for item_id in range(200)
]


def perturb_text(text: str, seed: int) -> str:
    """Apply a random substitution, deletion or insertion to about a quarter of the words."""
    rng = random.Random(seed)
    pairs = ((word, rng.choice(VOCABULARY)) for word in text.split())
    edits = (
        rng.choices([word, "", new_word, f"{word} {new_word}"], [9, 1, 1, 1])[0]
        for word, new_word in pairs
    )
    return " ".join(edits)


def pad_with_random_text(text: str, seed: int) -> str:
    return f"{generate_text(seed, seed % 97)} {text} {generate_text(seed + 1000, seed % 31)}"


def reference_lcs_length(item, text) -> int:
    row = [0] * (len(text) + 1)
    for item_word in item:
        prev_row, row = row, [0]
        for i, text_word in enumerate(text):
            row.append(
                max(row[-1], prev_row[i + 1], prev_row[i] + (item_word == text_word))
            )
    return row[-1]


def test_flags_only_sample_documents_containing_benchmark_items(
    spark, sample_dir, sample
):
    def normalize(text):
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = [normalize(row["text"]) for row in sample("benchmark")]
    docs = {row["doc_id"]: normalize(row["text"]) for row in sample("documents")}
    expected_ids = {
        doc_id for doc_id, text in docs.items() if any(item in text for item in items)
    }
    results = contaminated_documents(spark, sample_dir).collect()
    assert len(results) == len(sample("documents"))
    assert expected_ids and expected_ids == {
        row.doc_id for row in results if row.contaminated
    }


def test_latent_search_has_high_recall_against_exhaustive_search(table):
    rows = [
        (item_id, pad_with_random_text(text.upper().replace(" ", ",\n"), item_id))
        for item_id, text in BENCHMARK_ITEMS
    ]
    rows += [
        (1000 + item_id, pad_with_random_text(perturb_text(text, item_id), item_id))
        for item_id, text in BENCHMARK_ITEMS
    ]
    clean_rows = [(doc_id, generate_text(doc_id, 100)) for doc_id in range(2000, 2100)]
    docs_df = table(rows + clean_rows)
    benchmark_df = table(BENCHMARK_ITEMS, ITEM_SCHEMA)
    latent_matches, exhaustive_matches = (
        set(
            collect_row_counts(
                find_contamination(docs_df, benchmark_df, config).filter(
                    "contaminated"
                ),
                "doc_id",
                "item_id",
            )
        )
        for config in (ContaminationConfig(), ContaminationConfig(min_cosine=-2))
    )
    assert (
        latent_matches
        <= exhaustive_matches
        <= {(doc_id, doc_id % 1000) for doc_id, _ in rows}
    )
    assert latent_matches >= {(item_id, item_id) for item_id, _ in BENCHMARK_ITEMS}
    assert len(latent_matches) - 200 >= 0.97 * (len(exhaustive_matches) - 200) >= 180


def test_detects_short_items_of_large_benchmark_at_any_offset(table):
    items = [
        (item_id, generate_text(10_000 + item_id, 7 + item_id % 12))
        for item_id in range(3000)
    ]
    docs_df = table(
        [(item_id, pad_with_random_text(text, item_id)) for item_id, text in items]
    )
    matches = collect_row_counts(
        find_contamination(docs_df, table(items, ITEM_SCHEMA)).filter("contaminated"),
        "doc_id",
        "item_id",
    )
    assert all(doc_id == item_id for doc_id, item_id in matches)
    assert len(matches) >= 0.995 * len(items)


def test_detects_all_copies_in_dense_latent_space(table):
    items = [
        (item_id, generate_text(20_000 + item_id, 13 + item_id % 4))
        for item_id in range(8800)
    ]
    docs_df = table(
        [
            (item_id, pad_with_random_text(text, item_id))
            for item_id, text in items[:2000]
        ]
    )
    result_df = find_contamination(docs_df, table(items, ITEM_SCHEMA))
    assert collect_row_counts(result_df, "doc_id", "item_id", "evidence") == Counter(
        (n, n, "copy") for n in range(2000)
    )


def test_paraphrase_recall_in_full_block_against_reference_lcs(table):
    items = [
        (item_id, generate_text(40_000 + item_id, 15 + item_id % 45))
        for item_id in range(8800)
    ]
    # Synthetic leaks: paraphrase a subset of the items, one per document.
    rows = [
        (item_id, pad_with_random_text(perturb_text(text, item_id), item_id))
        for item_id, text in items[:450]
    ]
    tokenized_pairs = (
        (n, item.split(), text.split()) for (n, item), (_, text) in zip(items, rows)
    )
    leaks = {
        (n, n)
        for n, item, text in tokenized_pairs
        if reference_lcs_length(item, text) >= max(len(item) / 2, 11)
    }
    contaminated_df = find_contamination(table(rows), table(items, ITEM_SCHEMA)).filter(
        "contaminated"
    )
    assert (
        len(leaks & set(collect_row_counts(contaminated_df, "doc_id", "item_id")))
        >= 0.98 * len(leaks)
        >= 400
    )


def test_cosine_search_is_required_for_paraphrases_but_not_copies(table):
    items = [
        (item_id, generate_text(30_000 + item_id, 4 + item_id)) for item_id in range(70)
    ]
    # Synthetic leaks: one paraphrase per document, plus copies of all items in a document searched in several chunks.
    rows = [
        (item_id, pad_with_random_text(perturb_text(text, item_id), item_id))
        for item_id, text in items[15:]
    ]
    rows.append(
        (
            99,
            generate_text(1, 30_000)
            + " ".join(
                pad_with_random_text(text, 25 + item_id) for item_id, text in items
            ),
        )
    )
    docs_df = table(rows)
    benchmark_df = table(items, ITEM_SCHEMA)
    with_cosines, without_cosines = (
        collect_row_counts(
            find_contamination(docs_df, benchmark_df, config).filter("contaminated"),
            "doc_id",
            "n_items",
        )
        for config in (ContaminationConfig(), ContaminationConfig(min_cosine=2))
    )
    assert with_cosines == Counter(
        [*((item_id, 1) for item_id in range(15, 70)), (99, 70)]
    )
    assert without_cosines == Counter([(99, 70)])


def test_very_short_item_requires_exact_match_to_count_as_copy(table):
    rare_words = VOCABULARY[3000:3006]
    common_words = VOCABULARY[1:5]
    interleaved = [
        f" {VOCABULARY[0]} ".join(words) for words in (rare_words, common_words)
    ]
    docs_df = table(
        [
            *enumerate(
                pad_with_random_text(text, 50)
                for text in (" ".join(rare_words), *interleaved)
            ),
            (3, generate_text(3, 3000)),
        ]
    )
    result_df = find_contamination(
        docs_df,
        table([(7, " ".join(rare_words)), (8, " ".join(common_words))], ITEM_SCHEMA),
    )
    assert collect_row_counts(result_df, "doc_id", "evidence") == Counter(
        [(0, "copy"), (1, "paraphrase"), (2, None), (3, None)]
    )


def test_items_under_four_words_are_reported_and_drop_documents_only_if_configured(
    table,
):
    docs_df = table(
        [
            (1, "It is Paris, France."),
            (2, "It is Paris"),
            (3, "France it is"),
            (4, "42"),
        ]
    )
    benchmark_df = table([(7, "paris france"), (8, "42!")], ITEM_SCHEMA)
    expected = [
        (1, False, 7, "phrase"),
        (2, False, None, None),
        (3, False, None, None),
        (4, False, 8, "phrase"),
    ]
    result_df = find_contamination(docs_df, benchmark_df)
    assert collect_row_counts(
        result_df, "doc_id", "contaminated", "item_id", "evidence"
    ) == Counter(expected)
    assert collect_row_counts(
        drop_contaminated(
            docs_df, benchmark_df, ContaminationConfig(phrases_count=True)
        ),
        "doc_id",
    ) == Counter([(2,), (3,)])


def test_flags_short_paraphrase_only_if_words_are_rare(table):
    # Synthetic items of rare or common words, each with the word positions to replace in its document.
    cases = [
        (VOCABULARY[3000:3009], [6]),
        (VOCABULARY[3100:3115], [2, 5, 8, 11, 14]),
        (VOCABULARY[:9], [3, 6]),
    ]
    items = [(n, " ".join(words)) for n, (words, _) in enumerate(cases)]
    rows = [
        (
            n,
            pad_with_random_text(
                " ".join(
                    "other" if i in replaced else word for i, word in enumerate(words)
                ),
                50 + n,
            ),
        )
        for n, (words, replaced) in enumerate(cases)
    ]
    clean_rows = [(doc_id, generate_text(doc_id, 500)) for doc_id in range(2000, 2200)]
    contaminated_df = find_contamination(
        table(rows + clean_rows), table(items, ITEM_SCHEMA)
    ).filter("contaminated")
    assert collect_row_counts(
        contaminated_df, "doc_id", "item_id", "evidence"
    ) == Counter([(0, 0, "paraphrase"), (1, 1, "paraphrase")])


def test_flags_loose_paraphrase_only_if_answer_is_present(table):
    words = VOCABULARY[3000:3030]
    reordered = " ".join(words[20:] + words[10:20] + words[:10])
    answer = "forty two"
    docs_df = table(
        [
            (1, pad_with_random_text(f"{reordered}. Forty-two!", 50)),
            (2, pad_with_random_text(reordered, 60)),
            (3, pad_with_random_text(answer, 70)),
        ]
    )
    benchmark_df = table(
        [(7, " ".join(words), answer)], f"{ITEM_SCHEMA}, answer STRING"
    )
    result_df = find_contamination(docs_df, benchmark_df)
    assert collect_row_counts(result_df, "doc_id", "evidence") == Counter(
        [(1, "answer"), (2, None), (3, None)]
    )


@given(st.text("abc", max_size=64), st.text("abc", max_size=90))
def test_bit_parallel_lcs_matches_dynamic_programming(item, text):
    match_masks = [
        sum(1 << i for i, item_char in enumerate(item) if item_char == text_char)
        for text_char in text
    ]
    assert compute_lcs_lengths(np.array([match_masks], np.uint64)).tolist() == [
        reference_lcs_length(item, text)
    ]


@given(st.text("abc", max_size=64), st.text("abc", max_size=90))
def test_lcs_weight_matches_dynamic_programming(item, text):
    weights = {"a": 1.0, "b": 2.5, "c": 9.0}
    row = [(0, 0.0)] * (len(text) + 1)
    for item_char in item:
        prev_row, row = row, [(0, 0.0)]
        for i, text_char in enumerate(text):
            extended = (prev_row[i][0] + 1, prev_row[i][1] + weights[item_char])
            row.append(
                max(
                    row[-1],
                    prev_row[i + 1],
                    extended if item_char == text_char else prev_row[i],
                )
            )
    match_masks = [
        sum(1 << i for i, item_char in enumerate(item) if item_char == text_char)
        for text_char in text
    ]
    actual = compute_lcs_weight(
        np.array(match_masks, np.uint64),
        np.array([weights[item_char] for item_char in item]),
    )
    assert actual == pytest.approx(row[-1][1])


def test_distributed_svd_matches_dense_svd(spark):
    hashes, offsets = latent.compute_word_hashes(
        pa.array(
            [generate_text(n % 12, 30) for n in range(12) for _ in range(40 * n + 1)]
        )
    )
    words_df = spark.createDataFrame(
        pa.table({"words": to_binary_array(hashes, offsets)})
    ).repartition(5)
    idf, n_passages = latent.compute_idf(words_df)
    vectors, values = latent.sketch_corpus(
        words_df, idf, n_passages, rank=20
    ).singular_vectors(20)
    term_ids, columns = np.unique(
        latent.hashes_to_term_ids(hashes), return_inverse=True
    )
    dense = (
        np.array(
            [
                np.bincount(row, minlength=len(term_ids))
                for row in columns.reshape(-1, 30)
            ]
        )
        * idf[term_ids]
    )
    _, expected_values, expected_vectors = np.linalg.svd(
        dense / np.linalg.norm(dense, axis=1, keepdims=True), False
    )
    assert n_passages == len(dense)
    assert values == pytest.approx(expected_values[:12], rel=1e-3)
    assert np.abs(expected_vectors[:12] @ vectors[term_ids]) == pytest.approx(
        np.eye(12), abs=0.01
    )


def test_handles_edge_case_documents_and_items_across_multiple_blocks(table):
    long_item = generate_text(900, 300)
    tail = " ".join(generate_text(100, 120_000).split()[-25:])
    items = [
        (1, None),
        (2, ""),
        (3, "one"),
        (5, generate_text(102, 40)),
        (4, generate_text(102, 40)),
        (4, generate_text(102, 40)),
    ]
    items += [
        (6, long_item),
        (None, tail),
        (8, generate_text(104, 30)),
        (9, "吾輩は猫である。名前はまだ無い"),
    ]
    benchmark_df = table(items, ITEM_SCHEMA)
    excerpt = " ".join(long_item.split()[100:220])
    docs_df = table(
        [*EDGE_CASE_ROWS, (200, excerpt), (201, "「吾輩は猫である、名前はまだ無い」と")]
    )
    result_df = find_contamination(
        docs_df, benchmark_df, ContaminationConfig(block_bytes=1000)
    )
    leaks = Counter(
        [
            (100, 1, None),
            (102, 2, 4),
            (102, 2, 4),
            (103, 1, 8),
            (200, 1, 6),
            (201, 1, 9),
        ]
    )
    assert (
        collect_row_counts(
            result_df.filter("contaminated"), "doc_id", "n_items", "item_id"
        )
        == leaks
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.dtypes == docs_df.dtypes
    assert collect_row_counts(clean_df, "doc_id") == collect_row_counts(
        result_df.filter("NOT contaminated"), "doc_id"
    )


def test_handles_empty_input(table):
    assert (
        find_contamination(table([]), table(BENCHMARK_ITEMS[:3], ITEM_SCHEMA)).count()
        == 0
    )
    assert (
        drop_contaminated(
            table([(1, generate_text(1, 50))]), table([], ITEM_SCHEMA)
        ).count()
        == 1
    )
    assert drop_contaminated(table([(1, None)]), table([], ITEM_SCHEMA)).count() == 1
