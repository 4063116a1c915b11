from __future__ import annotations

import zlib
from collections import Counter
from itertools import combinations, pairwise
from math import log1p, sqrt
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from xxhash import xxh32_intdigest

from tallyhouse.llm.quality_classifier import (
    N_FEATURES,
    WORD_BUCKETS,
    FactorisationMachine,
    SparseFeatures,
    AdaGradTrainer,
    document_quality_scores,
    fit_quality_model,
    score_quality,
)

from .samples import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, collect_row_counts

LABEL_SCHEMA = "doc_id BIGINT, label INT"


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


@pytest.fixture(scope="module")
def scores(spark, sample_dir):
    return {
        row.doc_id: row for row in document_quality_scores(spark, sample_dir).collect()
    }


@pytest.fixture
def random_model():
    normal = np.random.default_rng(0).normal
    parameters = (
        normal(0, 0.3, 1),
        normal(0, 0.3, N_FEATURES),
        normal(0, 0.3, (3, N_FEATURES)),
    )
    return FactorisationMachine(
        (), np.zeros(N_FEATURES), np.ones(N_FEATURES), *parameters
    )


def test_both_classes_have_high_recall_on_held_out_documents(scores, sample):
    assert {row.held_out == is_held_out(doc_id) for doc_id, row in scores.items()} == {
        True
    }
    held_out = [row for row in sample("labels") if is_held_out(row["doc_id"])]
    confusion = Counter(
        (row["quality"], scores[row["doc_id"]].predicted) for row in held_out
    )
    assert confusion[1, 1] >= 30 * confusion[1, 0] and confusion[0, 0] >= max(
        10 * confusion[0, 1], 10
    )


def test_scores_are_independent_of_held_out_labels_language_and_source(
    spark, scores, sample, tmp_path
):
    docs = [
        row | {"lang": "xx", "source": None} for row in reversed(sample("documents"))
    ]
    labels = [
        row | {"quality": row["quality"] ^ is_held_out(row["doc_id"])}
        for row in sample("labels")
    ]
    for name, rows in (("documents", docs), ("labels", labels)):
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{name}.parquet")
    rerun_scores = {
        row.doc_id: row.score
        for row in document_quality_scores(spark, str(tmp_path)).collect()
    }
    assert rerun_scores == pytest.approx(
        {doc_id: row.score for doc_id, row in scores.items()}, abs=1e-12
    )


def test_sum_of_squares_identity_matches_pairwise_sum(random_model):
    feature_values = {5: 0.5, 9: -1.0, 700: 2.0, 16_390: 0.25}
    weights = random_model.weights
    factors = random_model.factors
    interactions = sum(
        factors[:, a] @ factors[:, b] * feature_values[a] * feature_values[b]
        for a, b in combinations(feature_values, 2)
    )
    logit = (
        random_model.bias
        + sum(weights[index] * value for index, value in feature_values.items())
        + interactions
    )
    features = SparseFeatures(
        np.array([0, 4]),
        np.array(list(feature_values)),
        np.array(list(feature_values.values())),
    )
    assert random_model.probabilities(features) == pytest.approx(
        1 / (1 + np.exp(-logit))
    )


def compute_reference_features(text: str) -> dict[int, float]:
    data = text.encode()
    words = data.split()
    bucket_counts = Counter(xxh32_intdigest(word) % WORD_BUCKETS for word in words)
    n_words = max(len(words), 1)
    bigrams = list(pairwise(words))
    counts = [
        len(bucket_counts),
        max(bucket_counts.values(), default=0),
        sum(a == b for a, b in bigrams),
        len(bigrams) - len(set(bigrams)),
    ]
    other_punctuation = set(punctuation) - set(".,;:!?")
    char_classes = [
        ascii_uppercase,
        digits,
        other_punctuation,
        ".,;:",
        "!?",
        "\n",
        " ",
        map(chr, range(128, 256)),
    ]
    ratios = [count / n_words for count in counts]
    ratios += [
        sum(data.count(ord(char)) for char in char_class) / max(len(data), 1)
        for char_class in char_classes
    ]
    statistics = dict(enumerate([log1p(len(words)), *map(sqrt, ratios)], WORD_BUCKETS))
    return statistics | {
        bucket: sqrt(count / n_words) for bucket, count in bucket_counts.items()
    }


def test_document_scores_match_reference_implementation(table, sample, random_model):
    def compute_reference_score(text: str) -> float:
        indices, x = map(np.array, zip(*compute_reference_features(text).items()))
        vectors = random_model.factors[:, indices] * x
        logit = (
            random_model.bias[0]
            + random_model.weights[indices] @ x
            + np.triu(vectors.T @ vectors, 1).sum()
        )
        return 1 / (1 + np.exp(-logit))

    rows = list(
        enumerate([*EDGE_CASE_TEXTS, *(row["text"] for row in sample("documents"))])
    )
    expected = {doc_id: compute_reference_score(text or "") for doc_id, text in rows}
    actual = (
        score_quality(table(rows), random_model).select("doc_id", "score").collect()
    )
    assert dict(actual) == pytest.approx(expected, abs=1e-4)


@pytest.mark.parametrize("n_rows", [1, 100, 50_000])
def test_every_training_row_is_used_equally_often(n_rows):
    batches = list(AdaGradTrainer().batches(n_rows, np.random.default_rng(0)))
    (n_epochs,) = set(np.bincount(np.concatenate(batches), minlength=n_rows))
    assert n_epochs >= 3 and len(batches) >= 400


def test_documents_require_only_id_and_text_columns(spark, tmp_path):
    pq.write_table(
        pa.table({"doc_id": [1, 2], "text": ["good", None]}),
        tmp_path / "documents.parquet",
    )
    pq.write_table(
        pa.table({"doc_id": [1, 2], "quality": [1, 0]}), tmp_path / "labels.parquet"
    )
    assert document_quality_scores(spark, str(tmp_path)).count() == 2


def test_gradients_match_finite_differences(random_model):
    features = SparseFeatures(
        np.array([0, 2, 5]), np.array([0, 1, 0, 1, 2]), np.arange(5) / 3 - 1
    )
    labels = np.array([1, 0])

    def compute_loss():
        return -np.log(np.abs(random_model.probabilities(features) - 1 + labels)).mean()

    parameters = random_model.bias, random_model.weights, random_model.factors
    for parameter, gradient in zip(
        parameters, random_model.gradients(features, labels)
    ):
        baseline_loss = compute_loss()
        parameter.flat[0] += 1e-7
        assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
            gradient.flat[0], abs=1e-5
        )


def test_learns_nonlinear_interaction_between_word_and_metadata(table):
    rows = [
        (n, ("tea", "ink")[n % 2], ("cafe", "office")[n // 2 % 2]) for n in range(200)
    ]
    labels = [(n, int(n % 2 == n // 2 % 2)) for n in range(200)]
    docs_df = table(rows, "doc_id BIGINT, text STRING, site STRING")
    model = fit_quality_model(
        docs_df, table(labels[:100], LABEL_SCHEMA), ["site"], training_rows=80
    )
    assert collect_row_counts(
        score_quality(docs_df, model), "doc_id", "predicted"
    ) == Counter(labels)


def test_handles_edge_case_rows(table):
    sizes = [None, float("nan"), float("inf"), -3.0, 0.0]
    rows = [(*row, sizes[len(row[1] or "") % 5]) for row in EDGE_CASE_ROWS]
    docs_df = table(rows, "doc_id BIGINT, text STRING, size DOUBLE")
    labels_df = table(
        [(0, 0), (1, 0), (102, 1), (102, 1), (103, 1), (None, 1), (4, None), (999, 0)],
        LABEL_SCHEMA,
    )
    results = score_quality(
        docs_df,
        fit_quality_model(
            docs_df, labels_df, ["size"], training=AdaGradTrainer(steps=50)
        ),
    ).collect()
    assert Counter(row.doc_id for row in results) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    assert all(0 <= row.score <= 1 for row in results)
    assert {(row.doc_id, row.predicted) for row in results} >= {(0, 0), (102, 1)}


def test_handles_empty_input(table, caplog):
    untrained_model = fit_quality_model(table([]), table([], LABEL_SCHEMA))
    assert "no document has a label" in caplog.text
    assert score_quality(table([]), untrained_model).count() == 0
    assert collect_row_counts(
        score_quality(table([(1, None), (2, "word")]), untrained_model)
    ) == Counter([(1, 0.5, 1), (2, 0.5, 1)])
