"""Quality classifier: a factorisation machine (Rendle, 2010) over word, text-statistics and metadata features.

Each pairwise feature interaction is the dot product of two latent vectors. The sum over all pairs is half of
(sum of v x)^2 - sum of (v x)^2, so scoring is linear in a document's feature count and runs in one pass with no shuffle.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from string import ascii_uppercase, digits, punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from tallyhouse.functions.expressions import array_of, cols, literal

from .corpus import CLEAN_TEXT_EXPR, sample_labelled_documents, read_table
from .tasks import Columns, iter_blocks, map_partitions
from .words import (
    to_binary_array,
    hash_words,
    lengths_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    get_raw_bytes,
    split_words,
)

MAX_TRAINING_ROWS = 10_000
WORD_BUCKETS = 1 << 14
METADATA_BUCKETS = 1 << 10
# Byte classes whose ratios are used as features. A byte listed in several classes counts towards the last one.
_BYTE_CLASSES = (
    ascii_uppercase,
    digits,
    punctuation,
    ".,;:",
    "!?",
    "\n",
    " ",
    "".join(map(chr, range(128, 256))),
)
_N_STATISTICS = 5 + len(_BYTE_CLASSES)
_STATISTICS_SLICE = slice(WORD_BUCKETS, WORD_BUCKETS + _N_STATISTICS)
N_FEATURES = _STATISTICS_SLICE.stop + METADATA_BUCKETS


class SparseFeatures(NamedTuple):
    """A CSR feature matrix with one row per document: `offsets` delimit each row's `slots` (indices) and `values`."""

    offsets: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    def take(self, row_indices: np.ndarray) -> SparseFeatures:
        lengths = np.diff(self.offsets)[row_indices]
        positions = concat_ranges(self.offsets[row_indices], lengths)
        return SparseFeatures(
            lengths_to_offsets(lengths), self.slots[positions], self.values[positions]
        )


def _compute_byte_class_ratios(texts: pa.Array) -> np.ndarray:
    byte_to_class = np.zeros(256, np.uint8)
    n_classes = len(_BYTE_CLASSES) + 1
    for class_id, chars in enumerate(_BYTE_CLASSES, 1):
        byte_to_class[list(map(ord, chars))] = class_id
    data, offsets = get_raw_bytes(texts)
    counts = np.array(
        [
            np.bincount(class_ids, minlength=n_classes)
            for class_ids in np.split(byte_to_class[data], offsets[1:-1])
        ]
    )
    return counts[:, 1:] / np.maximum(np.diff(offsets), 1)[:, None]


def _extract_features(block: pa.RecordBatch) -> SparseFeatures:
    """Build the feature matrix. Term frequencies and ratios are square-rooted, giving word features unit L2 norm."""
    n_docs = len(block)
    words, offsets = split_words(block["text"])
    hashes = hash_words(words)
    doc_indices = offsets_to_run_ids(offsets)
    n_words = np.maximum(np.diff(offsets), 1)
    flat_indices, counts = np.unique(
        doc_indices * WORD_BUCKETS + hashes % WORD_BUCKETS, return_counts=True
    )
    row_indices, word_slots = np.divmod(flat_indices, WORD_BUCKETS)
    max_word_counts = np.zeros(n_docs, np.int64)
    np.maximum.at(max_word_counts, row_indices, counts)
    is_bigram = doc_indices[1:] == doc_indices[:-1]
    bigrams = np.sort(
        (doc_indices[1:] << 32 | hashes[:-1] * 31 + hashes[1:])[is_bigram]
    )
    word_counts = [
        np.bincount(row_indices, minlength=n_docs),
        max_word_counts,
        np.bincount(
            doc_indices[1:][is_bigram & (hashes[1:] == hashes[:-1])], minlength=n_docs
        ),
        np.bincount(bigrams[1:][bigrams[1:] == bigrams[:-1]] >> 32, minlength=n_docs),
    ]
    ratios = np.column_stack(
        [
            *(count / n_words for count in word_counts),
            _compute_byte_class_ratios(block["text"]),
        ]
    )
    meta_slots, meta_values = (
        block[name].flatten().to_numpy().reshape(n_docs, -1)
        for name in ("slots", "values")
    )
    dense_values = np.column_stack(
        [np.log1p(np.diff(offsets)), np.sqrt(ratios), meta_values]
    )
    dense_slots = np.column_stack(
        [
            np.tile(np.r_[_STATISTICS_SLICE], (n_docs, 1)),
            _STATISTICS_SLICE.stop + meta_slots,
        ]
    )
    insert_positions = lengths_to_offsets(word_counts[0])[:-1].repeat(
        dense_values.shape[1]
    )
    slots = np.insert(word_slots, insert_positions, dense_slots.ravel()).astype(
        np.uint16
    )
    values = np.insert(
        np.sqrt(counts / n_words[row_indices]), insert_positions, dense_values.ravel()
    ).astype(np.float32)
    return SparseFeatures(
        lengths_to_offsets(word_counts[0] + dense_values.shape[1]), slots, values
    )


@dataclass
class FactorisationMachine:
    """Model parameters. Features are scaled as (value - centre) * scale. `factors` has a row per latent dimension."""

    metadata: tuple[str, ...]
    centre: np.ndarray
    scale: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def _forward(
        self, features: SparseFeatures
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the probabilities, the scaled values, and the sum of v x per latent dimension and document."""
        starts = features.offsets[:-1]
        slots = features.slots.astype(np.intp)
        x = (features.values - self.centre[slots]) * self.scale[slots]
        sums = np.array(
            [np.add.reduceat(factor[slots] * x, starts) for factor in self.factors]
        )
        sum_of_squares = np.add.reduceat(
            (self.factors**2).sum(axis=0)[slots] * x**2, starts
        )
        logits = (
            self.bias
            + np.add.reduceat(self.weights[slots] * x, starts)
            + ((sums**2).sum(axis=0) - sum_of_squares) / 2
        )
        return (1 + np.tanh(logits / 2)) / 2, x, sums

    def probabilities(self, features: SparseFeatures) -> np.ndarray:
        return self._forward(features)[0]

    def gradients(
        self, features: SparseFeatures, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Return the gradients of the mean log loss with respect to the bias, weights and factors."""
        probabilities, x, sums = self._forward(features)
        errors = (probabilities - labels) / len(labels)
        row_indices = offsets_to_run_ids(features.offsets)
        sum_by_slot = partial(
            np.bincount, features.slots.astype(np.intp), minlength=N_FEATURES
        )
        weighted_errors = errors[row_indices] * x
        factor_gradients = np.array(
            [
                sum_by_slot(weighted_errors * factor_sums[row_indices])
                for factor_sums in sums
            ]
        ) - self.factors * sum_by_slot(weighted_errors * x)
        return [
            errors.sum(keepdims=True),
            sum_by_slot(weighted_errors),
            factor_gradients,
        ]


@dataclass(frozen=True)
class AdaGradTrainer:
    """Mini-batch AdaGrad with a fixed seed and L2 regularisation on all parameters.

    Runs `epochs` full shuffled epochs, or more if needed to reach `steps` mini-batches.
    """

    rank: int = 8
    steps: int = 400
    batch_rows: int = 64
    rate: float = 0.1
    penalty: float = 1e-3
    epochs: int = 3

    def batches(self, n_rows: int, rng: np.random.Generator) -> Iterator[np.ndarray]:
        batches_per_epoch = -(-n_rows // self.batch_rows)
        for _ in range(max(self.epochs, -(-self.steps // batches_per_epoch))):
            yield from np.array_split(rng.permutation(n_rows), batches_per_epoch)

    def fit(
        self, features: SparseFeatures, labels: np.ndarray, metadata: Sequence[str] = ()
    ) -> FactorisationMachine:
        initial_parameters = (
            np.zeros(1),
            np.zeros(N_FEATURES),
            np.zeros((self.rank, N_FEATURES)),
        )
        model = FactorisationMachine(
            tuple(metadata),
            np.zeros(N_FEATURES),
            np.ones(N_FEATURES),
            *initial_parameters,
        )
        if not len(labels):
            logging.getLogger(__name__).warning(
                "no document has a label, so every score will be 0.5"
            )
            return model
        statistics = features.values[
            features.offsets[:-1, None] + np.arange(_N_STATISTICS)
        ]
        model.centre[_STATISTICS_SLICE] = statistics.mean(axis=0)
        model.scale[_STATISTICS_SLICE] = 1 / np.maximum(
            2 * statistics.std(axis=0), 0.25
        )
        rng = np.random.default_rng(0)
        model.factors += rng.normal(0, 0.01, model.factors.shape)
        parameters = [model.bias, model.weights, model.factors]
        accumulators = [np.full_like(parameter, 1e-4) for parameter in parameters]
        for batch_indices in self.batches(len(labels), rng):
            gradients = model.gradients(
                features.take(batch_indices), labels[batch_indices]
            )
            for parameter, accumulator, gradient in zip(
                parameters, accumulators, gradients
            ):
                gradient += self.penalty * parameter
                accumulator += gradient**2
                parameter -= self.rate * gradient / np.sqrt(accumulator)
        return model


def _build_input_exprs(
    docs: DataFrame, metadata: Sequence[str], prefix: str = ""
) -> dict[str, str]:
    """Hash metadata features: finite numbers are log-scaled in a per-column slot; other values and nulls are one-hot."""
    slots, values = [], []
    for name in metadata:
        column = f"{prefix}`{name}`"
        if isinstance(docs.schema[name].dataType, NumericType):
            is_finite = f"coalesce(abs(double({column})) < double('inf'), false)"
            slots.append(
                f"pmod(hash({literal(name)}, {is_finite}), {METADATA_BUCKETS})"
            )
            values.append(
                f"IF({is_finite}, signum({column}) * log1p(abs(double({column}))) / 10, 1)"
            )
        else:
            slots.append(
                f"pmod(hash({literal(name)}, string({column})), {METADATA_BUCKETS})"
            )
            values.append("1")
    return {"slots": array_of(slots, "INT"), "values": array_of(values, "DOUBLE")}


def _featurise_training_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for block in iter_blocks(batches, "text"):
        offsets, slots, values = _extract_features(block)
        packed = {
            "slots": to_binary_array(slots, offsets),
            "values": to_binary_array(values, offsets),
        }
        yield {"doc_id": block["doc_id"], "label": block["label"], **packed}


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    training_rows: int = MAX_TRAINING_ROWS,
    training: AdaGradTrainer = AdaGradTrainer(),
) -> FactorisationMachine:
    """Train a model to predict `labels` (doc_id, label 0 or 1) from each document's full text and `metadata` columns.

    At most `training_rows` labelled documents are sampled by a hash of their id. Only their features, which are
    bounded in size per row, are collected to the driver. Null and unmatched labels are skipped; if no labels remain,
    every score is 0.5.
    """
    sample = sample_labelled_documents(docs, labels, training_rows)
    sample = sample.select(
        *cols(
            "row.doc_id",
            "row.text",
            "label",
            **_build_input_exprs(docs, metadata, "row."),
        )
    )
    inputs = sample.select(
        *cols(
            "slots",
            "values",
            doc_id="bigint(doc_id)",
            text=CLEAN_TEXT_EXPR,
            label="double(label)",
        )
    )
    featurised = map_partitions(
        inputs,
        _featurise_training_batches,
        "doc_id BIGINT, label DOUBLE, slots BINARY, values BINARY",
    )
    deduplicated = (
        featurised.groupBy("doc_id")
        .agg(*cols(row="min(struct(label, slots, values))"))
        .select("doc_id", "row.*")
    )
    table = deduplicated.toArrow().sort_by("doc_id")
    (slots, offsets), (values, _) = (
        get_raw_bytes(table[name].combine_chunks()) for name in ("slots", "values")
    )
    features = SparseFeatures(
        offsets // 2, slots.view(np.uint16), values.view(np.float32)
    )
    return training.fit(features, table["label"].to_numpy(), metadata)


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """Return `doc_id`, `score` (the probability of label 1) and `predicted` (1 if score >= 0.5) for each row.

    Null and empty texts are scored on their statistics and metadata, and long texts are never truncated. Duplicate
    rows and null ids are scored like any other row. Extra columns are ignored regardless of name, and empty input
    returns no rows.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in iter_blocks(batches, "text"):
            yield {
                "doc_id": block["doc_id"],
                "score": model.probabilities(_extract_features(block)),
            }

    inputs = docs.select(
        *cols(
            doc_id="bigint(doc_id)",
            text=CLEAN_TEXT_EXPR,
            **_build_input_exprs(docs, model.metadata),
        )
    )
    scores = map_partitions(inputs, score_batches, "doc_id BIGINT, score DOUBLE")
    return scores.selectExpr("*", "int(score >= 0.5) AS predicted")


def document_quality_scores(
    spark: SparkSession, data_dir: str, *, training_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Score every document for quality. A third of the ids are held out of training for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = "crc32(string(doc_id)) % 3 = 1"
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(f"NOT {is_held_out}")
        .selectExpr("doc_id", "quality AS label")
    )
    metadata = ["n_chars"] if "n_chars" in docs.columns else []
    scores = score_quality(
        docs, fit_quality_model(docs, labels, metadata, training_rows)
    )
    return scores.selectExpr(
        "doc_id", f"{is_held_out} AS held_out", "score", "predicted"
    )
