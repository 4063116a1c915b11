from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallyhouse.llm.pieces import decode_pieces
from tallyhouse.sources.scratch import stage

from .samples import collect_row_counts, generate_text

BENCHMARK_ITEM = generate_text(900, 30)
# The card number is a published test value.
PII_TEXT = generate_text(7, 200) + " 4111111111111111"
CLEAN_DOCS = [(doc_id, generate_text(doc_id, 200)) for doc_id in range(100, 140)]
ROWS = [
    *CLEAN_DOCS,
    *[
        (1, None),
        (2, ""),
        (3, generate_text(3, 200).replace(" ", "$$$ ")),
        (None, None),
    ],
    *[
        (4, generate_text(4, 60_000)),
        (5, generate_text(4, 60_000) + " again"),
        CLEAN_DOCS[0],
    ],
    *[
        (6, f"{generate_text(6, 200)} {BENCHMARK_ITEM}"),
        (7, PII_TEXT),
        (None, generate_text(8, 200)),
    ],
]


@pytest.fixture
def data_dir(tmp_path) -> str:
    pq.write_table(
        pa.table({"doc_id": [4, *range(100, 120)], "quality": [1] * 21}),
        tmp_path / "labels.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, table, data_dir):
    docs_df, dropped_ids = table(ROWS), []
    for _, transform in corpus_pipeline.STAGES:
        assert docs_df.dtypes == table([]).dtypes
        input_df, docs_df = docs_df, stage(transform(spark, docs_df, data_dir))
        dropped_ids.append(
            {
                doc_id
                for (doc_id,) in collect_row_counts(input_df, "doc_id")
                - collect_row_counts(docs_df, "doc_id")
            }
        )
    assert dropped_ids == [{1, 2, 3, None}, {5, 100}, {6}, set(), set()]
    texts = dict(decode_pieces(docs_df).collect())
    masked_text = texts.pop(7)
    assert masked_text != PII_TEXT and masked_text[:-15] == PII_TEXT[:-15]
    assert texts == dict(
        [*CLEAN_DOCS, (4, generate_text(4, 60_000)), (None, generate_text(8, 200))]
    )


def test_output_is_empty_when_all_documents_are_filtered_out(spark, table, data_dir):
    table([(1, None)]).write.parquet(f"{data_dir}/documents.parquet")
    assert (
        collect_row_counts(corpus_pipeline.run(spark, data_dir), "doc_id", "piece_ids")
        == Counter()
    )


def test_first_stage_handles_empty_input(spark, table, data_dir):
    assert corpus_pipeline.keep_good_documents(spark, table([]), data_dir).count() == 0
