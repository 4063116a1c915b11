from __future__ import annotations

import json
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import varbyte
from tallyhouse.llm.token_files import read_tokens, token_file_export, write_tokens

from .samples import EDGE_CASE_ROWS, collect_row_counts, generate_text


def test_varbyte_control_and_data_byte_layout():
    control, data = varbyte.pack(np.array([1, 256, 65536, 1 << 24, 255]))
    assert control.tolist() == [0b11_10_01_00, 0]
    assert data.tobytes().hex(" ") == "01 00 01 00 00 01 00 00 00 01 ff"


@given(st.lists(st.integers(0, 300) | st.integers(0, 2**32 - 1)))
def test_varbyte_round_trip(values):
    assert (
        varbyte.unpack(*varbyte.pack(np.array(values, np.uint32)), len(values)).tolist()
        == values
    )


def test_sample_export_matches_reference_tokenizer(
    spark, sample_dir, sample, library_ids
):
    expected, start = [], 0
    for row in sorted(sample("documents"), key=lambda row: row["doc_id"]):
        ids = [*library_ids(row["text"]), 1]
        expected.append(
            (row["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        )
        start += len(ids)
    assert collect_row_counts(token_file_export(spark, sample_dir)) == Counter(expected)


def test_edge_case_rows_round_trip_across_files_and_blocks(
    spark, table, library_ids, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        *EDGE_CASE_ROWS,
        *((-seed, generate_text(seed, 30)) for seed in range(1, 60)),
    ]
    out_dir = tmp_path / "two words"
    write_tokens(table(rows), str(out_dir), end_id=70_000, block_tokens=200)
    actual = read_tokens(spark, str(out_dir)).orderBy("start").collect()
    expected = Counter((doc_id, (*library_ids(text), 70_000)) for doc_id, text in rows)
    assert Counter((row.doc_id, tuple(row.ids)) for row in actual) == expected
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start + row.n_tokens for row in actual] == list(
        accumulate(len(row.ids) for row in actual)
    )
    assert len(list(out_dir.glob("*.tokens"))) > 3


def test_frequent_ids_rank_first_and_take_one_byte(table, library_ids, tmp_path):
    write_tokens(
        table([(1, "zebra " * 4000 + "dog cat " * 5)]), str(tmp_path), end_id=1
    )
    (zebra_id,), tied_ids = library_ids("zebra"), sorted(library_ids("dog cat"))
    assert json.loads((tmp_path / "ranks.json").read_text())[:5] == [
        zebra_id,
        *tied_ids,
        1,
        0,
    ]
    assert next(tmp_path.glob("*.tokens")).stat().st_size == 20 + 12 + 1003 + 4011


def test_ignores_orphaned_task_files_and_detects_corruption(spark, table, tmp_path):
    write_tokens(table([(1, "some words")]), str(tmp_path), end_id=1)
    (token_file,) = tmp_path.glob("*.tokens")
    (tmp_path / "part-00000000-0.tokens").write_bytes(token_file.read_bytes())
    assert read_tokens(spark, str(tmp_path)).count() == 1
    # Deliberately corrupt the last byte.
    token_file.write_bytes(token_file.read_bytes()[:-1] + b"\x7f")
    with pytest.raises(Exception, match="damaged"):
        read_tokens(spark, str(tmp_path)).collect()


def test_handles_empty_input_and_rejects_existing_output(spark, table, tmp_path):
    write_tokens(table([]), str(tmp_path), end_id=1)
    assert read_tokens(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_tokens(table([]), str(tmp_path), end_id=1)
