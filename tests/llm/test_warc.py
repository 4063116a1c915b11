from __future__ import annotations

import base64
import gzip
import hashlib
import random
from collections import Counter
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm.warc import ARCHIVED_PAGES_SQL, page_archive_export, write_warc
from tallyhouse.llm.warc_reader import GZIP_MAGIC, SeekableArchive, read_warc

from .samples import collect_row_counts, generate_text, run_sql

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"


def member(block: bytes, level: int = 6) -> bytes:
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: {len(block)}\r\n\r\n"
    return gzip.compress(header.encode() + block + b"\r\n\r\n", level)


def read_in_splits(content: bytes, size: int) -> list[bytes]:
    archive = SeekableArchive(pa.BufferReader(content), "made-up.warc.gz")
    splits = (
        archive.records(start, min(start + size, len(content)))
        for start in range(0, len(content), size)
    )
    return [record.block for records in splits for record in records]


def test_sample_with_duplicates_matches_sql_and_python_references(
    spark, sample, tmp_path
):
    pages = sample("pages")
    duplicates = [
        {**page, "page_id": 10_000 + n}
        for n, page in enumerate(pages[:1] * 100 + pages[:20])
    ]
    empty_pages = [
        {"page_id": -n, "url": None, "html": html}
        for n, html in enumerate([None, "", None], 1)
    ]
    pages_table = pa.Table.from_pylist(duplicates + pages + empty_pages)
    pq.write_table(pages_table, tmp_path / "pages.parquet")
    expected, first_id_by_payload = Counter(), {}
    for page_id, payload in sorted(
        (page["page_id"], (page["html"] or "").encode())
        for page in pages_table.to_pylist()
    ):
        first_id = first_id_by_payload.setdefault(payload, page_id)
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected[
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *type_and_ref,
        ] += 1
    assert (
        collect_row_counts(page_archive_export(spark, str(tmp_path)))
        == expected
        == run_sql(ARCHIVED_PAGES_SQL, pages=pages_table)
    )


@pytest.mark.parametrize("size", [1, 2, 7, 100, 10**6])
def test_each_record_is_read_exactly_once_for_any_split_size(size):
    blocks = [b"", b"a\r\n\r\nWARC/1.0", GZIP_MAGIC * 9, generate_text(1, 50).encode()]
    assert (
        read_in_splits(
            b"".join(member(block, level) for level in (0, 9) for block in blocks), size
        )
        == blocks * 2
    )


def test_archive_nested_in_payload_is_not_parsed_as_records():
    random_bytes = random.Random(0).randbytes
    blocks = [
        b"first",
        member(b"inner"),
        b"".join(member(random_bytes(3000)) for _ in range(60)),
        random_bytes(3 << 20),
        b"last",
    ]
    for size in (5_000, 70_001):
        assert (
            read_in_splits(b"".join(member(block, level=0) for block in blocks), size)
            == blocks
        )


@pytest.mark.parametrize("size", [50, 20_000, 10**6])
def test_corrupt_archive_raises_instead_of_skipping_records(size):
    content = b"".join(member(random.Random(n).randbytes(9000)) for n in range(12))
    # Deliberately corrupt the archive with a bit flip, truncation, and leading garbage bytes.
    bit_flipped = content[:80_000] + bytes([content[80_000] ^ 1]) + content[80_001:]
    for corrupted in (bit_flipped, content[:-3], b"junk" + content):
        with pytest.raises(ValueError, match="damaged"):
            read_in_splits(corrupted, size)


def test_edge_case_rows_and_revisit_references_round_trip(spark, table, tmp_path):
    long_html = generate_text(1, 200_000)
    out_dir = tmp_path / "two words"
    rows = [
        *[
            (2, "http://b.example/é\r\nWARC-Type: forged", long_html),
            (1, "http://a.example/?q=%20", long_html),
        ],
        (None, None, long_html),
        *[
            (3, None, None),
            (4, "", ""),
            (5, "http://c.example", "x\r\n\r\ny"),
            (5, "http://c.example", "x\r\n\r\ny"),
        ],
    ]
    write_warc(
        table(rows, PAGE_SCHEMA),
        str(out_dir),
        datetime(2026, 1, 2, 3, tzinfo=UTC),
        min_revisit_bytes=1,
    )
    records = read_warc(spark, str(out_dir), split_bytes=5000).collect()
    assert Counter(
        (r.headers.get("page-id"), r.headers["warc-type"], r.payload.decode())
        for r in records
    ) == Counter(
        [("1", "response", long_html), ("2", "revisit", ""), (None, "revisit", "")]
        + [("3", "response", ""), ("4", "response", "")]
        + [("5", "response", "x\r\n\r\ny")] * 2
    )
    response, revisit = (
        {r.headers.get("page-id"): r.headers for r in records}[page_id]
        for page_id in "12"
    )
    assert (
        revisit["warc-refers-to"]
        == response["warc-record-id"]
        != revisit["warc-record-id"]
    )
    assert revisit["warc-refers-to-target-uri"] == "http://a.example/?q=%20"
    assert (
        revisit["warc-target-uri"] == "http://b.example/%C3%A9%0D%0AWARC-Type:%20forged"
    )
    assert revisit["warc-payload-digest"] == response["warc-payload-digest"]
    assert revisit["warc-date"] == "2026-01-02T03:00:00Z"
    assert sum(
        gzip.decompress(file.read_bytes()).count(b"WARC/1.1\r\n")
        for file in out_dir.glob("*.gz")
    ) == len(rows)


def test_single_file_is_split_across_partitions(spark, tmp_path):
    (tmp_path / "crawl.warc.gz").write_bytes(
        b"".join(member(generate_text(n, 40).encode()) for n in range(100))
    )
    records = (
        read_warc(spark, str(tmp_path), split_bytes=1000)
        .selectExpr("payload", "spark_partition_id()")
        .collect()
    )
    assert sorted(payload.decode() for payload, _ in records) == sorted(
        generate_text(n, 40) for n in range(100)
    )
    assert len({partition_id for _, partition_id in records}) > 1


def test_handles_empty_input(spark, table, tmp_path):
    assert write_warc(table([], PAGE_SCHEMA), str(tmp_path)) == 0
    assert read_warc(spark, str(tmp_path)).count() == 0
