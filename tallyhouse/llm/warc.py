"""Write web pages as WARC 1.1 archives with deduplicated payloads."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from string import punctuation
from typing import Any
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.expressions import cols
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.tables import Warehouse

from .corpus import read_table
from .tasks import Columns, iter_blocks, map_partitions, create_output_folder, task_file
from .warc_reader import BLANK_LINE, read_warc, sha1_base32

DEFAULT_CAPTURE_TIME = datetime(1970, 1, 1, tzinfo=UTC)
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def _format_headers(first_line: str, fields: dict[str, Any]) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + BLANK_LINE


def _build_gzip_member(page: dict[str, Any], captured_at: str) -> bytes:
    """Serialise a page as a WARC record in its own gzip member."""
    payload = page["payload"]
    original_page = page["revisits"]
    digest = sha1_base32(payload)

    def get_target_uri(row: dict[str, Any]) -> str:
        return quote(row["url"] or "about:blank", safe=punctuation)

    def build_record_id(row: dict[str, Any]) -> str:
        return f"<{uuid5(NAMESPACE_URL, f'{get_target_uri(row)} {row['page_id']} {digest} {captured_at}').urn}>"

    block = _format_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    fields = {
        "WARC-Type": "revisit" if original_page else "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": captured_at,
        "WARC-Target-URI": get_target_uri(page),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
    }
    if original_page:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": build_record_id(original_page),
            "WARC-Refers-To-Target-URI": get_target_uri(original_page),
            "WARC-Refers-To-Date": captured_at,
            "Refers-To-Page-ID": original_page["page_id"],
        }
    else:
        block += payload
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return zlib.compress(
        _format_headers("WARC/1.1", fields) + block + BLANK_LINE, wbits=31
    )


def _write_part(
    batches: Iterator[pa.RecordBatch], uri: str, captured_at: str
) -> Iterator[Columns]:
    pages = chain.from_iterable(
        block.to_pylist() for block in iter_blocks(batches, "payload")
    )
    if (first_page := next(pages, None)) is None:
        return
    with task_file(f"{uri}/part-{TaskContext.get().partitionId():08d}.warc.gz") as file:
        n_bytes = sum(
            file.write(_build_gzip_member(page, captured_at))
            for page in chain([first_page], pages)
        )
    yield {"n_bytes": [n_bytes]}


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: datetime = DEFAULT_CAPTURE_TIME,
    min_revisit_bytes: int = 0,
) -> int:
    """Write one WARC record per (`page_id`, `url`, `html`) row to an empty folder and return the bytes written.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest page_id (nulls last, ties broken
    by url) becomes the response record, and the others become revisit records with no body. A null html is written as
    an empty payload, a null url as `about:blank`, and whitespace in URLs is percent-encoded. Duplicate rows produce
    identical records, and empty input produces no archive. A page is always a single record regardless of size, and
    extra columns are ignored regardless of name. A `_SUCCESS` file marks the output as complete.
    """
    folder = create_output_folder(pages.sparkSession, path)
    pages = pages.select(*cols("page_id", "url", payload="binary(coalesce(html, ''))"))
    sort_key_expr = (
        "named_struct('nameless', page_id IS NULL, 'page_id', page_id, 'url', url)"
    )
    hashed_df = pages.select(
        *cols("*", content="unhex(sha2(payload, 256))", page=sort_key_expr)
    )
    payload_groups = hashed_df.filter(
        f"length(payload) >= {min_revisit_bytes}"
    ).groupBy("content")
    duplicate_payloads_df = stage(
        payload_groups.agg(*cols(first="min(page)", n="count(*)"))
        .filter("n > 1")
        .drop("n")
    )
    records_df = lookup_join(hashed_df, duplicate_payloads_df, "content").select(
        *cols(*pages.columns, revisits="IF(first <=> page, NULL, first)")
    )
    write_partition = partial(
        _write_part,
        uri=folder.uri,
        captured_at=f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
    )
    (bytes_written,) = (
        map_partitions(records_df, write_partition, "n_bytes BIGINT")
        .selectExpr("coalesce(sum(n_bytes), 0)")
        .first()
    )
    folder.create_text("_SUCCESS", "")
    return bytes_written


def page_archive_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    captured_at: datetime = DEFAULT_CAPTURE_TIME,
) -> DataFrame:
    """Export all pages as WARC archives, then read them back and return each record's metadata."""
    write = partial(
        write_warc, read_table(spark, data_dir, "pages"), captured_at=captured_at
    )
    records_df = read_warc(
        spark, Warehouse(spark, out_dir).export("page_archives", write)
    )
    has_body = "headers['warc-type'] = 'response'"
    return records_df.select(
        *cols(
            page_id="bigint(headers['page-id'])",
            payload_bytes=f"IF({has_body}, length(payload), bigint(http_headers['content-length']))",
            payload_digest=f"IF({has_body}, payload_sha1, substring_index(headers['warc-payload-digest'], ':', -1))",
            record_type="headers['warc-type']",
            refers_to="bigint(headers['refers-to-page-id'])",
        )
    )


# DuckDB reference query for the output of `page_archive_export`, used by the tests for comparison.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS digest,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(list_transform(range(32), lambda i: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
           1 + ((CAST('0x' || substr(digest, 1 + i // 8 * 10, 10) AS BIGINT) >> (35 - i % 8 * 5)) & 31)
       ]), '') AS payload_digest,
       IF(page_id = first_id, 'response', 'revisit') AS record_type, nullif(first_id, page_id) AS refers_to
FROM payloads
"""
