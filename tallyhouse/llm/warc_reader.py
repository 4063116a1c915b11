"""Splittable reader for WARC archives stored as one gzip member per record. No index is required.

Each task scans its byte range for the gzip magic number and decompresses each candidate to check for a valid WARC
record. A task owns the records that start inside its range and reads past the end to complete the last one.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.expressions import cols

from .tasks import BLOCK_BYTES, Columns, map_partitions, open_file

SPLIT_BYTES = 8 << 20
GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"
# DEFLATE stores at most this many payload bytes verbatim before inserting another block header.
_MAX_STORED_BLOCK_BYTES = 65_535
_WINDOW_BYTES, _STEP_BYTES = 1 << 20, 1 << 14
_COLUMNS = {
    "file": "STRING",
    "offset": "BIGINT",
    "length": "BIGINT",
    "headers": "MAP<STRING, STRING>",
    "http_headers": "MAP<STRING, STRING>",
    "payload": "BINARY",
    "payload_sha1": "STRING",
}


def sha1_base32(data: bytes) -> str:
    return b32encode(hashlib.sha1(data).digest()).decode()


def _parse_headers(header_bytes: bytes) -> dict[str, str]:
    """Parse the header fields after the first line into a dict keyed by lowercase name."""
    lines = re.sub(r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")).split(
        "\r\n"
    )[1:]
    return {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }


class WarcRecord(NamedTuple):
    offset: int
    end: int
    headers: dict[str, str]
    block: bytes


class SeekableArchive:
    """A gzipped WARC archive that can be read starting from any byte offset."""

    def __init__(self, file: pa.NativeFile, name: str):
        self._file = file
        self._name = name
        self._size = file.size()
        self._window, self._window_at = b"", 0

    def _bytes_at(self, offset: int) -> bytes:
        n_bytes = min(_STEP_BYTES, self._size - offset)
        if not 0 <= offset - self._window_at <= len(self._window) - n_bytes:
            self._window, self._window_at = (
                self._file.read_at(min(_WINDOW_BYTES, self._size - offset), offset),
                offset,
            )
        return self._window[
            offset - self._window_at : offset - self._window_at + n_bytes
        ]

    def _candidates(self, start: int, end: int) -> Iterator[int]:
        for pos in range(start, end, _STEP_BYTES - len(GZIP_MAGIC) + 1):
            magic_offsets = (
                pos + match.start()
                for match in re.finditer(GZIP_MAGIC, self._bytes_at(pos))
            )
            yield from (offset for offset in magic_offsets if offset < end)

    def record_at(self, offset: int) -> WarcRecord | None:
        """Return the record at `offset`, or None if the gzip member, checksum, WARC headers or length are invalid."""
        decompressor = zlib.decompressobj(wbits=31)
        content = bytearray()
        pos = offset
        while not decompressor.eof:
            chunk = self._bytes_at(pos)
            pos += len(chunk)
            try:
                content += decompressor.decompress(chunk)
            except zlib.error:
                return None
            if not chunk or not b"WARC/".startswith(content[:5]):
                return None
        header_bytes, _, body = bytes(content).partition(BLANK_LINE)
        headers = _parse_headers(header_bytes)
        length = headers.get("content-length", "")
        if (
            "warc-type" not in headers
            or not length.isdecimal()
            or body[int(length) :] != BLANK_LINE
        ):
            return None
        return WarcRecord(
            offset, pos - len(decompressor.unused_data), headers, body[: int(length)]
        )

    def _records_follow(self, offset: int) -> bool:
        """Check that contiguous records from `offset` reach EOF or extend further than a nested archive could."""
        lookahead_end = min(offset + _MAX_STORED_BLOCK_BYTES + 1, self._size)
        while offset < lookahead_end and (record := self.record_at(offset)):
            offset = record.end
        return offset >= lookahead_end

    def records(self, start: int, end: int) -> Iterator[WarcRecord]:
        """Yield the records that start in the byte range `[start, end)`.

        Raises ValueError on corruption inside the range, or so soon after it that the next split would skip it.
        """
        offset = (
            next(filter(self._records_follow, self._candidates(start, end)), None)
            if start
            else 0
        )
        if offset is None:
            return
        while offset < end and (record := self.record_at(offset)):
            yield record
            offset = record.end
        if not self._records_follow(offset):
            raise ValueError(f"{self._name} is damaged at or soon after byte {offset}")


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    rows, buffered_bytes = [], 0
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(split["path"]) as file:
            for offset, end, headers, block in SeekableArchive(
                file, split["path"]
            ).records(split["start"], split["end"]):
                is_http = headers.get("content-type", "").startswith("application/http")
                http_header_bytes, _, payload = (
                    block.partition(BLANK_LINE) if is_http else (b"", b"", block)
                )
                parsed_fields = (
                    headers,
                    _parse_headers(http_header_bytes),
                    payload,
                    sha1_base32(payload),
                )
                rows.append((split["path"], offset, end - offset, *parsed_fields))
                buffered_bytes += len(block) + end - offset
                if buffered_bytes >= BLOCK_BYTES:
                    yield dict(zip(_COLUMNS, zip(*rows)))
                    rows, buffered_bytes = [], 0
    if rows:
        yield dict(zip(_COLUMNS, zip(*rows)))


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read each record of the `*.warc.gz` files under `path` exactly once, regardless of split size.

    The columns are `file`, the gzip member's `offset` and `length`, `headers` and `http_headers` keyed by lowercase
    name, the raw `payload`, and its Base32-encoded `payload_sha1`. A directory with no archives returns no rows.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(path)
        .filter("length > 0")
    )
    files = listing.selectExpr("_metadata.file_path AS path", "length")
    split_starts = files.selectExpr(
        "*", f"explode(sequence(0L, length - 1, {split_bytes}L)) AS start"
    )
    splits = split_starts.select(
        *cols("path", "start", end=f"least(start + {split_bytes}, length)")
    )
    n_bytes, n_splits = splits.selectExpr(
        "coalesce(sum(end - start), 0)", "greatest(count(*), 1)"
    ).first()
    n_partitions = min(
        max(
            n_bytes // max(split_bytes, SPLIT_BYTES),
            spark.sparkContext.defaultParallelism,
        ),
        n_splits,
    )
    return map_partitions(
        splits.repartition(n_partitions),
        _read_ranges,
        ", ".join(map(" ".join, _COLUMNS.items())),
    )
