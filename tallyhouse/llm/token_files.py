"""Read and write token ids as compact binary training files, sorted by document id.

Ids are remapped to their frequency rank in the corpus, so the 256 most frequent take one byte, and packed with
`varbyte`. A complete output folder contains:

    ranks.json    the token id for each rank
    *.tokens      blocks of whole documents: a header, the doc_ids (int64), per-document token counts (uint32),
                  the control bytes and the data bytes, all little-endian
    index         a Parquet table with one row per block: file, offset, size, and `start` (its global token offset)

The index is written last and references only files from successful task attempts.
"""

from __future__ import annotations

import json
import struct
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.expressions import cols
from tallyhouse.operators.ranking import with_running_totals
from tallyhouse.sources.files import Folder
from tallyhouse.sources.scratch import stage, staged
from tallyhouse.sources.tables import Warehouse

from . import varbyte
from .corpus import read_table, select_clean_text
from .tasks import (
    Columns,
    iter_blocks,
    map_blocks,
    map_partitions,
    create_output_folder,
    open_file,
    task_file,
    sum_count_vectors,
)
from .tokenizer import text_encoder, read_vocabulary_file
from .words import to_binary_array, lengths_to_offsets, get_raw_bytes

_MAGIC = b"TOK1"
# Magic bytes, document count, null doc_id count (those documents come first), token count, CRC-32 of the block body.
_HEADER = struct.Struct("<4sIIII")
BLOCK_TOKENS = 1 << 19
BYTES_PER_READ_TASK = 32 << 20


def _encode(
    values: pa.Array, definition: bytes, end_id: int, id_type: np.dtype
) -> Columns:
    ids, offsets = text_encoder(definition).encode(values)
    return {
        "ids": to_binary_array(
            np.insert(ids.astype(id_type), offsets[1:], end_id),
            offsets + np.arange(len(offsets)),
        )
    }


def _count_ids(
    batches: Iterator[pa.RecordBatch], id_type: np.dtype, n_ids: int
) -> Iterator[np.ndarray]:
    for block in iter_blocks(batches, "ids"):
        yield np.bincount(get_raw_bytes(block["ids"])[0].view(id_type), minlength=n_ids)


def _pack_block(doc_ids: pa.Array, lengths: np.ndarray, ranks: np.ndarray) -> bytes:
    parts = (
        doc_ids.fill_null(0).to_numpy().astype("<i8"),
        lengths.astype("<u4"),
        *varbyte.pack(ranks),
    )
    body = b"".join(part.tobytes() for part in parts)
    return (
        _HEADER.pack(
            _MAGIC, len(doc_ids), doc_ids.null_count, len(ranks), zlib.crc32(body)
        )
        + body
    )


def _unpack_block(block: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    magic, n_docs, n_null_ids, n_tokens, checksum = _HEADER.unpack_from(block)
    body = np.frombuffer(block, np.uint8, offset=_HEADER.size)
    if magic != _MAGIC or zlib.crc32(body) != checksum:
        raise ValueError("a block of tokens is damaged")
    section_sizes = 8 * n_docs, 4 * n_docs, varbyte.control_size(n_tokens)
    doc_ids, lengths, control, data = np.split(body, np.cumsum(section_sizes))
    nullable_doc_ids = pa.array(
        doc_ids.view("<i8").copy(), mask=np.arange(n_docs) < n_null_ids
    )
    return (
        nullable_doc_ids,
        lengths.view("<u4"),
        varbyte.unpack(control, data, n_tokens),
    )


def _write_part(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    rank_of: np.ndarray,
    id_type: np.dtype,
    block_tokens: int,
) -> Iterator[Columns]:
    blocks = iter_blocks(batches, "ids", block_tokens * id_type.itemsize)
    if (first_block := next(blocks, None)) is None:
        return
    task_context = TaskContext.get()
    index_entries = []
    file_name = (
        f"part-{task_context.partitionId():08d}-{task_context.taskAttemptId()}.tokens"
    )
    with task_file(f"{uri}/{file_name}") as file:
        for block in chain([first_block], blocks):
            data, offsets = get_raw_bytes(block["ids"])
            ranks = rank_of.take(data.view(id_type))
            packed = _pack_block(
                block["doc_id"], np.diff(offsets) // id_type.itemsize, ranks
            )
            index_entries.append((file_name, file.tell(), len(packed), len(ranks)))
            file.write(packed)
    yield dict(zip(("file", "offset", "size", "n_tokens"), zip(*index_entries)))


def write_tokens(
    docs: DataFrame,
    path: str,
    end_id: int,
    tokenizer: str | None = None,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Encode each text, append `end_id`, and write the token ids to an empty folder in ascending `doc_id` order.

    Texts are encoded only once. Frequency ranks are computed over the full corpus, with ties broken by token id.
    A null or empty text is stored as just `end_id`. Null doc_ids sort first, and rows with duplicate doc_ids are all
    written in a deterministic order. Empty input produces a folder with no blocks. A document is never split across
    blocks. Extra columns are ignored regardless of name.
    """
    folder = create_output_folder(docs.sparkSession, path)
    definition = read_vocabulary_file(tokenizer)
    n_ids = max(text_encoder(definition).n_ids, end_id + 1)
    id_type = np.min_scalar_type(n_ids - 1)
    encode = partial(_encode, definition=definition, end_id=end_id, id_type=id_type)
    with staged(
        map_blocks(select_clean_text(docs), "text", encode, "ids BINARY", 8 << 20),
        compression="zstd",
    ) as encoded_df:
        counts = sum_count_vectors(
            encoded_df.select("ids"),
            partial(_count_ids, id_type=id_type, n_ids=n_ids),
            n_ids,
        )
        by_rank = np.argsort(-counts, kind="stable")
        rank_of = np.argsort(by_rank).astype(np.uint32)
        write_partition = partial(
            _write_part,
            uri=folder.uri,
            rank_of=rank_of,
            id_type=id_type,
            block_tokens=block_tokens,
        )
        sort_keys = cols("doc_id", "xxhash64(ids)")
        sorted_df = encoded_df.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        blocks_df = stage(
            map_partitions(
                sorted_df,
                write_partition,
                "file STRING, offset BIGINT, size BIGINT, n_tokens BIGINT",
            )
        )
    folder.create_text("ranks.json", json.dumps(by_rank.tolist()))
    index_df = with_running_totals(
        blocks_df, ["file", "offset"], {"through": "n_tokens"}
    )
    index_df.selectExpr(
        "file", "offset", "size", "through - n_tokens AS start"
    ).write.parquet(f"{folder.path}/index")


def _read_blocks(
    batches: Iterator[pa.RecordBatch], uri: str, by_rank: np.ndarray, as_bytes: bool
) -> Iterator[Columns]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(f"{uri}/{entry['file']}") as file:
            doc_ids, lengths, ranks = _unpack_block(
                file.read_at(entry["size"], entry["offset"])
            )
        ids = by_rank.take(ranks)
        offsets = lengths_to_offsets(lengths)
        ids_column = (
            to_binary_array(ids, offsets)
            if as_bytes
            else pa.ListArray.from_arrays(offsets, ids)
        )
        yield {
            "doc_id": doc_ids,
            "start": entry["start"] + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": ids_column,
        }


def read_tokens(spark: SparkSession, path: str, as_bytes: bool = False) -> DataFrame:
    """Return `doc_id`, `start` (the global token offset), `n_tokens` and `ids` for each stored document.

    `ids` is an array, or a binary value of little-endian 32-bit integers if `as_bytes` is set. Reading a corrupt block
    raises an error.
    """
    folder = Folder(spark, path)
    by_rank = np.array(json.loads(folder.read_text("ranks.json")), "<i4")
    index_df = spark.read.parquet(f"{folder.path}/index")
    n_bytes, n_blocks = index_df.selectExpr(
        "coalesce(sum(size), 0)", "greatest(count(*), 1)"
    ).first()
    n_tasks = min(
        max(n_bytes // BYTES_PER_READ_TASK, 2 * spark.sparkContext.defaultParallelism),
        n_blocks,
    )
    return map_partitions(
        index_df.repartition(n_tasks),
        partial(_read_blocks, uri=folder.uri, by_rank=by_rank, as_bytes=as_bytes),
        f"doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids {'BINARY' if as_bytes else 'ARRAY<INT>'}",
    )


def token_file_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tokenizer: str | None = None,
    end_id: int = 1,
) -> DataFrame:
    """Export all documents as binary token files, then read back each document's offset, token count and checksum."""
    write = partial(
        write_tokens,
        read_table(spark, data_dir, "documents"),
        end_id=end_id,
        tokenizer=tokenizer,
    )
    tokens_df = read_tokens(
        spark, Warehouse(spark, out_dir).export("token_files", write), as_bytes=True
    )
    return tokens_df.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )
