"""Storage for a corpus of entropy-coded token ids, written in document order and read back in parallel.

A token folder holds two tables. Parquet is only a container for the blocks, providing Spark's commit
protocol and support for any file system that Spark can access.

``blocks``  whole documents encoded by :mod:`wakeline.llm.rans`, with their ids and lengths, the block's
            offset in its shard, and the frequency table shared with adjacent blocks. Parquet dictionary
            encoding stores each table once, while every row can still be decoded independently.
``shards``  each shard's start offset in the global token stream. Written last, so it marks the folder as complete.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakeline.llm.rans import BlockCoder, serialize_frequency_table
from wakeline.llm.tokenizing import ID_TYPE, Vocabulary
from wakeline.llm.words import from_raw_bytes

BLOCKS_SCHEMA = "shard long, shard_start long, n_tokens long, doc_ids array<long>, lengths array<long>, table binary, block binary"
SHARDS_SCHEMA = "shard long, start long"

# Blocks are large and incompressible: skip compression and dictionary encoding, and check row group size every row.
_PARQUET_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary#block": "false",
    "parquet.page.size.row.check.min": "1",
}


class _UncompressedBlock(NamedTuple):
    doc_ids: list[int | None]
    lengths: list[int]
    ids: np.ndarray


def _group_into_blocks(
    documents: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]], block_tokens: int
) -> Iterator[_UncompressedBlock]:
    """Group consecutive documents into blocks, flushing each once it has at least ``block_tokens`` tokens."""
    doc_ids, parts, n_buffered = [], [], 0
    for batch_doc_ids, ids, offsets in documents:
        for doc_id, (start, stop) in zip(
            batch_doc_ids.to_pylist(), pairwise(offsets.tolist())
        ):
            doc_ids.append(doc_id)
            parts.append(ids[start:stop])
            n_buffered += stop - start
            if n_buffered >= block_tokens:
                yield _UncompressedBlock(
                    doc_ids, list(map(len, parts)), np.concatenate(parts)
                )
                doc_ids, parts, n_buffered = [], [], 0
    if parts:
        yield _UncompressedBlock(doc_ids, list(map(len, parts)), np.concatenate(parts))


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    block_tokens: int = 1_000_000,
    blocks_per_table: int = 8,
) -> None:
    """Tokenize each ``text`` in full and write the ids to a new token folder, in ascending ``doc_id`` order.

    The texts, which are smaller than their token ids, are range-partitioned, and each task encodes one shard.
    Each group of ``blocks_per_table`` blocks shares a static frequency table built from its exact token counts,
    so each text is tokenized once, tasks buffer a bounded number of ids, and nothing is collected to the driver.

    Null or empty text is encoded as just the end-of-text id. Null ``doc_id`` values sort first. Rows with a
    duplicate ``doc_id`` are all written, ordered by text hash. Documents are never split, so a very long one
    produces a larger block. Other columns are ignored. Empty input produces a folder that reads back empty.
    """

    def encode_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = _group_into_blocks(vocabulary.encode_documents(batches), block_tokens)
        shard_offset = 0
        while group := list(islice(blocks, blocks_per_table)):
            n_ids = max(block.ids.max() for block in group) + 1
            coder = BlockCoder(
                serialize_frequency_table(
                    sum(np.bincount(block.ids, minlength=n_ids) for block in group)
                )
            )
            for block in group:
                yield pa.record_batch(
                    {
                        "shard": [TaskContext.get().partitionId()],
                        "shard_start": [shard_offset],
                        "n_tokens": [len(block.ids)],
                        "doc_ids": pa.array([block.doc_ids], pa.list_(pa.int64())),
                        "lengths": [block.lengths],
                        "table": [coder.table],
                        "block": [coder.encode(block.ids)],
                    }
                )
                shard_offset += len(block.ids)

    # Salt with the input partition id to avoid skew from identical rows; their relative order does not matter.
    keyed_df = docs.select(
        F.col("doc_id").cast("long"), "text", F.spark_partition_id().alias("origin")
    )
    keyed_df = keyed_df.withColumn("text_hash", F.xxhash64("text"))
    sorted_df = keyed_df.repartitionByRange(
        "doc_id", "text_hash", "origin"
    ).sortWithinPartitions("doc_id", "text_hash")
    sorted_df.mapInArrow(encode_shard, BLOCKS_SCHEMA).write.options(
        **_PARQUET_WRITE_OPTIONS
    ).parquet(f"{folder}/blocks")

    shards = (
        docs.sparkSession.read.schema(BLOCKS_SCHEMA)
        .parquet(f"{folder}/blocks")
        .groupBy("shard")
    )
    start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    offsets_df = shards.agg(F.sum("n_tokens").alias("n_tokens")).select(
        "shard", start.alias("start")
    )
    offsets_df.write.parquet(f"{folder}/shards")


def read_token_files(
    spark: SparkSession, folder: str, start: int = 0, stop: int = 2**63 - 1
) -> DataFrame:
    """Read a token folder's documents as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    Pass ``start`` or ``stop`` to read only the documents that begin in that range of the global token stream,
    for example to resume a training run; decoding then starts at the nearest checkpoint. A corrupt
    block fails the read with :class:`~wakeline.llm.rans.CorruptBlockError`.
    """

    def decode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = None
        for row in (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        ):
            offsets = np.cumsum([0, *row["lengths"]])
            start_index, stop_index = np.searchsorted(
                row["start"] + offsets[:-1], [start, stop]
            )
            offsets = offsets[start_index : stop_index + 1]
            if coder is None or coder.table != row["table"]:
                coder = BlockCoder(row["table"])
            ids = coder.decode(row["block"], int(offsets[0]), int(offsets[-1]))
            ids = from_raw_bytes(
                ids, (offsets - offsets[0]) * ID_TYPE.itemsize, pa.large_binary()
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        row["doc_ids"][start_index:stop_index], pa.int64()
                    ),
                    "start": row["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": ids.cast(pa.binary()),
                }
            )

    # One row per task that wrote blocks, which makes it safe to broadcast.
    shards = F.broadcast(spark.read.schema(SHARDS_SCHEMA).parquet(f"{folder}/shards"))
    blocks = (
        spark.read.schema(BLOCKS_SCHEMA)
        .parquet(f"{folder}/blocks")
        .join(shards, "shard")
    )
    blocks = blocks.withColumn("start", F.col("start") + F.col("shard_start"))
    blocks_in_range = blocks.filter(
        F.greatest("start", F.lit(start))
        < F.least(F.col("start") + F.col("n_tokens"), F.lit(stop))
    )
    return blocks_in_range.mapInArrow(
        decode_blocks, "doc_id long, start long, n_tokens long, ids binary"
    )
