"""Store a corpus as bit-packed token ids, using the minimum bit width for its vocabulary.

Directory layout:

* ``blocks/``: one Parquet row per block. ``payload`` holds the block's ids at a fixed width,
  least significant bit first. ``first_token`` and ``end_token`` are its offsets within the shard,
  and ``doc_ids`` and ``doc_tokens`` list its documents. Blocks end on document boundaries.
* ``shards/``: each shard's start offset in the global token stream.
* ``format.json``: the bit width, vocabulary size and EOS id. Written last.

Id ``i`` of a block starts at bit ``i * bits``, which allows random access to any range. Parquet
is the container format because Spark commits its files atomically on any file system.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.llm.batches import (
    build_binary_column,
    slice_by_bytes,
    lengths_to_offsets,
    find_run_boundaries,
)
from txnrisk.llm.scratch import write_table
from txnrisk.llm.text import utf8
from txnrisk.llm.tokenizing import (
    ID_TYPE,
    broadcast_encoder,
    vocabulary_size,
    append_eos_ids,
)
from txnrisk.sources import files

_SLICE_BYTES = 4 << 20
# Must be a multiple of 8 so that each packed batch is byte-aligned.
_IDS_PER_BATCH = 1 << 17
_BLOCK_SCHEMA = (
    "shard int, first_token long, end_token long, "
    "doc_ids array<long>, doc_tokens array<long>, payload binary"
)


def required_bit_width(vocab_size: int) -> int:
    """Return the minimum number of bits needed to represent ``vocab_size`` distinct ids."""
    return max(1, (vocab_size - 1).bit_length())


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Pack ids below ``2 ** bits`` into a bitstream, zero-padded to a byte boundary."""

    def pack_batch(batch: np.ndarray) -> np.ndarray:
        all_bits = np.unpackbits(
            batch.astype(ID_TYPE).view(np.uint8), bitorder="little"
        )
        return np.packbits(all_bits.reshape(-1, 32)[:, :bits], bitorder="little")

    return b"".join(
        map(pack_batch, np.split(ids, range(_IDS_PER_BATCH, len(ids), _IDS_PER_BATCH)))
    )


def unpack_bits(payload: bytes, bits: int, start: int, count: int) -> np.ndarray:
    """Unpack ``count`` ids from index ``start``, reading only the bytes that contain them."""
    byte_offset = start * bits // 8
    buffer = bytes(payload[byte_offset : ((start + count) * bits + 7) // 8]) + bytes(8)
    # Element b of this strided view spans bytes b to b + 7, covering any id that starts in byte b.
    windows = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=1)
    bit_offsets = np.arange(start, start + count) * bits - 8 * byte_offset
    shifted = windows[bit_offsets >> 3] >> (bit_offsets & 7).view(np.uint64)
    return (shifted & np.uint64((1 << bits) - 1)).astype(ID_TYPE)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    block_tokens: int = 1 << 16,
) -> TokenFiles:
    """Tokenize each ``text``, append ``end_id`` and write to a new folder in ``doc_id`` order.

    Null or empty text is encoded as just ``end_id``. Rows are not deduplicated. Null document ids
    sort last, and ties are broken by a hash of the text. Other columns are ignored, and empty
    input produces files with no blocks. Each task holds a few megabytes of text in memory, or a
    single document if that is larger.
    """
    spark = docs.sparkSession
    vocab_size = max(vocabulary_size(tokenizer_path), end_id + 1)
    bits = required_bit_width(vocab_size)
    encode = broadcast_encoder(spark, tokenizer_path)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        for batch in slice_by_bytes(batches, _SLICE_BYTES):
            ids, offsets = append_eos_ids(*encode(batch["text"]), end_id)
            first_doc_indices = find_run_boundaries(offsets[:-1] // block_tokens)
            boundaries = offsets[first_doc_indices]
            yield pa.record_batch(
                {
                    "shard": np.full(len(boundaries) - 1, shard, np.int32),
                    "first_token": tokens_written + boundaries[:-1],
                    "end_token": tokens_written + boundaries[1:],
                    "doc_ids": pa.ListArray.from_arrays(
                        first_doc_indices, batch["doc_id"]
                    ),
                    "doc_tokens": pa.ListArray.from_arrays(
                        first_doc_indices, np.diff(offsets)
                    ),
                    "payload": [
                        pack_bits(ids[start:end], bits)
                        for start, end in pairwise(boundaries)
                    ],
                }
            )
            tokens_written += len(ids)

    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    texts = docs.select(F.col("doc_id").cast("long"), utf8().alias("text"))
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    blocks = write_table(
        sorted_texts.mapInArrow(encode_partition, _BLOCK_SCHEMA),
        files.join(folder, "blocks"),
    )

    # One row per write task.
    shard_sizes = blocks.groupBy("shard").agg(F.max("end_token").alias("tokens"))
    shard_start = F.sum("tokens").over(Window.orderBy("shard")) - F.col("tokens")
    write_table(
        shard_sizes.withColumn("shard_start", shard_start), files.join(folder, "shards")
    )
    metadata = {"bits": bits, "vocabulary": vocab_size, "end_id": end_id}
    files.create_text_file(
        spark, files.join(folder, "format.json"), json.dumps(metadata)
    )
    return TokenFiles(spark, folder)


class TokenFiles:
    """Reader for the completed output of ``write_token_files``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.bits = json.loads(
            files.read_text(spark, files.join(folder, "format.json"))
        )["bits"]
        self._blocks = spark.read.parquet(
            files.escape_glob(files.join(folder, "blocks"))
        )
        self._shards = spark.read.parquet(
            files.escape_glob(files.join(folder, "shards"))
        )

    def documents(self) -> DataFrame:
        """Return one row per document with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

        ``ids`` is a binary column of little-endian uint32 values.
        """
        bits = self.bits

        def unpack_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, doc_ids, doc_tokens, payload in zip(*batch.columns):
                    offsets = lengths_to_offsets(doc_tokens.values.to_numpy())
                    ids = unpack_bits(payload.as_py(), bits, 0, int(offsets[-1]))
                    yield pa.record_batch(
                        {
                            "doc_id": doc_ids.values,
                            "start": start.as_py() + offsets[:-1],
                            "n_tokens": doc_tokens.values,
                            "ids": build_binary_column(ids, offsets),
                        }
                    )

        # The shard table has only one row per block file, so it is safe to broadcast.
        blocks = self._blocks.join(F.broadcast(self._shards), "shard").select(
            F.expr("shard_start + first_token AS start"),
            "doc_ids",
            "doc_tokens",
            "payload",
        )
        return blocks.mapInArrow(
            unpack_blocks, "doc_id long, start long, n_tokens long, ids binary"
        )

    def tokens(self, start: int, count: int) -> np.ndarray:
        """Return up to ``count`` ids from offset ``start``, reading only the overlapping blocks."""
        end = start + count
        shards = self._shards.filter(
            f"shard_start < {end:d} AND shard_start + tokens > {start:d}"
        )
        chunks = [np.empty(0, ID_TYPE)]
        for shard in shards.orderBy("shard").collect():
            local_start = start - shard.shard_start
            local_end = end - shard.shard_start
            predicate = f"shard = {shard.shard} AND end_token > {local_start} AND first_token < {local_end}"
            blocks = self._blocks.filter(predicate).select(
                "first_token", "end_token", "payload"
            )
            for block_start, block_end, payload in sorted(blocks.collect()):
                lower = max(local_start, block_start)
                upper = min(local_end, block_end)
                chunks.append(
                    unpack_bits(payload, self.bits, lower - block_start, upper - lower)
                )
        return np.concatenate(chunks)
