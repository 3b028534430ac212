"""Read and write token ids as bit-packed binary shards with random access.

Shard layout (little-endian): header, block byte offsets, document ids, document id null mask, document
token offsets, then the blocks. Each block holds a fixed number of token ids, packed at the minimum bit
width for the vocabulary. A Parquet manifest alongside the shards records their order.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from pathlib import Path
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carespark.llm.arrays import lengths_to_offsets, release_memory, slice_by_weight
from carespark.llm.corpus import select_id_and_text, iter_text_slices
from carespark.llm.tokenizing import shared_encoder
from carespark.session import ship_package, get_parallelism
from carespark.sources import folders, storage

IDS_PER_BLOCK = 1 << 16
IDS_PER_SHARD = 1 << 23
_MAGIC = b"TOKPACK1"
# Magic bytes, bits per id, ids per block, block count, document count.
_HEADER = struct.Struct("<8s4Q")
_IDS_PER_READ = 1 << 20
_ENCODE_BATCH_BYTES = 4 << 20


def pack(ids: np.ndarray, bit_width: int) -> bytes:
    """Bit-pack ids of up to 32 bits, least significant bit first, padding to a multiple of 8 ids for byte alignment."""
    groups = np.pad(ids, (0, -len(ids) % 8)).reshape(-1, 8)
    packed = np.zeros((len(groups), bit_width), np.uint8)
    for lane in range(8):
        first_byte, shift = divmod(lane * bit_width, 8)
        values = groups[:, lane].astype(np.uint64) << np.uint64(shift)
        for byte in range((shift + bit_width + 7) // 8):
            packed[:, first_byte + byte] |= (values >> np.uint64(8 * byte)).astype(
                np.uint8
            )
    return packed.tobytes()


def unpack(data: bytes, bit_width: int) -> np.ndarray:
    """Unpack ids written by :func:`pack`, including any padding."""
    ids = np.empty((len(data) // bit_width, 8), "<u4")
    padded = data + bytes(bit_width + 8)
    for lane in range(8):
        first_byte, shift = divmod(lane * bit_width, 8)
        words = np.ndarray(len(ids), "<u8", padded, first_byte, (bit_width,))
        ids[:, lane] = words >> np.uint64(shift) & np.uint64((1 << bit_width) - 1)
    return ids.ravel()


class ShardReader:
    """Random-access reader for the token ids of one shard, given an open, seekable file."""

    def __init__(self, file: BinaryIO):
        magic, self.bits, self._block_ids, num_blocks, num_docs = _HEADER.unpack(
            file.read(_HEADER.size)
        )
        if magic != _MAGIC:
            raise ValueError("Not a token shard")
        block_offsets = np.frombuffer(file.read(8 * (num_blocks + 1)), "<i8")
        doc_ids = np.frombuffer(file.read(8 * num_docs), "<i8")
        self.doc_ids = pa.array(doc_ids, mask=np.frombuffer(file.read(num_docs), bool))
        self.offsets = np.frombuffer(file.read(8 * (num_docs + 1)), "<i8")
        self._file = file
        self._block_offsets = block_offsets + file.tell()

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``, reading only the blocks that contain them."""
        first_block, offset_in_block = divmod(start, self._block_ids)
        start_byte, end_byte = self._block_offsets[
            [first_block, -(-stop // self._block_ids)]
        ].tolist()
        self._file.seek(start_byte)
        return unpack(self._file.read(end_byte - start_byte), self.bits)[
            offset_in_block : offset_in_block + stop - start
        ]

    def document(self, index: int) -> np.ndarray:
        return self.ids(self.offsets[index], self.offsets[index + 1])


def _write_shard(
    path: str, doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray, bit_width: int
) -> None:
    blocks = [
        pack(ids[start : start + IDS_PER_BLOCK], bit_width)
        for start in range(0, len(ids), IDS_PER_BLOCK)
    ]
    with storage.create_file(path) as file:
        file.write(
            _HEADER.pack(_MAGIC, bit_width, IDS_PER_BLOCK, len(blocks), len(doc_ids))
        )
        file.write(
            lengths_to_offsets([len(block) for block in blocks]).astype("<i8").tobytes()
        )
        file.write(doc_ids.fill_null(0).to_numpy().astype("<i8").tobytes())
        file.write(doc_ids.is_null().to_numpy(zero_copy_only=False).tobytes())
        file.write(lengths_to_offsets(lengths).astype("<i8").tobytes())
        for block in blocks:
            file.write(block)


def write_tokens(
    docs: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    eos_id: int = 0,
    shard_ids: int = IDS_PER_SHARD,
) -> None:
    """Tokenize each text, append ``eos_id``, and write shards of about ``shard_ids`` tokens in ``doc_id`` order.

    Null document ids sort first, rows with the same id are ordered by text, and duplicate rows are kept. A null or
    empty text is encoded as just ``eos_id``. Shards have unique names and are only committed once listed in the
    manifest, so task retries are safe. The write fails if ``output_dir`` already contains a manifest.
    """
    spark = docs.sparkSession
    ship_package(spark)
    output_dir = folders.qualify_path(spark, output_dir)
    broadcast_definition = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    bit_width = max(
        1, eos_id, *Tokenizer.from_file(str(tokenizer_file)).get_vocab().values()
    ).bit_length()
    release_memory()

    def iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        encoder, buffer = shared_encoder(broadcast_definition.value), []
        for batch in iter_text_slices(batches, min(_ENCODE_BATCH_BYTES, shard_ids)):
            buffer.append((batch["doc_id"], *encoder.encode(batch["text"], eos_id)))
            if sum(len(ids) for _, ids, _ in buffer) >= shard_ids:
                yield buffer
                buffer = []
        if buffer:
            yield buffer

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        token_offset = 0
        for shard_index, shard_batches in enumerate(iter_shards(batches)):
            doc_ids, ids, lengths = zip(*shard_batches)
            filename = (
                f"tokens-{partition_id:06d}-{shard_index:05d}-{uuid.uuid4().hex}.bin"
            )
            ids = np.concatenate(ids)
            _write_shard(
                f"{output_dir}/{filename}",
                pa.concat_arrays(doc_ids),
                ids,
                np.concatenate(lengths),
                bit_width,
            )
            yield pa.record_batch(
                {
                    "file": [filename],
                    "part": [partition_id],
                    "start_in_part": [token_offset],
                    "n_tokens": [len(ids)],
                }
            )
            token_offset += len(ids)

    sorted_df = (
        select_id_and_text(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    manifest_df = sorted_df.mapInArrow(
        write_partition, "file string, part long, start_in_part long, n_tokens long"
    )
    manifest_df.write.parquet(f"{output_dir}/manifest")


def read_tokens(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens``, and ``ids`` as uint32 bytes."""
    ship_package(spark)
    input_dir = folders.qualify_path(spark, input_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for manifest_row in (row for batch in batches for row in batch.to_pylist()):
            with storage.open_file(f"{input_dir}/{manifest_row['file']}") as file:
                reader = ShardReader(file)
                for row_slice in slice_by_weight(
                    np.diff(reader.offsets), _IDS_PER_READ
                ):
                    offsets = reader.offsets[row_slice.start : row_slice.stop + 1]
                    ids_per_doc = np.split(
                        reader.ids(offsets[0], offsets[-1]), offsets[1:-1] - offsets[0]
                    )
                    yield pa.record_batch(
                        {
                            "doc_id": reader.doc_ids[row_slice],
                            "start": offsets[:-1] + manifest_row["start"],
                            "n_tokens": np.diff(offsets),
                            "ids": [ids.tobytes() for ids in ids_per_doc],
                        }
                    )

    manifest_df = spark.read.parquet(f"{input_dir}/manifest")
    # The unpartitioned window is cheap because it covers only one row per write task.
    partition_totals_df = manifest_df.groupBy("part").agg(
        F.sum("n_tokens").alias("total")
    )
    partition_offsets_df = partition_totals_df.select(
        "part",
        (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"),
    )
    shard_offsets_df = manifest_df.join(partition_offsets_df, "part").selectExpr(
        "file", "before + start_in_part AS start"
    )
    return shard_offsets_df.repartition(get_parallelism(spark)).mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )
