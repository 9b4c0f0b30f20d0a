"""Storage of a corpus as compressed token id files that support random access during training.

A token folder contains ``tokens/*.pfor`` and ``manifest``, a Parquet table that lists those files
in order. Each task attempt writes to unique file names and the manifest is committed last, so
orphaned files from failed tasks are never read.

A file consists of its blocks (see `frames`) followed by a footer of little-endian 64-bit integers:
block offsets in bytes, document offsets in tokens, document ids, a null flag per document id
(1 if null), the block count and the document count. It ends with `MAGIC`.
"""

import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from linemill.llm.arrays import (
    chunk_by_size,
    to_binary_array,
    lengths_to_offsets,
    split_text_batches,
)
from linemill.llm.corpus import sanitize_text, write_down
from linemill.llm.frames import IDS_PER_BLOCK, decode_blocks, encode_blocks
from linemill.llm.segments import TOKEN_ID_DTYPE
from linemill.llm.tokenization import Vocabulary
from linemill.operators.ordering import RunningSum, with_window_columns, sort_globally
from linemill.session import get_shuffle_partitions
from linemill.storage import filesystem
from linemill.storage.task_files import open_system

MAGIC = b"PFORIDS1"
IDS_PER_READ = 1 << 18

_INDEX_DTYPE = np.dtype("<i8")
_FILE_COLUMNS = (
    "task bigint, part bigint, file string, n_documents bigint, n_tokens bigint"
)


def write_token_files(
    documents: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    eos_id: int,
    percentile: float = 90,
    file_bytes: int = 128 << 20,
) -> None:
    """Write each document's token ids plus ``eos_id`` to a new folder, in ascending ``doc_id`` order.

    A null or empty text produces only the EOS token. Null ids sort first, and rows with duplicate
    ids are all written, ordered by text hash. Files roll over at a document boundary once they
    reach about ``file_bytes``. Empty input produces an empty manifest.
    """
    spark = documents.sparkSession
    filesystem.raise_if_exists(spark, folder)
    filesystem.make_folder(spark, f"{folder}/tokens")
    root = filesystem.qualify_path(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = open_system(root)
        partition_id = TaskContext.get().partitionId()
        batches = split_text_batches(batches)
        for part, first_batch in enumerate(batches):
            file_name = f"tokens/{partition_id:06}-{part:04}-{uuid.uuid4().hex}.pfor"
            with fs.open_output_stream(f"{base_path}/{file_name}") as stream:
                writer = TokenFileWriter(stream, percentile)
                for batch in chain([first_batch], batches):
                    writer.add(
                        batch["doc_id"],
                        vocabulary.encoder().encode(batch["text"], eos_id),
                    )
                    if writer.size >= file_bytes:
                        break
                counts = writer.finish()
            yield pa.RecordBatch.from_pylist(
                [{"task": partition_id, "part": part, "file": file_name, **counts}]
            )

    texts = documents.select(col("doc_id").cast("bigint"), sanitize_text())
    # Range partitioning samples the sort keys, so the keys must not contain full texts.
    sorted_texts = sort_globally(texts, "doc_id", xxhash64("text"), many_ties=True)
    files = write_down(sorted_texts.mapInArrow(write_partition, _FILE_COLUMNS))
    with_window_columns(files, ["task", "part"], end=RunningSum("n_tokens")).select(
        "file", (col("end") - col("n_tokens")).alias("start"), "n_tokens", "n_documents"
    ).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` per document.

    ``ids`` holds little-endian unsigned 32-bit integers and includes the EOS token.
    """
    root = filesystem.qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = open_system(root)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with fs.open_input_file(f"{base_path}/{entry['file']}") as source:
                yield from TokenFileReader(source).documents(entry["start"])

    manifest = spark.read.schema("file string, start bigint").parquet(
        f"{folder}/manifest"
    )
    return manifest.repartition(get_shuffle_partitions(spark), "file").mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


class TokenFileWriter:
    """Streams blocks to a single file, keeping only its index in memory."""

    def __init__(self, stream: pa.NativeFile, percentile: float):
        self._stream = stream
        self._percentile = percentile
        self._doc_ids = []
        self._lengths = []
        self._block_sizes = []
        self._waiting = np.zeros(0, TOKEN_ID_DTYPE)
        self.size = 0

    def add(
        self, doc_ids: pa.Array, token_batches: Iterator[tuple[np.ndarray, np.ndarray]]
    ) -> None:
        """Append documents, with their tokens given as batches of ``(ids, offsets)``."""
        self._doc_ids.append(
            np.array([doc_ids.fill_null(0), doc_ids.is_null()], np.int64)
        )
        self.size += 3 * _INDEX_DTYPE.itemsize * len(doc_ids)
        for ids, offsets in token_batches:
            self._lengths.append(np.diff(offsets))
            ids = np.concatenate([self._waiting, ids])
            full_blocks, self._waiting = np.split(
                ids, [len(ids) - len(ids) % IDS_PER_BLOCK]
            )
            self._write_blocks(full_blocks)

    def finish(self) -> dict[str, int]:
        """Flush the last block, write the index, and return the document and token counts."""
        self._write_blocks(self._waiting)
        block_sizes = np.concatenate(self._block_sizes)
        doc_lengths = np.concatenate(self._lengths)
        doc_ids = np.hstack(self._doc_ids).ravel()
        index = (
            lengths_to_offsets(block_sizes),
            lengths_to_offsets(doc_lengths),
            doc_ids,
            [len(block_sizes), len(doc_lengths)],
        )
        self._stream.write(np.concatenate(index).astype(_INDEX_DTYPE).tobytes() + MAGIC)
        return {"n_documents": len(doc_lengths), "n_tokens": int(doc_lengths.sum())}

    def _write_blocks(self, ids: np.ndarray) -> None:
        data, offsets = encode_blocks(ids, self._percentile)
        self._block_sizes.append(np.diff(offsets))
        self.size += self._stream.write(data.tobytes())


class TokenFileReader:
    """Provides random access to the token ids in an open file."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        index_end = source.size() - len(MAGIC)
        if index_end < 0 or source.read_at(len(MAGIC), index_end) != MAGIC:
            raise ValueError("not a complete token file")
        num_blocks, num_documents = self._integers_before(index_end, 2)
        section_sizes = [
            num_blocks + 1,
            num_documents + 1,
            num_documents,
            num_documents,
            2,
        ]
        index = np.split(
            self._integers_before(index_end, sum(section_sizes)),
            np.cumsum(section_sizes),
        )
        self._block_starts, self.offsets, doc_ids, is_null = index[:4]
        self.doc_ids = pa.array(doc_ids, mask=is_null == 1)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``, reading only the blocks that contain them."""
        first_block, offset_in_block = divmod(start, IDS_PER_BLOCK)
        block_offsets = self._block_starts[first_block : -(-end // IDS_PER_BLOCK) + 1]
        data = np.frombuffer(
            self._source.read_at(
                block_offsets[-1] - block_offsets[0], block_offsets[0]
            ),
            np.uint8,
        )
        return decode_blocks(data, block_offsets[:-1] - block_offsets[0])[
            offset_in_block : offset_in_block + end - start
        ]

    def documents(self, base_offset: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield all documents as record batches with the schema of `read_token_files`."""
        for start, end in chunk_by_size(self.offsets, IDS_PER_READ):
            offsets = self.offsets[start : end + 1]
            yield pa.record_batch(
                {
                    "doc_id": self.doc_ids[start:end],
                    "start": base_offset + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(
                        self.ids(offsets[0], offsets[-1]), offsets - offsets[0]
                    ),
                }
            )

    def _integers_before(self, end: int, count: int) -> np.ndarray:
        size = count * _INDEX_DTYPE.itemsize
        return np.frombuffer(self._source.read_at(size, end - size), _INDEX_DTYPE)
