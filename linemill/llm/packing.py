"""Pack tokenized documents into as few fixed-length training sequences as possible."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from linemill.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    split_text_batches,
)
from linemill.llm.corpus import sanitize_text, build_output_schema, write_down
from linemill.llm.patterns import PackingPattern, plan_packing_patterns
from linemill.llm.tokenization import Vocabulary
from linemill.session import get_shuffle_partitions

SEQUENCE_TOKENS = 1024

# Number of hash buckets per shuffle partition used to rank chunks of the same length.
BUCKETS_PER_PARTITION = 4

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "first_offset",
    "side_by_side",
)


def tokenize_and_chunk(
    documents: DataFrame,
    vocabulary: Vocabulary,
    eos_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize documents, append ``eos_id``, and split them into chunks that fit in a sequence.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document),
    ``length`` and ``ids`` (little-endian unsigned 32-bit integers). Only a document's first chunk
    can be shorter than ``capacity``. A null or empty text produces one chunk containing only the
    EOS token, and duplicate rows produce duplicate chunks.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            first_row = 0
            for ids, offsets in vocabulary.encoder().encode(batch["text"], eos_id):
                extra_chunks, remainder = np.divmod(np.diff(offsets) - 1, capacity)
                row = np.repeat(np.arange(len(extra_chunks)), extra_chunks + 1)
                chunk_index = concat_ranges(0, extra_chunks + 1)
                lengths = np.where(chunk_index == 0, remainder[row] + 1, capacity)
                chunk_offsets = lengths_to_offsets(lengths)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(first_row + row),
                        "piece": chunk_index.astype(np.int32),
                        "start": chunk_offsets[:-1] - offsets[row],
                        "length": lengths,
                        "ids": to_binary_array(ids, chunk_offsets),
                    }
                )
                first_row += len(extra_chunks)

    schema = build_output_schema(
        documents, "doc_id", "piece int, start bigint, length bigint, ids binary"
    )
    return documents.select("doc_id", sanitize_text()).mapInArrow(chunk_batches, schema)


def pack_chunks(chunks: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each chunk a dense, zero-based ``sequence_id`` and an ``offset`` in that sequence.

    Requires ``doc_id``, ``piece`` and ``length``, which must be between 1 and ``capacity``. Other
    columns are passed through, except that existing ``sequence_id`` and ``offset`` columns are
    replaced. Only the length histogram is collected to the driver. The plan from
    `plan_packing_patterns` defines slots for each length, which chunks fill in rank order. Ties in
    length are broken by id, and duplicate chunks each get their own slot.
    """
    spark = chunks.sparkSession
    chunks = write_down(chunks.drop("sequence_id", "offset"))
    slots = spark.createDataFrame(
        _slots(plan_packing_patterns(_compute_length_histogram(chunks, capacity)))
    )
    ranked = _rank_within_length(
        chunks, BUCKETS_PER_PARTITION * get_shuffle_partitions(spark)
    )
    slot_index = col("rank") - col("first_rank")
    chunks_per_sequence = col("side_by_side")
    sequence_id = col("first_sequence") + call_function(
        "div", slot_index, chunks_per_sequence
    )
    offset = col("first_offset") + slot_index % chunks_per_sequence * col("length")
    return (
        ranked.join(broadcast(slots), "length")
        .filter((slot_index >= 0) & (col("rank") < col("end_rank")))
        .select("row.*", sequence_id.alias("sequence_id"), offset.alias("offset"))
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed chunks into rows of ``sequence_id``, ``doc_ids``, ``offsets`` and ``ids``."""
    sorted_chunks = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
        )
    )


def _compute_length_histogram(chunks: DataFrame, capacity: int) -> np.ndarray:
    length = when(col("length").between(1, capacity), col("length")).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for value, count in chunks.groupBy(length).count().collect():
        histogram[value] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces do not have a length from 1 to {capacity}"
        )
    return histogram


def _slots(plan: list[tuple[PackingPattern, int]]) -> pa.Table:
    """Build a lookup table mapping each pattern entry to the range of chunk ranks that fill it."""
    slots, next_rank, first_sequence = [], {}, 0
    for pattern, repeats in plan:
        offset = 0
        for length, chunks_per_sequence in pattern:
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + repeats * chunks_per_sequence
            slots.append(
                (
                    length,
                    first_rank,
                    next_rank[length],
                    first_sequence,
                    offset,
                    chunks_per_sequence,
                )
            )
            offset += length * chunks_per_sequence
        first_sequence += repeats
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(dict(zip(_SLOT_COLUMNS, columns)))


def _rank_within_length(chunks: DataFrame, num_buckets: int) -> DataFrame:
    """Rank the chunks of each length from 0, using hash buckets since lengths can be heavily skewed."""
    bucket = pmod(xxhash64("doc_id", "piece"), lit(num_buckets)).alias("lot")
    bucketed = chunks.select("length", bucket, struct("*").alias("row"))
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("lot")
    ) - col("count")
    bucket_offsets = (
        bucketed.groupBy("length", "lot")
        .count()
        .select("length", "lot", preceding_count.alias("n"))
    )
    bucket_window = Window.partitionBy("length", "lot").orderBy(
        "row.doc_id", "row.piece"
    )
    return (
        bucketed.withColumn("place", row_number().over(bucket_window))
        .join(bucket_offsets, ["length", "lot"])
        .select("length", (col("n") + col("place") - 1).alias("rank"), "row")
    )
