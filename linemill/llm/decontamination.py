"""Detect and remove documents that contain an exact or near-exact copy of a benchmark item."""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from linemill.llm.arrays import split_text_batches
from linemill.llm.corpus import (
    with_row_key,
    sanitize_text,
    row_key,
    build_output_schema,
    write_down,
)
from linemill.llm.edit_search import (
    EditSearchConfig,
    find_matching_items,
    build_item_index,
)
from linemill.llm.words import hash_normalised_words

# Target size of a block of benchmark items, and the overhead added per item for its hashes.
# With these values, the broadcast index for one block takes about 50 MB.
BLOCK_BYTES = 8 << 20
BYTES_PER_ITEM = 1024

_MATCH_COLUMNS = "item_words", "distance", "first_word", "end_word"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    config: EditSearchConfig = EditSearchConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per ``doc_id`` and benchmark ``item_id`` found in that document.

    Matching ignores case and punctuation. ``item_words`` is the item's word count, and ``distance``
    is the exact word-level edit distance to the closest passage found. That passage spans
    ``first_word`` (0-based) to ``end_word`` (exclusive); ties go to the earliest passage. Null or
    wordless texts and items never match. Duplicate documents are each reported, while duplicate
    items are deduplicated. Exclude very short items, as they match many documents.

    The documents are never shuffled. They are scanned once per benchmark block.
    """
    matches = _find_benchmark_matches(documents, benchmark, config, block_bytes)
    return matches.select("row_key.doc_id", "item_id", *_MATCH_COLUMNS)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: EditSearchConfig = EditSearchConfig(),
) -> DataFrame:
    """Drop the rows flagged by `find_contamination`, keeping clean rows that share their id."""
    contaminated_keys = (
        _find_benchmark_matches(documents, benchmark, config, BLOCK_BYTES)
        .select("row_key")
        .distinct()
    )
    clean_df = with_row_key(documents).join(
        write_down(contaminated_keys), "row_key", "left_anti"
    )
    return clean_df.select("document.*")


def _find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    config: EditSearchConfig,
    block_bytes: int,
) -> DataFrame:
    texts = documents.select(row_key(), sanitize_text())
    items = benchmark.select("item_id", sanitize_text()).distinct()
    total_bytes = items.agg(F.sum(octet_length("text") + BYTES_PER_ITEM)).first()[0]
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)
    block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    block_matches = (
        _scan(texts, items.filter(block_id == block), config)
        for block in range(num_blocks)
    )
    return reduce(DataFrame.union, block_matches)


def _scan(texts: DataFrame, items: DataFrame, config: EditSearchConfig) -> DataFrame:
    item_ids, item_texts = (
        column.combine_chunks() for column in items.toArrow().columns
    )
    index = build_item_index(config, *hash_normalised_words(item_texts)) | {
        "item_ids": item_ids
    }
    broadcast_index = texts.sparkSession.sparkContext.broadcast(index)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_words = np.diff(broadcast_index.value["offsets"])
        for batch in split_text_batches(batches):
            if matches := find_matching_items(
                config, broadcast_index.value, *hash_normalised_words(batch["text"])
            ):
                row_indices, item_indices = np.array(list(matches)).T
                keys = batch["row_key"].take(row_indices), broadcast_index.value[
                    "item_ids"
                ].take(item_indices)
                columns = [
                    *keys,
                    item_words[item_indices],
                    *np.array(list(matches.values())).T,
                ]
                yield pa.record_batch(columns, ["row_key", "item_id", *_MATCH_COLUMNS])

    match_schema = build_output_schema(
        items, "item_id", ", ".join(f"{name} bigint" for name in _MATCH_COLUMNS)
    )
    try:
        return write_down(
            texts.mapInArrow(
                scan_partition, build_output_schema(texts, "row_key", match_schema)
            )
        )
    finally:
        broadcast_index.destroy()
