"""Near-duplicate detection using an inverted index join on MinHash signature coordinates.

1. Collapse documents with identical shingle sets into one *node*, so duplicates add no further work.
2. Index each node under every (coordinate, value) of its signature and apply prefix filtering. Two
   nodes that reach the match threshold must also collide outside their longest posting lists, so
   those lists are skipped; the rest form the node's *prefix*.
3. Count collisions within the prefix lists and keep the pairs that reach the match threshold.
4. Verify those candidate pairs against their full shingle sets.

Aggregates are materialized before they are joined back, because Spark only splits skewed join keys
when both sides of the join come directly from a shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    row_number,
    sequence,
    struct,
    substr,
    xxhash64,
)

from linemill.llm.arrays import to_binary_array, mix64, segment_sums, split_text_batches
from linemill.llm.corpus import (
    with_row_key,
    sanitize_text,
    row_key,
    build_output_schema,
    write_down,
)
from linemill.llm.linking import link_within_groups
from linemill.llm.minhash import MinHashSimilarity
from linemill.storage.workspace import materialize_and_clean_up


def find_near_duplicates(
    documents: DataFrame, similarity: MinHashSimilarity = MinHashSimilarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the minimum id in the document's connected component of near duplicates,
    and the document with that id is kept. Null texts and texts without words match nothing. Rows
    with duplicate ids are compared as usual and each produce an output row. ``component_id`` is
    null only if every id in the component is null.
    """
    doc_id = col("row_key.doc_id")
    component_id = col("keeper.doc_id")
    return _materialize_representatives(documents, similarity).select(
        doc_id.alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: MinHashSimilarity = MinHashSimilarity()
) -> DataFrame:
    """Keep exactly one row per component, with the minimum id, even if rows or ids are duplicated."""
    assignments = _materialize_representatives(documents, similarity)
    representative_keys = assignments.filter(col("row_key") == col("keeper")).select(
        "row_key"
    )
    retained = with_row_key(documents).join(
        representative_keys.hint("shuffle_hash"), "row_key", "left_semi"
    )
    return retained.dropDuplicates(["row_key"]).select("document.*")


def _materialize_representatives(
    documents: DataFrame, similarity: MinHashSimilarity
) -> DataFrame:
    """Materialize the result, then delete the signatures and postings, which exceed the corpus size."""
    return materialize_and_clean_up(
        lambda: _assign_representatives(documents, similarity)
    )


def _assign_representatives(
    documents: DataFrame, similarity: MinHashSimilarity
) -> DataFrame:
    """Return each document's ``row_key``, ``n_shingles`` and representative row key (``keeper``)."""
    texts = documents.select(row_key(), sanitize_text())
    signatures = write_down(_compute_signatures(texts, similarity))
    nodes = write_down(
        signatures.filter(col("n_shingles") > 0)
        .groupBy("fingerprint")
        .agg(
            _min_row_key().alias("row_key"),
            count("*").alias("copies"),
            *(first(name).alias(name) for name in ("signature", "sketch")),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    candidates = _find_candidate_clusters(nodes, similarity)
    components = _verify_candidate_clusters(
        nodes.join(candidates, "node"), texts, similarity
    )

    duplicate_nodes = write_down(
        nodes.join(components, "node", "left")
        .filter(col("component").isNotNull() | (col("copies") > 1))
        .select(
            "fingerprint", "row_key", coalesce("component", "node").alias("component")
        )
    )
    representatives = write_down(
        duplicate_nodes.groupBy("component").agg(_min_row_key().alias("keeper"))
    )
    representatives = duplicate_nodes.join(representatives, "component").select(
        "fingerprint", "keeper"
    )
    representative = coalesce("keeper", "row_key").alias("keeper")
    return signatures.join(representatives, "fingerprint", "left").select(
        "row_key", "n_shingles", representative
    )


def _min_row_key() -> Column:
    return min_by("row_key", struct(col("row_key.doc_id").isNull(), "row_key"))


def _compute_signatures(texts: DataFrame, similarity: MinHashSimilarity) -> DataFrame:
    def minhash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            shingles, offsets = similarity.shingle_sets(batch["text"])
            signatures = similarity.signatures(shingles, offsets).ravel()
            hash_sums = [
                segment_sums(hashes, offsets, np.uint64)
                for hashes in (shingles, mix64(shingles))
            ]
            row_indices = np.arange(len(offsets))
            signature_offsets = row_indices * similarity.coordinates
            yield pa.record_batch(
                {
                    "row_key": batch["row_key"],
                    "n_shingles": np.diff(offsets),
                    "fingerprint": to_binary_array(
                        np.column_stack(hash_sums).ravel(), 2 * row_indices
                    ),
                    "signature": to_binary_array(signatures, signature_offsets),
                    "sketch": to_binary_array(
                        mix64(signatures).astype(np.uint8), signature_offsets
                    ),
                }
            )

    columns = "n_shingles bigint, fingerprint binary, signature binary, sketch binary"
    return texts.mapInArrow(
        minhash_batches, build_output_schema(texts, "row_key", columns)
    )


def _find_candidate_clusters(
    nodes: DataFrame, similarity: MinHashSimilarity
) -> DataFrame:
    """Return the connected components of the node pairs that reach the match threshold."""
    coordinate = explode(sequence(lit(0), lit(similarity.coordinates - 1)))
    min_hash = substr("signature", 8 * col("coordinate") + 1, lit(8))
    postings = nodes.withColumn("coordinate", coordinate)
    postings = postings.select("node", xxhash64("coordinate", min_hash).alias("group"))
    posting_counts = write_down(
        postings.groupBy("group").count().filter(col("count") > 1)
    )
    longest_first = Window.partitionBy("node").orderBy(desc("count"), "group")
    payload_bytes = lit(similarity.coordinates).alias("bytes")
    prefixes = write_down(
        postings.join(posting_counts.hint("shuffle_hash"), "group")
        .withColumn("place", row_number().over(longest_first))
        .filter(col("place") >= similarity.min_matches)
        .join(nodes.select("node", "sketch"), "node")
        .select("group", "node", payload_bytes, struct("sketch").alias("payload"))
    )
    return link_within_groups(prefixes, similarity.collision_test)


def _verify_candidate_clusters(
    candidates: DataFrame, texts: DataFrame, similarity: MinHashSimilarity
) -> DataFrame:
    candidate_nodes = write_down(
        candidates.select("row_key", "component", "node", "sketch")
    )
    members = write_down(
        texts.join(candidate_nodes, "row_key")
        .dropDuplicates(["row_key"])
        .select(
            col("component").alias("group"),
            "node",
            (octet_length("text") + similarity.coordinates).alias("bytes"),
            struct("sketch", "text").alias("payload"),
        )
    )
    return link_within_groups(members, similarity.exact_test)
