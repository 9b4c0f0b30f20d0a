"""Detection of lines shared by many distinct documents, counting near-duplicates as one.

The first ``limit + 1`` texts containing a line are its *representatives* (the ``models`` column).
Every text containing the line is compared with them, and only the first text in each connected
component of matches is kept. This repeats until at most ``limit`` texts remain or the
representatives are confirmed to be pairwise distinct. The cost is therefore linear in the number of
texts containing a line, regardless of how many there are or how similar they are.
"""

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    bool_and,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    inline,
    lit,
    octet_length,
    row_number,
    size,
    struct,
)

from linemill.llm.arrays import BATCH_BYTES, chunk_by_size, lengths_to_offsets
from linemill.llm.corpus import write_down
from linemill.llm.minhash import MinHashSimilarity
from linemill.operators.graph import connected_components
from linemill.operators.lookup import lookup_join

LINE_KEY = ["host", "line"]
NEAR_DUPLICATE_SIMILARITY = MinHashSimilarity(shingle_words=2)

# Prefer texts with the fewest words outside shared lines: an original has fewer than its edited
# copies, and is the most likely to match them all.
_REPRESENTATIVE_ORDER = "own_words", "node"


def find_boilerplate_lines(
    occurrences: DataFrame, texts: DataFrame, limit: int
) -> DataFrame:
    """Return ``host`` and ``line`` for lines in over ``limit`` texts, ignoring near-duplicates.

    ``occurrences`` has one row per occurrence of a candidate line, and ``texts`` maps each
    ``row_key`` to its ``text``. A line is returned only if it appears in more than ``limit`` texts
    of which no two match under `NEAR_DUPLICATE_SIMILARITY`. It is omitted only if near-duplicate
    matches connect all of its texts into at most ``limit`` components.
    """
    line_nodes = write_down(_distinct_line_nodes(occurrences))
    results = []
    while True:
        lines = write_down(_find_lines_over_limit(line_nodes, limit))
        results.append(lines.filter("models_differ").select(*LINE_KEY))
        unresolved = lines.filter(~col("models_differ")).drop("models_differ")
        if unresolved.isEmpty():
            return reduce(lambda acc, df: acc.union(df), results)
        line_nodes = write_down(
            _deduplicate_by_component(
                lookup_join(line_nodes, unresolved, LINE_KEY, "inner"), texts
            )
        )


def _distinct_line_nodes(occurrences: DataFrame) -> DataFrame:
    """Return one row per line and ``node`` (a distinct text within a host) that contains it."""
    nodes = occurrences.groupBy(
        "host", col("row_key.content").alias("node"), "n_words", "sketch"
    ).agg(
        F.min("row_key").alias("row_key"),
        collect_set(struct("number", "line", "words")).alias("lines"),
    )
    return nodes.select(
        "host",
        "node",
        "row_key",
        "sketch",
        aggregate("lines.words", "n_words", lambda acc, n: acc - n).alias("own_words"),
        lit(False).alias("was_model"),
        array_distinct("lines.line").alias("line"),
    ).withColumn("line", explode("line"))


def _find_lines_over_limit(line_nodes: DataFrame, limit: int) -> DataFrame:
    line_window = Window.partitionBy(*LINE_KEY).orderBy(*_REPRESENTATIVE_ORDER)
    representative = struct(
        col("node").alias("model"), struct("sketch").alias("theirs")
    )
    return (
        line_nodes.withColumn("place", row_number().over(line_window))
        .filter(col("place") <= limit + 1)
        .groupBy(*LINE_KEY)
        .agg(
            collect_list(representative).alias("models"),
            bool_and("was_model").alias("models_differ"),
        )
        .filter(size("models") > limit)
    )


def _deduplicate_by_component(line_nodes: DataFrame, texts: DataFrame) -> DataFrame:
    components = connected_components(
        _link_to_representatives(line_nodes, texts), few_repeats=True
    )
    first_node = F.min(struct(*_REPRESENTATIVE_ORDER, "row_key", "sketch", "was_model"))
    return (
        line_nodes.withColumn("was_model", array_contains("models.model", col("node")))
        .join(components, "node", "left")
        .groupBy(*LINE_KEY, coalesce("component", "node"))
        .agg(first_node.alias("first"))
        .select(*LINE_KEY, "first.*")
    )


def _link_to_representatives(line_nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Return edges from nodes to their representatives, found by sketch and verified on full text."""
    node_cols = "node", "row_key", "sketch"
    sketch_pairs = line_nodes.select(*node_cols, inline("models")).withColumns(
        {"ours": struct("sketch"), "bytes": 2 * octet_length("sketch")}
    )
    candidates = write_down(
        _filter_matching_pairs(
            sketch_pairs, NEAR_DUPLICATE_SIMILARITY.collision_test, *node_cols, "model"
        )
        .groupBy(*node_cols)
        .agg(collect_set("model").alias("models"))
    )
    candidate_texts = write_down(
        texts.join(candidates, "row_key")
        .dropDuplicates(["row_key"])
        .select("node", "models", struct("sketch", "text").alias("ours"))
    )
    # A representative matches its own sketch, so its text is already in candidate_texts.
    representatives = candidate_texts.filter(
        array_contains("models", col("node"))
    ).select("node", "ours")
    pairs = candidate_texts.select("node", "ours", explode("models").alias("model"))
    pairs = lookup_join(
        pairs.filter("node != model"),
        representatives.toDF("model", "theirs"),
        "model",
        "inner",
    )
    pairs = pairs.withColumn(
        "bytes", octet_length("ours.text") + octet_length("theirs.text")
    )
    return _filter_matching_pairs(
        pairs, NEAR_DUPLICATE_SIMILARITY.exact_test, "node", "model"
    ).toDF("src", "dst")


def _filter_matching_pairs(
    pairs: DataFrame, build_predicate: Callable, *columns: str
) -> DataFrame:
    """Return ``columns`` for the pairs whose ``ours`` and ``theirs`` payloads match."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in chunk_by_size(
                lengths_to_offsets(batch["bytes"].to_numpy()), BATCH_BYTES
            ):
                chunk = batch.slice(start, end - start)
                indices = np.arange(end - start)
                is_match = build_predicate(
                    pa.concat_arrays([chunk["ours"], chunk["theirs"]]),
                    np.tile(indices, 2),
                )
                yield chunk.select(columns).filter(
                    is_match(indices, indices + len(indices))
                )

    return pairs.mapInArrow(filter_batches, pairs.select(*columns).schema)
