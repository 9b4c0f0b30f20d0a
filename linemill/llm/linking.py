"""Connected components under a pairwise predicate that can only match within a group.

Pairs are never materialized as rows, and no task processes an entire large group. Groups are split
into *tiles* of bounded size. Each task tests the pairs in a tile, skips those already connected,
and returns only the edges of a spanning forest.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from linemill.llm.arrays import (
    BATCH_BYTES,
    chunk_by_size,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from linemill.llm.corpus import freeing_shuffle_files, write_down
from linemill.operators.graph import connected_components
from linemill.operators.local_components import EDGES_PER_CHUNK, find_component_roots

# A member's weight is 1 plus its payload size divided by this many bytes.
BYTES_PER_WEIGHT = 8192
# Target weight of a first-pass bucket ("hand"), and of each block of a second-pass tile.
HAND_WEIGHT = 64
BLOCK_WEIGHT = 256

# Takes member payloads and tile ids, and returns a function that flags which index pairs are linked.
# Within one call to that function, all pairs from the same tile have the same first member.
PairTest = Callable[
    [pa.StructArray, np.ndarray], Callable[[np.ndarray, np.ndarray], np.ndarray]
]


def link_within_groups(members: DataFrame, test: PairTest) -> DataFrame:
    """Label each linked ``node`` with a ``component`` id, which is one of that component's nodes.

    ``members`` is a materialized table of ``group``, ``node``, the node's ``payload`` and its size
    in ``bytes``. The result is equivalent to testing all pairs within every group.

    The first pass fully resolves small groups. It hash-partitions each large group into buckets
    twice, with different salts, which connects most of a group of near-duplicates at linear cost.
    The second pass tests members outside the largest component against the whole group, block by
    block.
    """
    members = members.withColumn("weight", 1 + col("bytes") / BYTES_PER_WEIGHT)
    num_buckets = _num_splits(F.count("*"), F.sum("weight"), HAND_WEIGHT).alias("hands")
    large_groups = write_down(
        members.groupBy("group").agg(num_buckets).filter(col("hands") > 1)
    )
    labels = _compute_tile_components(
        _assign_initial_tiles(members.join(large_groups, "group", "left")), test
    )
    if large_groups.isEmpty():
        return labels
    unresolved_groups = write_down(
        _find_unresolved_groups(
            _with_component_labels(members.join(large_groups, "group"), labels)
        )
    )
    if unresolved_groups.isEmpty():
        return labels
    merges = _compute_tile_components(
        _build_remaining_pair_tiles(
            _with_component_labels(members.join(unresolved_groups, "group"), labels)
        ),
        test,
    )
    relabelled = _with_component_labels(labels.toDF("member", "node"), merges).select(
        "member", "label"
    )
    return write_down(merges.join(labels, "node", "left_anti").union(relabelled))


def _num_splits(num_members: Column, weight: Column, target_weight: int) -> Column:
    return least(num_members, ceil(weight / target_weight))


def _with_component_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    label = coalesce("component", "node").alias("label")
    return df.join(labels, "node", "left").select(*df.columns, label)


def _assign_initial_tiles(members: DataFrame) -> DataFrame:
    num_buckets = coalesce("hands", lit(1))
    node = col("node")
    salted_df = members.withColumn(
        "deal", explode(sequence(lit(1), least(num_buckets, lit(2))))
    )
    bucket = pmod(xxhash64("group", node, "deal"), num_buckets)
    tile = xxhash64("group", "deal", bucket)
    return salted_df.withColumns({"tile": tile, "label": node, "side": node})


def _find_unresolved_groups(members: DataFrame) -> DataFrame:
    """Return multi-component groups, with their largest component by weight and block counts.

    Blocks are counted separately for that component (the "bulk") and for the remaining members.
    """
    components = members.groupBy("group", "label").agg(
        F.sum("weight").alias("total"), F.count("*").alias("n")
    )
    groups = components.groupBy("group").agg(
        F.max(struct("total", "n", "label")).alias("bulk"),
        F.sum("total").alias("total"),
        F.sum("n").alias("n"),
    )
    remainder_totals = col("n") - col("bulk.n"), col("total") - col("bulk.total")
    return groups.filter(col("n") > col("bulk.n")).select(
        "group",
        col("bulk.label").alias("bulk_label"),
        _num_splits(col("bulk.n"), col("bulk.total"), BLOCK_WEIGHT).alias(
            "bulk_blocks"
        ),
        _num_splits(*remainder_totals, BLOCK_WEIGHT).alias("rest_blocks"),
    )


def _build_remaining_pair_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that cover every pair in a group, except pairs within its largest component."""
    # Blocks outside the largest component are numbered first.
    in_bulk = col("label") == col("bulk_label")
    node_hash = xxhash64("group", "node")
    bulk_block = col("rest_blocks") + pmod(node_hash, "bulk_blocks")
    block = when(in_bulk, bulk_block).otherwise(pmod(node_hash, "rest_blocks"))
    num_partners = col("rest_blocks") + when(in_bulk, 0).otherwise(col("bulk_blocks"))
    partner_block = explode(sequence(lit(0), num_partners - 1)).alias("partner")
    tile = xxhash64("group", least(block, "partner"), greatest(block, "partner"))
    side = when(block == col("partner"), col("node")).otherwise(block)
    return members.select("*", partner_block).withColumns({"tile": tile, "side": side})


def _compute_tile_components(tile_assignments: DataFrame, test: PairTest) -> DataFrame:
    """Compute components over ``label``s, testing pairs that share a ``tile`` but not a ``side``."""
    member = struct("label", "side", "payload")
    tiles = (
        tile_assignments.repartition("tile")
        .groupBy("tile")
        .agg(collect_list(member).alias("members"), F.sum("bytes").alias("bytes"))
        .filter(size("members") > 1)
        .drop("tile")
    )
    edges = tiles.mapInArrow(partial(_link_tiles, test), "src bigint, dst bigint")
    with freeing_shuffle_files(edges.sparkSession):
        return connected_components(edges, EDGES_PER_CHUNK, few_repeats=True)


def _link_tiles(
    test: PairTest, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in chunk_by_size(
            lengths_to_offsets(batch["bytes"].to_numpy()), BATCH_BYTES
        ):
            yield _find_spanning_edges(batch["members"][start:end], test)


def _find_spanning_edges(tiles: pa.ListArray, test: PairTest) -> pa.RecordBatch:
    """Return spanning edges by testing each member against later ones, vectorized across tiles."""
    members = tiles.flatten()
    offsets = lengths_to_offsets(tiles.value_lengths().to_numpy())
    tile_ids = offsets_to_segment_ids(offsets)
    sides = members.field("side").to_numpy()
    are_linked = test(members.field("payload"), tile_ids)
    labels, label_indices = np.unique(
        members.field("label").to_numpy(), return_inverse=True
    )
    roots = np.arange(len(labels))
    candidates = np.arange(len(members))
    for probe_position in count():
        candidates = candidates[
            candidates > offsets[tile_ids[candidates]] + probe_position
        ]
        if not len(candidates):
            break
        probes = offsets[tile_ids[candidates]] + probe_position
        needs_test = (
            roots[label_indices[probes]] != roots[label_indices[candidates]]
        ) & (sides[probes] != sides[candidates])
        left = probes[needs_test]
        right = candidates[needs_test]
        if len(left) and (linked := are_linked(left, right)).any():
            endpoints = (
                roots[label_indices[left[linked]]],
                roots[label_indices[right[linked]]],
            )
            roots = find_component_roots(*endpoints, len(labels))[roots]
    non_roots = np.flatnonzero(roots != np.arange(len(labels)))
    return pa.record_batch({"src": labels[non_roots], "dst": labels[roots[non_roots]]})
