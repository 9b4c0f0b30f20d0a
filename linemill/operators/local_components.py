"""The partition-local step of `connected_components`, which runs on the executors.

This module imports nothing from the package and is pickled by value for the workers.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of edges a task holds in memory at a time.
EDGES_PER_CHUNK = 1_000_000


def least_in_reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node reachable within each chunk of edges.

    Takes (src, dst, src_rank, dst_rank) and yields (node, rank, least).
    """
    for edges in _chunk_batches(batches):
        endpoints = pa.chunked_array(edges["src"].chunks + edges["dst"].chunks)
        encoded = endpoints.combine_chunks().dictionary_encode()
        codes = encoded.indices.to_numpy()
        ranks = np.empty(len(encoded.dictionary), np.int64)
        ranks[codes] = np.concatenate(
            [edges["src_rank"].to_numpy(), edges["dst_rank"].to_numpy()]
        )
        rank_order = np.argsort(ranks)
        nodes = encoded.dictionary.take(rank_order)
        roots = find_component_roots(
            *np.split(np.argsort(rank_order)[codes], 2), len(nodes)
        )
        yield pa.record_batch(
            {
                "node": nodes,
                "rank": ranks[rank_order][roots],
                "least": nodes.take(roots),
            }
        )


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    chunk, row_count = [], 0
    for batch in batches:
        chunk.append(batch)
        if (row_count := row_count + len(batch)) >= EDGES_PER_CHUNK:
            yield pa.Table.from_batches(chunk)
            chunk, row_count = [], 0
    if chunk:
        yield pa.Table.from_batches(chunk)


def find_component_roots(
    src: np.ndarray, dst: np.ndarray, node_count: int
) -> np.ndarray:
    """Return the smallest node index in the component of each of ``node_count`` nodes.

    Uses vectorised union-find: link each root to its smallest neighbour, then compress the paths.
    """
    parent = np.arange(node_count)
    while (src != dst).any():
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        src, dst = parent[src], parent[dst]
    return parent
