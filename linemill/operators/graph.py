"""Iterative graph algorithms on (src, dst) links. State is materialized to shared storage."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from linemill.functions.numbers import ceil_div
from linemill.operators.local_components import EDGES_PER_CHUNK, least_in_reach
from linemill.operators.lookup import LookupTable, lookup_join
from linemill.session import get_shuffle_partitions
from linemill.storage.workspace import materialize

# PageRank runs this many iterations per query with a fixed teleport score, then materializes the
# scores and recomputes the teleport score. Batching does not change the values it converges to.
ITERATIONS_PER_CHECK = 4


def connected_components(
    links: DataFrame, edges_per_task: int = 100_000, *, few_repeats: bool = False
) -> DataFrame:
    """Label each linked ``node`` with a ``component``, identified by one of its member nodes.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020). In each iteration, every node
    merges into the node with the lowest hash that is reachable within one partition of the edges,
    which includes its neighbours. The graph shrinks by at least a constant factor per iteration,
    so even a long chain needs only a logarithmic number of iterations. As it shrinks, the edges
    are coalesced into fewer partitions of about ``edges_per_task`` edges or more, which saves the
    final iterations. ``few_repeats`` skips the initial shuffle that deduplicates the links.
    """
    mappings = []
    edges = materialize(
        links.filter("src != dst") if few_repeats else _normalize_edges(links)
    )
    while edge_count := edges.count():
        coalesced_edges = edges.coalesce(math.ceil(edge_count / edges_per_task))
        merge_targets = _find_merge_targets(coalesced_edges, seed=len(mappings))
        if edge_count <= min(edges_per_task, EDGES_PER_CHUNK):
            # All remaining edges fit in a single chunk, so none remain between the merged nodes.
            mappings.append(materialize(merge_targets))
            break
        merge_lookup = LookupTable(merge_targets, "node")
        mappings.append(merge_lookup.table)
        for endpoint in ("src", "dst"):
            edges = merge_lookup.join(edges.withColumnRenamed(endpoint, "node"))
            edges = edges.withColumnRenamed("component", endpoint).drop("node")
        edges = materialize(_normalize_edges(edges))

    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        final_labels = labels.select(
            col("node").alias("component"), col("component").alias("final")
        )
        joined = lookup_join(mapping, final_labels, "component")
        labels = joined.select(
            "node", coalesce("final", "component").alias("component")
        )
    return materialize(labels) if mappings else labels


def _normalize_edges(links: DataFrame) -> DataFrame:
    endpoints = least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    return links.filter(col("src") != col("dst")).select(*endpoints).distinct()


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    ranks = {
        f"{endpoint}_rank": xxhash64(lit(seed), endpoint) for endpoint in ("src", "dst")
    }
    node_type = edges.schema["src"].dataType.simpleString()
    return (
        edges.withColumns(ranks)
        .mapInArrow(least_in_reach, f"node {node_type}, rank bigint, least {node_type}")
        .groupBy("node")
        .agg(F.min(struct("rank", "least"))["least"].alias("component"))
    )


def page_rank(
    links: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-7,
    links_per_salt: int = 10_000,
) -> DataFrame:
    """Compute the PageRank score of each linked ``page``, normalized to sum to 1.

    The random walk follows a link with probability ``damping``; otherwise, or from a dangling
    page, it teleports to a random page. Duplicate links count once and self-links are ignored.
    Iteration stops when no score has a relative change greater than ``tolerance``.

    The links are partitioned once and cached, so each iteration shuffles only scores. Pages with
    more than ``links_per_salt`` outgoing links are salted across several tasks to avoid skew.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and under 1")
    links = materialize(links.filter(col("src") != col("dst")).distinct())
    scores = materialize(_compute_degrees(links).withColumn("score", lit(1.0)))
    page_count, non_dangling_score, max_out_degree = scores.agg(
        count("*"), count_if(col("out_links") > 0), F.max("out_links")
    ).first()
    if page_count == 0:
        return scores

    salt_count = greatest(ceil_div("out_links", links_per_salt), lit(1))
    join_key = ["page", "salt"] if max_out_degree > links_per_salt else ["page"]
    transitions = _build_transitions(links, scores, salt_count, damping).select(
        *join_key, "dst", "chance"
    )
    transitions = transitions.repartition(
        get_shuffle_partitions(links.sparkSession), *join_key
    ).persist()
    update_scores = _make_iteration_step(transitions, join_key, salt_count)
    total_score = float(page_count)
    max_relative_change = 1.0
    try:
        while max_relative_change > tolerance:
            teleport_score = (total_score - damping * non_dangling_score) / page_count
            scores = scores.withColumn("before", col("score"))
            for _ in range(ITERATIONS_PER_CHECK):
                scores = update_scores(scores, teleport_score)
            scores = materialize(scores)
            total_score, non_dangling_score, max_relative_change = scores.agg(
                F.sum("score"),
                F.sum(when(col("out_links") > 0, col("score"))),
                F.max(F.abs(1 - col("before") / col("score"))),
            ).first()
    finally:
        transitions.unpersist()
    return scores.select(
        "page", "in_links", "out_links", (col("score") / total_score).alias("score")
    )


def _compute_degrees(links: DataFrame) -> DataFrame:
    endpoints = links.select(posexplode(array("src", "dst")).alias("is_dst", "page"))
    return endpoints.groupBy("page").agg(
        F.sum("is_dst").alias("in_links"), F.sum(1 - col("is_dst")).alias("out_links")
    )


def _build_transitions(
    links: DataFrame, pages: DataFrame, salt_count: Column, damping: float
) -> DataFrame:
    """Return link transition probabilities, plus zero-weight self-loops to retain every page."""
    degrees = pages.select("page", "out_links")
    link_transitions = lookup_join(
        links.withColumnRenamed("src", "page"), degrees, "page"
    ).select(
        "page",
        pmod(xxhash64("dst"), salt_count).alias("salt"),
        "dst",
        (damping / col("out_links")).alias("chance"),
    )
    return link_transitions.union(pages.select("page", lit(0), "page", lit(0.0)))


def _make_iteration_step(
    transitions: DataFrame, join_key: list[str], salt_count: Column
) -> Callable[[DataFrame, float], DataFrame]:
    """Return a function that runs one iteration, given the scores and per-page teleport score."""
    is_self_loop = col("page") == col("dst")
    passthrough_columns = [
        F.max(when(is_self_loop, col(c))).alias(c)
        for c in ("in_links", "out_links", "before")
    ]
    inbound_score = F.sum(col("score") * col("chance"))
    exploded_salts = explode(sequence(lit(0), salt_count - 1))

    def update_scores(scores: DataFrame, teleport_score: float) -> DataFrame:
        if "salt" in join_key:
            scores = scores.withColumn("salt", exploded_salts)
        return (
            transitions.join(scores.hint("shuffle_hash"), join_key)
            .groupBy("dst")
            .agg((inbound_score + teleport_score).alias("score"), *passthrough_columns)
            .withColumnRenamed("dst", "page")
        )

    return update_scores
