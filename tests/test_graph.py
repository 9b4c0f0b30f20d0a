import random

import numpy as np
import pyarrow as pa
import pytest

from linemill.operators.graph import connected_components, page_rank
from linemill.operators.local_components import least_in_reach
from linemill.plans.logs import page_link_rank
from tests import brute_force
from tests.support import assert_same_rows, create_df, read_table_rows

EDGE_SCHEMA = "src string, dst string"


def test_connected_components_of_long_chain_star_and_pair(cluster):
    chain = [f"c{n}" for n in range(150)]
    random.Random(3).shuffle(chain)
    star = [f"s{n}" for n in range(80)]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, "s0") for leaf in star),
        ("", "é"),
        ("é", ""),
    ]
    labels = connected_components(
        create_df(cluster, edges, EDGE_SCHEMA), edges_per_task=20
    ).collect()
    components = brute_force.group_by_key((row.component, row.node) for row in labels)
    assert sorted(map(sorted, components.values())) == [
        ["", "é"],
        sorted(chain),
        sorted(star),
    ]
    assert all(component in nodes for component, nodes in components.items())


def test_graph_with_only_self_loops_returns_no_rows(spark):
    edges_df = create_df(spark, [("a", "a")], EDGE_SCHEMA)
    assert connected_components(edges_df).collect() == []
    assert page_rank(edges_df).collect() == []


def assert_matches_exact_pagerank(ranks_df, edges):
    edges = {(src, dst) for src, dst in edges if src != dst}
    pages = sorted({page for edge in edges for page in edge})
    adjacency = np.array(
        [[(src, dst) in edges for src in pages] for dst in pages], dtype=float
    )
    out_degree = adjacency.sum(axis=0)
    transition = np.where(
        out_degree > 0,
        0.85 * adjacency / np.maximum(out_degree, 1) + 0.15 / len(pages),
        1 / len(pages),
    )
    expected = np.linalg.matrix_power(transition, 512)[:, 0]
    rows = sorted(ranks_df.collect())
    assert [row[:3] for row in rows] == list(
        zip(pages, adjacency.sum(axis=1), out_degree)
    )
    assert [row.score for row in rows] == pytest.approx(expected, rel=1e-7)


def test_page_rank_with_salted_hub_and_dangling_nodes(spark):
    rng = random.Random(4)
    edges = (
        [("hub", f"p{n}") for n in range(40)] + [("p0", "hub")] * 2 + [("source", "p0")]
    )
    edges += [(f"p{rng.randrange(30)}", f"p{rng.randrange(40)}") for _ in range(400)]
    assert_matches_exact_pagerank(
        page_rank(create_df(spark, edges, EDGE_SCHEMA), links_per_salt=15), edges
    )


def test_page_rank_of_internal_referrer_links(spark, tables):
    edges = []
    for row in read_table_rows(tables, "access_log"):
        fields = brute_force.fields(row["line"] or "", " ")
        referrer = fields[10].replace('"', "") if len(fields) > 11 else ""
        if referrer.startswith("https://shop.example.com/"):
            source = referrer.removeprefix("https://shop.example.com")
            edges.append((source.partition("?")[0], fields[6].partition("?")[0]))
    assert_matches_exact_pagerank(page_link_rank(spark, tables), edges)


@pytest.mark.parametrize("seed", range(5))
def test_finds_min_rank_node_in_each_local_component(seed):
    rng = random.Random(seed)
    ranks = {f"n{n}": rank for n, rank in enumerate(rng.sample(range(-500, 500), 300))}
    edges = [rng.sample(list(ranks), 2) for _ in range(200)]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    rows = [
        {"src": a, "dst": b, "src_rank": ranks[a], "dst_rank": ranks[b]}
        for a, b in edges
    ]
    (result_batch,) = least_in_reach(
        iter(pa.Table.from_pylist(rows).to_batches(max_chunksize=64))
    )
    min_rank_nodes = {
        node: min(nodes, key=ranks.get) for node, nodes in component_by_node.items()
    }
    expected = [
        (node, ranks[min_node], min_node) for node, min_node in min_rank_nodes.items()
    ]
    assert_same_rows(pa.Table.from_batches([result_batch]), expected)
