import random
import zlib

import numpy as np

from linemill.llm import plans
from linemill.llm.sharding import (
    assign_shards,
    assign_by_dot_product,
    with_load_metrics,
)
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, generate_text
from tests.support import assert_same_rows, create_df, read_table_rows

SHARD_INPUT_SCHEMA = "doc_id bigint, fingerprint string, size bigint, n_tokens bigint"


def collect_and_validate_shards(sharded_df):
    """Collect to pandas, asserting that each shard's slots are consecutive in `doc_id` order."""
    rows = (
        sharded_df.toArrow()
        .to_pandas()
        .sort_values(["doc_id", "slot"], na_position="first")
    )
    assert (rows.groupby("shard").cumcount() == rows["slot"]).all()
    return rows


def spread(totals) -> float:
    return totals.max() / totals.min() - 1


def test_assigns_group_to_shard_with_capacity_for_its_dominant_load():
    capacity = np.array([[1.0, 0.0], [0.95, 1.0]])
    assert assign_by_dot_product(
        np.array([[0.01, 0.5], [0.01, 0.0]]), capacity
    ).tolist() == [1, 0]
    assert assign_by_dot_product(np.full((4, 2), 0.1), np.ones((3, 2))).tolist() == [
        0,
        1,
        2,
        0,
    ]


def test_balances_all_loads_and_splits_only_oversized_groups(cluster):
    rng = random.Random(3)
    sizes = [int(rng.lognormvariate(7, 1)) + 1 for _ in range(6000)]
    rows = [
        (f"text {n % 5000}", size, size // rng.randint(2, 5))
        for n, size in enumerate(sizes)
    ]
    rows += [("hot", 2000, 600)] * 3000 + [("heavy", 2000, 600)] * 300
    input_df = create_df(
        cluster, [(n, *row) for n, row in enumerate(rows)], SHARD_INPUT_SCHEMA
    )
    assignments = collect_and_validate_shards(assign_shards(input_df, 4))
    shards = assignments.groupby("shard")
    assert len(assignments) == len(rows) and spread(shards["size"].sum()) < 0.01
    assert spread(shards["n_tokens"].sum()) < 0.03 and spread(shards.size()) < 0.05
    shards_per_group = assignments.groupby("fingerprint")["shard"].nunique()
    assert shards_per_group[shards_per_group > 1].index.tolist() == ["hot"]


def test_balances_bytes_when_a_third_of_rows_are_null(spark):
    rows = [(n, f"text {n}", 100 + n % 900, 30 + n % 300) for n in range(2000)]
    assignments = collect_and_validate_shards(
        assign_shards(
            create_df(spark, rows + [(None,) * 4] * 1000, SHARD_INPUT_SCHEMA), 4
        )
    )
    assert spread(assignments.groupby("shard")["size"].sum()) < 0.02


def test_handles_edge_cases_and_empty_input(spark, vocabulary):
    rows = [*EDGE_CASE_DOCUMENTS, *((n, generate_text(n % 4, 50)) for n in range(8))]
    assignments = collect_and_validate_shards(
        assign_shards(with_load_metrics(documents(spark, rows), vocabulary), 16)
    )
    assert sorted(assignments["size"]) == sorted(
        len((text or "").encode()) + 1 for _, text in rows
    )
    assert (
        assignments.groupby(assignments["text"].fillna(""))["shard"].nunique().max()
        == 1
    )
    assert {*assignments["item"], *assignments["row"]} == {"item", "row"}
    assert (
        assign_shards(with_load_metrics(documents(spark, []), vocabulary), 16).collect()
        == []
    )


def test_plan_produces_sixteen_balanced_shards(spark, data_root):
    rows = read_table_rows(data_root / "sf0.01", "documents")
    assignments = collect_and_validate_shards(
        plans.balanced_shards(spark, data_root / "sf0.01")
    )
    texts = [(row["doc_id"], row["text"].encode()) for row in rows]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes") for doc_id, text in texts
    ]
    assert_same_rows(
        assignments[["doc_id", "size", "text_crc32", "law"]].values.tolist(), expected
    )
    sizes = assignments.groupby("shard")["size"].sum()
    assert sizes.index.tolist() == list(range(16)) and spread(sizes) < 0.01
