import math
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, struct, when

from linemill.llm import linking, plans
from linemill.llm.minhash import MinHashSimilarity
from linemill.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests import brute_force
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_are_intact,
    documents,
    generate_text,
)
from tests.support import assert_same_rows, read_table_rows

BIGRAM_SIMILARITY = MinHashSimilarity(shingle_words=2)


def shingles(text, width) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def expected_components(rows, width):
    shingle_sets = [shingles(text, width) for _, text in rows]
    labels = list(range(len(rows)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and labels[i] != labels[j] and 180 * len(a & b) >= 80 * (len(a) + len(b)):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    ids_by_label = brute_force.group_by_key(
        (label, row[0]) for label, row in zip(labels, rows)
    )
    min_ids = [min(set(ids_by_label[label]) - {None}, default=None) for label in labels]
    return [
        (row[0], len(s), min_id, row[0] == min_id)
        for row, s, min_id in zip(rows, shingle_sets, min_ids)
    ]


def apply_random_edits(text: str, num_edits: int, seed) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"new{rng.randrange(3)}"
    return " ".join(words)


def test_minhash_collisions_track_jaccard_similarity_and_exceed_threshold():
    spans = [
        (pair, range(start, start + 90)) for pair in range(300) for start in (0, 10)
    ]
    texts = [" ".join(f"{pair}-{n}" for n in numbers) for pair, numbers in spans]
    unigram_similarity = MinHashSimilarity(shingle_words=1)
    signatures = unigram_similarity.signatures(
        *unigram_similarity.shingle_sets(pa.array(texts))
    )
    matches = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert matches.mean() == pytest.approx(0.8 * 128, abs=1)
    assert matches.std() == pytest.approx(math.sqrt(128 * 0.8 * 0.2), rel=0.15)
    assert 75 <= unigram_similarity.min_matches < matches.min()
    with pytest.raises(ValueError):
        MinHashSimilarity(percent=5, coordinates=16)


def test_edge_cases_chains_thresholds_and_large_group_match_brute_force(cluster):
    words = generate_text("chain", 200).split()
    chain = [(100 - n, " ".join(words[8 * n : 8 * n + 100])) for n in range(10)]
    boundary_rows = [
        (200, "a b c d e f"),
        (201, "A b\tc  d\ne"),
        (202, "b c d e"),
        (203, "é"),
        (204, "É"),
    ]
    large_group = [
        (1000 + n, apply_random_edits(generate_text("large", 80), n % 11, n))
        for n in range(500)
    ]
    duplicates = [
        (2000 + n, generate_text("repeated row", 30).upper().replace("É", "é"))
        for n in range(200)
    ]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (3, f"x {LONG_TEXT}"),
        (None, chain[0][1]),
        *chain,
        *boundary_rows,
    ]
    rows += large_group + duplicates
    components_df = find_near_duplicates(documents(cluster, rows), BIGRAM_SIMILARITY)
    assert_same_rows(components_df, expected_components(rows, 2))


def test_tiling_bounds_tile_size_and_finds_all_pairs_in_large_sparse_group(
    spark, monkeypatch
):
    def make_equality_matcher(payloads, tiles):
        if np.bincount(tiles).max() > 80:
            raise ValueError("a tile holds too much of the group")
        values = payloads.field("value").to_numpy()
        return lambda left, right: values[left] == values[right]

    monkeypatch.setattr(linking, "HAND_WEIGHT", 10)
    monkeypatch.setattr(linking, "BLOCK_WEIGHT", 20)
    value = when(col("node") >= 200, -1).otherwise(col("node") % 100).alias("value")
    columns = {"group": lit(0), "bytes": lit(0), "payload": struct(value)}
    members_df = spark.range(300).toDF("node").withColumns(columns)
    labels_df = linking.link_within_groups(members_df, make_equality_matcher)
    components = brute_force.group_by_key(
        (row.component, row.node) for row in labels_df.collect()
    )
    expected = [[n, n + 100] for n in range(100)] + [list(range(200, 300))]
    assert sorted(map(sorted, components.values())) == expected


def test_keeps_exactly_one_row_per_duplicate_group(spark):
    text = generate_text("original", 200)
    duplicates = [
        (5, text),
        (5, text),
        (5, f"{text} x"),
        (None, text),
        (9, apply_random_edits(text, 1, 0)),
    ]
    unique_rows = [
        (5, generate_text("other", 50)),
        (6, apply_random_edits(text, 12, 0)),
        (7, None),
        (8, ""),
        (None, "y"),
    ]
    deduplicated = drop_near_duplicates(
        documents(spark, duplicates + unique_rows)
    ).toArrow()
    assert_extra_columns_are_intact(deduplicated)
    retained_rows = list(
        zip(deduplicated["doc_id"].to_pylist(), deduplicated["text"].to_pylist())
    )
    assert len(retained_rows) == len(unique_rows) + 1
    assert [doc_id for doc_id, _ in set(retained_rows) - set(unique_rows)] == [5]


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_plan_matches_brute_force(spark, data_root):
    rows = [
        (r["doc_id"], r["text"])
        for r in read_table_rows(data_root / "sf0.001", "documents")
    ]
    components_df = plans.duplicate_components(spark, data_root / "sf0.001")
    assert_same_rows(components_df, expected_components(rows, 2))
