import math
from collections import Counter
from itertools import combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from linemill.llm import patterns, plans
from linemill.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from tests import brute_force
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    as_bytes,
    checksum,
    documents,
    token_ids,
)
from tests.support import assert_same_rows, create_df, read_table_rows

PIECE_SCHEMA = "doc_id bigint, piece int, length bigint"


def expected_pieces(rows, capacity, digest):
    for doc_id, text in rows:
        ids = [*token_ids(text), 2]
        boundaries = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
        for chunk_index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            yield doc_id, chunk_index, start, end - start, digest(ids[start:end])


def collect_and_validate_sequences(packed, capacity) -> dict[int, list[dict]]:
    """Return each sequence's chunks in order, asserting they are contiguous and within capacity."""
    rows = sorted(packed.to_pylist(), key=lambda row: row["offset"])
    sequences = brute_force.group_by_key((row["sequence_id"], row) for row in rows)
    assert sorted(sequences) == list(range(len(sequences)))
    for chunks in sequences.values():
        ends = np.cumsum([chunk["length"] for chunk in chunks]).tolist()
        assert [chunk["offset"] for chunk in chunks] == [0, *ends[:-1]] and ends[
            -1
        ] <= capacity
    return sequences


def test_enumerates_each_full_pattern_once():
    expected = [p for p in combinations_with_replacement(range(21), 3) if sum(p) == 20]
    assert sorted(map(tuple, patterns.enumerate_full_patterns(20))) == expected


def test_fitted_repeat_counts_are_least_squares_optimal():
    histogram = np.random.default_rng(1).integers(0, 1000, 65) * (np.arange(65) > 5)
    candidates = patterns.enumerate_full_patterns(64)
    selected, repeats = patterns.fit_repeat_counts(candidates, histogram)
    matrix = np.array([np.bincount(pattern, minlength=65) for pattern in candidates])
    negative_gradient = matrix @ (
        np.arange(65) / 65 * (histogram - repeats @ matrix[selected])
    )
    assert repeats.min() >= 0 and len(selected) <= 64
    assert (
        negative_gradient.max() < 0.06
        and np.abs(negative_gradient[selected]).max() < 1e-6
    )


@settings(max_examples=100, deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**12]), min_size=1, max_size=24)
)
def test_packing_plan_assigns_every_chunk_once(counts):
    plan = patterns.plan_packing_patterns(np.array([0, *counts]))
    packed_counts = Counter()
    for pattern, repeats in plan:
        assert repeats > 0 and sum(
            length * num_chunks for length, num_chunks in pattern
        ) <= len(counts)
        for length, num_chunks in pattern:
            packed_counts[length] += num_chunks * repeats
    assert [packed_counts[length] for length in range(1, len(counts) + 1)] == counts
    assert len(plan) <= 5 * len(counts)


def test_pattern_packing_beats_best_fit_when_triples_fit_exactly():
    histogram = np.bincount([26, 33, 41] * 600, minlength=101)
    assert (
        sum(repeats for _, repeats in patterns.plan_packing_patterns(histogram)) == 600
    )
    assert sum(repeats for _, repeats in patterns.best_fit_decreasing(histogram)) == 700


def test_edge_cases_round_trip_through_packed_sequences(cluster, vocabulary):
    packed_df = pack_chunks(
        tokenize_and_chunk(documents(cluster, EDGE_CASE_DOCUMENTS), vocabulary, 2, 64),
        64,
    )
    table = packed_df.toArrow()
    chunks = table.select(["doc_id", "piece", "start", "length", "ids"])
    assert_same_rows(chunks, list(expected_pieces(EDGE_CASE_DOCUMENTS, 64, as_bytes)))
    sequences = collect_and_validate_sequences(table, 64).items()
    expected = [
        (sequence_id, b"".join(part["ids"] for part in parts))
        for sequence_id, parts in sequences
    ]
    assembled_df = assemble_sequences(cluster.createDataFrame(table))
    assert_same_rows(assembled_df.select("sequence_id", "ids"), expected)


def test_packs_tied_lengths_tightly_and_preserves_extra_columns(cluster):
    chunks_df = create_df(
        cluster, [(n, 0, 1 if n % 3 else 8) for n in range(900)], PIECE_SCHEMA
    )
    extra_columns = {
        name: lit(name) for name in ("row", "rank", "lot", "first_rank", "offset")
    }
    packed = pack_chunks(chunks_df.withColumns(extra_columns), 16).toArrow()
    assert len(collect_and_validate_sequences(packed, 16)) == math.ceil(
        (600 + 300 * 8) / 16
    )
    assert set(packed["rank"].to_pylist()) == {"rank"}


def test_handles_empty_input_and_rejects_invalid_lengths(spark, vocabulary):
    assert (
        pack_chunks(tokenize_and_chunk(documents(spark, []), vocabulary, 2)).collect()
        == []
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_chunks(
            create_df(spark, [(1, 0, n) for n in (None, 0, 9, 8)], PIECE_SCHEMA), 8
        )


def test_plan_packs_every_document_with_little_padding(spark, data_root):
    rows = [
        (r["doc_id"], r["text"])
        for r in read_table_rows(data_root / "sf0.001", "documents")
    ]
    packed = plans.packed_pieces(spark, data_root / "sf0.001").toArrow()
    chunks = packed.select(["doc_id", "piece", "start", "length", "ids_crc32"])
    assert_same_rows(chunks, list(expected_pieces(rows, 1024, checksum)))
    assert (
        len(collect_and_validate_sequences(packed, 1024))
        <= 1.04 * sum(packed["length"].to_pylist()) / 1024
    )
