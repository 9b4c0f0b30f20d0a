import random
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from linemill.llm import plans
from linemill.llm.decontamination import drop_contaminated, find_contamination
from linemill.llm.edit_search import (
    EditSearchConfig,
    find_closest_passage,
    find_matching_items,
    build_item_index,
)
from linemill.llm.words import hash_normalised_words
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_are_intact,
    documents,
    generate_text,
)
from tests.support import assert_same_rows, read_table_rows

ITEM_SCHEMA = "item_id bigint, text string"
QUESTION = generate_text("question", 20)
ANSWER = generate_text("answer", 40)
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (1, QUESTION),
    (None, ANSWER),
    (3, None),
    (4, "?!"),
    (5, "Forty-two"),
]


def edit_distance(a, b) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for i in range(num_edits):
        position, (num_deleted, num_inserted) = rng.randrange(len(words)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        words[position : position + num_deleted] = [f"edit{i}"] * num_inserted
    return " ".join(words)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.integers(1, 3), min_size=1, max_size=6),
    st.lists(st.integers(1, 3), max_size=9),
)
def test_closest_passage_matches_brute_force(item, text):
    distance, start, end = find_closest_passage(np.array(item), np.array(text))
    spans = [text[a:b] for b in range(len(text) + 1) for a in range(b + 1)]
    assert distance == min(edit_distance(item, span) for span in spans)
    assert distance == edit_distance(item, text[start:end])


def test_recall_meets_target_at_max_edit_distance():
    rng, config = random.Random(4), EditSearchConfig()
    items = [generate_text(f"item {n}", 7 + n % 70) for n in range(600)]
    passages = (
        apply_random_edits(item, config.max_edits(len(item.split())), rng)
        for item in items
    )
    texts = [
        f"{generate_text(n, n % 30)} {passage} {generate_text(-n, n % 7)}"
        for n, passage in enumerate(passages)
    ]
    index = build_item_index(config, *hash_normalised_words(pa.array(items)))
    matches = find_matching_items(
        config, index, *hash_normalised_words(pa.array(texts))
    )
    assert all(text_index == item_index for text_index, item_index in matches)
    assert len(matches) >= config.recall * len(items)


def test_edge_cases_and_edit_limit_with_multiple_item_blocks(cluster):
    words = QUESTION.split()
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, f"x “{', '.join(words).upper()}” y {QUESTION}"),
        (
            2,
            " ".join(
                ["x", *words[:5], "x", *words[6:10], *words[11:15], "x", *words[15:]]
            ),
        ),
        (
            3,
            " ".join(
                word if position % 5 != 2 else "x"
                for position, word in enumerate(words)
            ),
        ),
        (4, " ".join(words[:10])),
        (5, " ".join(words[10:])),
        (6, f"{LONG_TEXT} {ANSWER}"),
        *[(None, "it is forty two")] * 2,
    ]
    benchmark_df = documents(cluster, BENCHMARK_ITEMS, ITEM_SCHEMA)
    matches_df = find_contamination(
        documents(cluster, rows).coalesce(1), benchmark_df, block_bytes=3000
    )
    expected = [
        (1, 1, 20, 0, 1, 21),
        (2, 1, 20, 3, 1, 21),
        (6, None, 40, 0, 170_000, 170_040),
    ]
    assert_same_rows(matches_df, expected + [(None, 5, 2, 0, 2, 4)] * 2)


def test_drops_only_contaminated_rows(spark):
    clean_rows = [(1, generate_text(1, 30)), (2, None), (None, ""), (None, "")]
    documents_df = documents(spark, [*clean_rows, (1, QUESTION), (None, ANSWER)])
    result = drop_contaminated(
        documents_df, documents(spark, BENCHMARK_ITEMS, ITEM_SCHEMA)
    ).toArrow()
    assert_extra_columns_are_intact(result)
    assert_same_rows(result.select(["doc_id", "text"]), clean_rows)


def test_empty_corpus_or_benchmark_returns_no_matches(spark):
    assert (
        find_contamination(
            documents(spark, []), documents(spark, BENCHMARK_ITEMS, ITEM_SCHEMA)
        ).collect()
        == []
    )
    empty_benchmark_df = documents(spark, [], ITEM_SCHEMA)
    assert (
        find_contamination(
            documents(spark, [(1, QUESTION)]), empty_benchmark_df
        ).collect()
        == []
    )


def test_benchmark_leaks_finds_all_verbatim_matches(spark, data_root):
    def load_normalised_texts(table_name, id_column):
        rows = read_table_rows(data_root / "sf0.01", table_name)
        return {
            row[id_column]: re.sub(r"[\W_]+", " ", f" {row['text'].lower()} ")
            for row in rows
        }

    corpus = load_normalised_texts("documents", "doc_id")
    items = load_normalised_texts("benchmark", "item_id")
    verbatim_pairs = {
        (d, i)
        for d, text in corpus.items()
        for i, item in items.items()
        if item in text
    }
    matches = plans.benchmark_leaks(spark, data_root / "sf0.01").collect()
    assert (
        verbatim_pairs
        and {row[:2] for row in matches if row.distance == 0} == verbatim_pairs
    )
    for row in matches:
        passage = corpus[row.doc_id].split()[row.first_word : row.end_word]
        assert edit_distance(items[row.item_id].split(), passage) == row.distance
