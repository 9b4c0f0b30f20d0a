import re
from collections import Counter
from functools import cache

from linemill.llm import plans
from linemill.llm.quality import QualityRules, apply_quality_rules, assess_quality
from tests import brute_force
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_are_intact,
    documents,
    generate_text,
)
from tests.support import assert_same_rows, read_table_rows

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
FOOTERS = [
    "Page 1 of 9 | all news, all day, for all of you",
    "PAGE 2 of 7 – All news all day  for all of you!",
]


def split_words(text) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def compute_text_metrics(text) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@cache
def word_pairs(text) -> frozenset:
    words = text.encode().lower().split()
    return frozenset(zip(words, words[1:])) or frozenset(words)


def count_duplicate_groups(texts) -> int:
    groups = []
    for bigrams in map(word_pairs, texts):
        similar_groups = [
            g
            for g in groups
            if any(5 * len(bigrams & other) >= 4 * len(bigrams | other) for other in g)
        ]
        groups = [g for g in groups if g not in similar_groups] + [
            {bigrams}.union(*similar_groups)
        ]
    return len(groups)


def expected_verdicts(rows, rules=QualityRules()):
    def iter_normalized_lines(text):
        for line_index, line in enumerate((text or "").split("\n")):
            if words := split_words(line):
                key = re.sub(r"[\W_]+", " ", re.sub("[0-9]", "0", line.lower())).strip()
                yield line_index, key, len(words)

    distinct_docs = {(host, text) for _, text, host in rows}
    occurrences = {
        ((host, key), text)
        for host, text in distinct_docs
        for _, key, _ in iter_normalized_lines(text)
    }
    doc_counts = {
        line: count_duplicate_groups(texts)
        for line, texts in brute_force.group_by_key(occurrences).items()
    }
    limit = rules.max_line_documents
    for doc_id, text, host in rows:
        removed = {
            line_index: n
            for line_index, key, n in iter_normalized_lines(text)
            if doc_counts[host, key] > limit
        }
        n_words, *_, n_repeat_words = metrics = compute_text_metrics(text)
        n_remaining = n_words - sum(removed.values())
        failed = n_words < 10 or 100 * n_repeat_words > 20 * n_words
        too_few_remaining = bool(removed) and (
            n_remaining < 10 or 100 * n_remaining < 20 * n_words
        )
        yield doc_id, *metrics, failed, not (
            failed or too_few_remaining
        ), too_few_remaining, n_remaining, list(removed)


def make_site_documents(host, first_id, num_pages):
    texts = (
        f"{generate_text(n, 15)}\n\n{FOOTERS[n % 2]}\n{generate_text(-n - 99, 3)}"
        for n in range(num_pages)
    )
    return [(first_id + n, text, host) for n, text in enumerate(texts)]


def make_near_duplicates(seed, count: int) -> list[str]:
    """Return a three-line text followed by `count - 1` copies, each with one word changed."""
    words = " \n".join(generate_text(f"{seed} {line}", 40) for line in range(3)).split(
        " "
    )
    edited = (
        [*words[:n], generate_text(f"edit {n}", 1), *words[n + 1 :]]
        for n in range(1, count)
    )
    return [" ".join(text) for text in (words, *edited)]


def test_edge_cases_and_thresholds_match_brute_force(cluster):
    five_gram = "a b c d e"
    rows = [
        *((doc_id, text, "odd") for doc_id, text in EDGE_CASE_DOCUMENTS),
        *make_site_documents("over the limit", 0, 6),
        *make_site_documents("at the limit", 10, 5),
        *make_site_documents(None, 20, 7),
        (30, f"{FOOTERS[0]}\nhardly anything else", None),
        (31, f"{five_gram} {generate_text(1, 40)} {five_gram}", "repeats"),
        (32, f"{five_gram} {generate_text(1, 39)} {five_gram}", "repeats"),
        (33, "x <#>\n \n \nx <#>\nX <#>\nx <#>\r\n" + "y " * 6, "repeats"),
        *((40 + n, generate_text("copied", 20), "copies") for n in range(30)),
    ]
    expected = list(expected_verdicts(rows))
    assert_same_rows(
        assess_quality(documents(cluster, rows, DOCUMENT_SCHEMA)), expected
    )
    is_kept, removed_lines = (
        {row[0]: row[column] for row in expected} for column in (7, 10)
    )
    assert [removed_lines[n] for n in (0, 10, 20, 40)] == [[2], [], [2], []]
    assert [is_kept[n] for n in (0, 30, 31, 32, 40)] == [True, False, True, False, True]


def test_removes_boilerplate_lines_regardless_of_host_size(spark):
    small_site = make_site_documents("small", 0, 6)
    large_site = make_site_documents("large", 10, 6)
    unrelated = [(None, generate_text(f"page {n}", 12), "large") for n in range(3500)]
    rejected = [(0, None, "small"), (0, FOOTERS[0], "small"), (10, FOOTERS[0], "large")]
    docs_df = documents(
        spark,
        [*small_site, small_site[0], *large_site, *unrelated, *rejected],
        DOCUMENT_SCHEMA,
    )
    result = apply_quality_rules(docs_df).toArrow()
    assert_extra_columns_are_intact(result)
    cleaned = [
        (n, text.replace(f"{FOOTERS[n % 2]}\n", ""), host)
        for n, text, host in small_site + large_site
    ]
    assert_same_rows(
        result.select(["doc_id", "text", "source"]), [*cleaned, cleaned[0], *unrelated]
    )


def test_unrelated_documents_do_not_affect_line_removal_or_filtering(spark):
    notice = generate_text("notice", 60)
    rows = [
        *make_site_documents("host", 0, 6),
        *(
            (10 + n, f"{generate_text(f'article {n}', 30)}\n{notice}", "host")
            for n in range(5)
        ),
        (20, f"{notice}\n{FOOTERS[0]}", "host"),
        *(
            (30 + n, text, "host")
            for n, text in enumerate(make_near_duplicates("story", 7))
        ),
    ]
    unrelated = [(100 + n, generate_text(f"page {n}", 12), "host") for n in range(4000)]
    baseline, with_unrelated = (
        assess_quality(documents(spark, input_rows, DOCUMENT_SCHEMA))
        .filter("doc_id < 100")
        .collect()
        for input_rows in (rows, rows + unrelated)
    )
    assert sorted(baseline) == sorted(with_unrelated)
    expected = (
        [(True, [2])] * 6 + [(True, [1])] * 5 + [(False, [0, 1])] + [(True, [])] * 7
    )
    assert [(row.kept, row.removed_lines) for row in sorted(baseline)] == expected


def test_near_duplicates_count_as_one_document(cluster):
    rows, expected = [], []
    for host, num_stories, removed_lines in ("at the limit", 5, []), (
        "over the limit",
        6,
        [3],
    ):
        for story in range(num_stories):
            for text in make_near_duplicates(story, 7 if story else 39):
                expected.append((len(rows), True, removed_lines))
                rows.append((len(rows), f"{text}\n{FOOTERS[0]}", host))
    quality_df = assess_quality(documents(cluster, rows, DOCUMENT_SCHEMA))
    assert_same_rows(quality_df.select("doc_id", "kept", "removed_lines"), expected)


def test_distinguishes_near_duplicates_from_templated_pages_at_exact_threshold(spark):
    rows = [
        (
            10 * size + n,
            f"{generate_text('template', size)}\n{generate_text(f'own {n}', 10)}",
            f"host {size}",
        )
        for size in (80, 81)
        for n in range(8)
    ]
    expected = list(expected_verdicts(rows))
    assert [row[7] for row in expected] == [False] * 8 + [True] * 8
    assert_same_rows(assess_quality(documents(spark, rows, DOCUMENT_SCHEMA)), expected)


def test_handles_empty_input(spark):
    assert assess_quality(documents(spark, [], DOCUMENT_SCHEMA)).collect() == []


def test_plan_matches_brute_force(spark, data_root):
    rows = read_table_rows(data_root / "sf0.01", "documents")
    expected = list(
        expected_verdicts([(r["doc_id"], r["text"], r["source"]) for r in rows])
    )
    assert_same_rows(plans.quality_verdicts(spark, data_root / "sf0.01"), expected)
