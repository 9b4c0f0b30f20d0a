"""Test that each sketch estimate is within its stated error bound of the exact result."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from linemill.plans import traffic, words
from tests import brute_force
from tests.support import read_table_rows


@pytest.fixture(scope="module", params=["odd rows", "full sketches"])
def data_dir(request, tables, data_root):
    return tables if request.param == "odd rows" else str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def folder_words(data_dir):
    return brute_force.group_by_key(
        (row["file_path"].rpartition("/")[0], word)
        for row in read_table_rows(data_dir, "text_lines")
        for word in filter(None, (row["line"] or "").split(" "))
    )


@pytest.fixture(scope="module")
def records(data_dir):
    return brute_force.parse_flow_records(read_table_rows(data_dir, "flow_log"))


def distinct(values):
    return pytest.approx(len(set(values)), rel=0.05, abs=2)


def test_vocabulary_size(spark, data_dir, folder_words):
    groups = {("folder", folder): tokens for folder, tokens in folder_words.items()}
    groups["all", ""] = [word for tokens in folder_words.values() for word in tokens]
    expected = [
        (*key, len(tokens), distinct(tokens)) for key, tokens in sorted(groups.items())
    ]
    assert (
        sorted(map(tuple, words.approx_vocabulary_size(spark, data_dir).collect()))
        == expected
    )


def test_frequent_words(spark, data_dir, folder_words):
    counts = Counter(word for tokens in folder_words.values() for word in tokens)
    total = counts.total()
    estimates = words.approx_frequent_words(spark, data_dir).collect()
    assert {word for word, n in counts.items() if n >= total / 1000} <= {
        r.word for r in estimates
    }
    for word, estimate, word_total in estimates:
        assert word_total == total
        assert (
            counts[word] >= total / 2000
            and abs(estimate - counts[word]) <= total / 2000
        )


def test_flow_quantiles(spark, data_dir, records):
    flows = brute_force.group_by_key(
        (record["bucket"], record["flow"]) for record in records
    )
    estimates = traffic.approx_flow_quantiles(spark, data_dir).collect()
    assert sorted(row.bucket for row in estimates) == sorted(flows)
    for bucket, count, *quantiles in estimates:
        values = sorted(flows[bucket])
        assert count == len(values) and quantiles == sorted(quantiles)
        for probability, value in zip([0.5, 0.9, 0.99], quantiles):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_active_phones(spark, data_dir, records):
    daily_phones = brute_force.group_by_key(
        ((r["log_date"], r["bucket"]), r["phone"]) for r in records
    )
    expected = []
    for (date, bucket), phones in sorted(daily_phones.items()):
        week_keys = [
            key
            for key in daily_phones
            if key[1] == bucket and 0 <= (date - key[0]).days < 7
        ]
        week_phones = (phone for key in week_keys for phone in daily_phones[key])
        expected.append(
            (date, bucket, len(phones), distinct(phones), distinct(week_phones))
        )
    assert (
        sorted(map(tuple, traffic.approx_active_phones(spark, data_dir).collect()))
        == expected
    )
