"""Test plans that decode raw files against a Python reference, since SQL cannot express them."""

from collections import Counter

import pytest

from linemill.plans import files, words
from tests import brute_force
from tests.support import assert_same_rows, read_table_rows


@pytest.fixture(scope="module")
def readable(tables):
    rows = brute_force.filter_hidden_files(read_table_rows(tables, "small_files"))
    return [
        {**row, "lines": brute_force.decode_lines(row["file_bytes"])} for row in rows
    ]


@pytest.fixture(scope="module")
def sightings(readable):
    return [
        (word, file["modified_at"])
        for file in readable
        for line in file["lines"]
        for word in brute_force.fields(line, " ")
    ]


def test_decoded_lines_match_reference(spark, tables, readable):
    numbered_lines = [
        (f["file_path"], n, line)
        for f in readable
        for n, line in enumerate(f["lines"], 1)
    ]
    assert_same_rows(files.text_files_to_lines(spark, tables), numbered_lines)
    assert_same_rows(
        files.scan_small_files(spark, tables), [row[::2] for row in numbered_lines]
    )


def test_word_counts_decompress_only_files_with_compressed_content(
    spark, tables, readable
):
    compressed_files = {
        "in/packed.gz": "gzip",
        "in/packed.bz2": "bzip2",
        "in/packed.deflate": "deflated",
    }
    lines = [
        line
        for file in readable
        if file["file_path"] not in compressed_files
        for line in file["lines"]
    ]
    lines += [f"{word} words" for word in compressed_files.values()]
    counts = sorted(
        Counter(w for line in lines for w in brute_force.fields(line, " ")).items()
    )
    assert_same_rows(words.word_count_small_files(spark, tables), counts)
    numbered_counts = [(*count, pos) for pos, count in enumerate(counts, 1)]
    assert_same_rows(words.small_files_word_count_job(spark, tables), numbered_counts)


def test_incremental_word_counts(spark, tables, sightings):
    expected = [
        (w, len(timestamps), min(timestamps))
        for w, timestamps in brute_force.group_by_key(sightings).items()
    ]
    assert_same_rows(words.word_count_incremental(spark, tables), expected)


def test_compaction(spark, tables, readable):
    expected = []
    files_by_folder = brute_force.group_by_key(
        (f["file_path"].rpartition("/")[0], f) for f in readable
    )
    for folder, folder_files in files_by_folder.items():
        line_sizes = [
            len(line.encode()) + 1 for file in folder_files for line in file["lines"]
        ]
        expected.append(
            (
                folder,
                len(folder_files),
                len(line_sizes),
                sum(line_sizes),
                min(len(line_sizes), 1),
            )
        )
    assert_same_rows(files.small_files_compaction(spark, tables), expected)
