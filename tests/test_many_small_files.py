"""Test that many small files are read without collecting the file listing on the driver."""

import os
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, spark_partition_id

from linemill.plans import files, words
from linemill.sources.small_files import read_numbered_lines, read_small_files
from linemill.sources.tables import TABLE_SCHEMAS
from linemill.sources.text import read_lines
from tests.odd_rows import SMALL_FILES
from tests.support import assert_same_rows, create_df, utc_timestamp, write_files

PATHS = [f"inbox/user{n % 40}/note{n}.txt" for n in range(3000)]


@pytest.fixture(scope="module")
def wide_tree(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("wide-tree")
    rows = [(path, utc_timestamp(2), f"note on\n{path}".encode()) for path in PATHS]
    create_df(spark, rows, TABLE_SCHEMAS["small_files"]).write.parquet(
        f"{data_dir}/small_files.parquet"
    )
    return str(data_dir)


@contextmanager
def little_room_for_results(spark):
    """Lower the driver's max result size so any stage returning as much as Spark's file listing fails."""
    conf = spark.sparkContext._conf
    key = "spark.driver.maxResultSize"
    original_limit = conf.get(key, "1g")
    conf.set(key, "600k")
    try:
        yield
    finally:
        conf.set(key, original_limit)


def test_loading_lines_does_not_collect_file_listing(spark, wide_tree):
    with little_room_for_results(spark):
        lines_df = files.text_files_to_lines(spark, wide_tree)
    expected = [
        (path, *line) for path in PATHS for line in enumerate(["note on", path], 1)
    ]
    assert_same_rows(lines_df, expected)


def test_scan_does_not_collect_file_listing(spark, wide_tree):
    with little_room_for_results(spark):
        lines_df = files.scan_small_files(spark, wide_tree).checkpoint()
    assert_same_rows(
        lines_df, [(path, line) for path in PATHS for line in ["note on", path]]
    )


def test_word_count_does_not_collect_file_listing(spark, wide_tree):
    with little_room_for_results(spark):
        counts_df = words.small_files_word_count_job(spark, wide_tree)
    expected = sorted(
        [("note", len(PATHS)), ("on", len(PATHS)), *((path, 1) for path in PATHS)]
    )
    assert_same_rows(
        counts_df, [(*count, pos) for pos, count in enumerate(expected, 1)]
    )


def test_uneven_files_are_packed_within_partition_size_limit(spark, tmp_path):
    file_sizes = [
        50_000,
        49_999,
        30_000,
        25_001,
        25_000,
        20_900,
        *range(1, 20_000, 400),
    ]
    input_dir = write_files(
        tmp_path, {f"{n}.txt": b"x" * size for n, size in enumerate(file_sizes)}
    )
    lines_df = read_numbered_lines(spark, input_dir, 50_000).withColumn(
        "task", spark_partition_id()
    )
    partition_sizes = [
        row[1] for row in lines_df.groupBy("task").agg(F.sum(length("line"))).collect()
    ]
    assert sum(partition_sizes) == sum(file_sizes)
    assert max(partition_sizes) <= 50_000
    assert len(partition_sizes) < len(file_sizes)


@pytest.mark.parametrize("part", ["", "top.txt", "[ot]*", "empty"])
def test_files_and_modification_times_match_text_reader(spark, tmp_path, part):
    root = tmp_path / "_a hidden 100% root"
    write_files(root, {**SMALL_FILES, "a._COPYING_": b"half", "b._COPYING_/c": b"half"})
    os.utime(root / "top.txt", (0, utc_timestamp(3).timestamp() + 0.25))
    expected = read_lines(spark, root / part).collect()
    assert sorted(read_small_files(spark, root / part).collect()) == sorted(expected)
