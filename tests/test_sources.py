import gzip
import os

import pyarrow as pa
import pytest
from pyarrow import fs

from linemill.sinks.restore import restore_files, restore_lines, restore_named_lines
from linemill.sources import small_files, text
from linemill.sources.inventory import list_files
from linemill.sources.replay import split_into_arrival_batches
from linemill.sources.tables import TABLE_SCHEMAS
from linemill.storage import task_files
from tests import brute_force
from tests.odd_rows import SMALL_FILES
from tests.support import (
    assert_same_rows,
    create_df,
    utc_timestamp,
    make_line_rows,
    create_lines_df,
    settings,
    write_files,
)


def expected_numbered_lines(files: dict[str, bytes]) -> list[tuple]:
    visible_files = brute_force.filter_hidden_files(
        [{"file_path": path} for path in files]
    )
    return [
        (file["file_path"], line_number, line)
        for file in visible_files
        for line_number, line in enumerate(
            brute_force.decode_lines(files[file["file_path"]]), 1
        )
    ]


def test_read_lines_handles_edge_case_files(spark, tmp_path):
    folder = write_files(tmp_path / "_a hidden 100% root", SMALL_FILES)
    expected = [(path, line) for path, _, line in expected_numbered_lines(SMALL_FILES)]
    assert_same_rows(
        text.read_lines(spark, folder).select("file_path", "line"), expected
    )


def test_read_lines_supports_single_file_glob_and_gzip(spark, tmp_path):
    write_files(
        tmp_path, {"a/x.txt": ["1"], "b/x.txt": ["2"], "b/y.gz": gzip.compress(b"3\n")}
    )
    for path, expected in [
        ("a/x.txt", [("x.txt", "1")]),
        ("*/x.txt", [("a/x.txt", "1"), ("b/x.txt", "2")]),
        ("b/y.gz", [("y.gz", "3")]),
    ]:
        lines_df = text.read_lines(spark, tmp_path / path)
        assert_same_rows(lines_df.select("file_path", "line"), expected)


def test_small_files_are_combined_into_partitions_by_size(spark, tmp_path):
    folder = write_files(tmp_path, {f"{n}.txt": ["a b c"] * 100 for n in range(200)})
    combined_df = small_files.read_small_files(spark, folder)
    assert combined_df.count() == 20_000
    assert (
        combined_df.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism + 1
    )
    assert combined_df.sparkSession is spark
    per_file_df = small_files.read_small_files(spark, folder, group_bytes=1000)
    assert per_file_df.rdd.getNumPartitions() == 200


def test_line_numbering_is_consistent_for_large_and_small_files(cluster, tmp_path):
    files = {
        **SMALL_FILES,
        "long": b"".join(b"%d\r\n" % (n * 7 % 50) for n in range(500)),
    }
    folder = write_files(
        tmp_path, {**files, "a.gz": gzip.compress(b"x\ny"), "_a=b/c": b"-" * 99}
    )
    expected = expected_numbered_lines({**files, "a.gz": b"x\ny"})
    with settings(cluster, {"spark.sql.files.maxPartitionBytes": "150"}):
        numbered_df = small_files.read_numbered_lines(
            cluster, folder, 25, decompress=True
        )
        assert_same_rows(numbered_df, expected)
        lines_df = small_files.read_small_files(cluster, folder, 25, decompress=True)
        assert_same_rows(
            lines_df.select("file_path", "line"), [row[::2] for row in expected]
        )


def test_gz_extension_alone_does_not_trigger_decompression_at_any_size(spark, tmp_path):
    files = {
        "small.gz": b"plain",
        "large.gz": b"plain\n" * 20,
        "packed.gz": gzip.compress(b"x"),
    }
    lines_df = small_files.read_numbered_lines(spark, write_files(tmp_path, files), 25)
    assert_same_rows(lines_df, expected_numbered_lines(files))


def test_large_directory_tree_is_split_into_multiple_scans(
    spark, tmp_path, monkeypatch
):
    files = {**SMALL_FILES, **{f"many/[{n}]*": b"%d\n" % n * n for n in range(30)}}
    original_scan, scan_sizes = small_files._scan, []
    monkeypatch.setattr(small_files, "FILES_PER_SCAN", 12)
    monkeypatch.setattr(
        small_files,
        "_scan",
        lambda *args: scan_sizes.append(len(args[1])) or original_scan(*args),
    )
    lines_df = small_files.read_small_files(spark, write_files(tmp_path, files), 70)
    assert_same_rows(
        lines_df.select("file_path", "line"),
        [row[::2] for row in expected_numbered_lines(files)],
    )
    assert max(scan_sizes) < 20


def test_order_file_name_is_configurable(spark, tmp_path):
    folder = write_files(tmp_path, {"x/sales.tsv": ["s"], "order.txt": ["o"]})
    tagged_df = text.read_tagged_lines(spark, folder, "sales").select(
        "file_name", "flag"
    )
    assert_same_rows(tagged_df, [("sales.tsv", "order"), ("order.txt", "pd")])


def test_inventory_lists_all_files_except_checksums(spark, tmp_path):
    files = {**SMALL_FILES, ".orphan.crc": b"12", "a:b": b"1"}
    folder = write_files(tmp_path, {**files, ".top.txt.crc": b"checksum"})
    (tmp_path / "no files").mkdir()
    for path in files:
        os.utime(tmp_path / path, (0, utc_timestamp(3).timestamp() + 0.9))
    expected = [
        (p, p.rpartition("/")[2], len(data), utc_timestamp(3))
        for p, data in files.items()
    ]
    assert_same_rows(list_files(spark, folder, paths_per_task=3), expected)
    expected_top_level = [row for row in expected if "/" not in row[0]]
    assert_same_rows(
        list_files(spark, folder, paths_per_task=1, recursive=False), expected_top_level
    )


def test_restore_files_preserves_content_and_modification_times(spark, tmp_path):
    rows = [(path, utc_timestamp(2), content) for path, content in SMALL_FILES.items()]
    root = tmp_path / "tree"
    restore_files(create_df(spark, rows, TABLE_SCHEMAS["small_files"]), str(root))
    restored_paths = [path for path in root.rglob("*") if path.is_file()]
    assert {
        str(path.relative_to(root)): path.read_bytes() for path in restored_paths
    } == SMALL_FILES
    assert {path.stat().st_mtime for path in restored_paths} == {
        utc_timestamp(2).timestamp()
    }


def test_restore_files_rejects_path_traversal(spark, tmp_path):
    files_df = create_df(
        spark, [("../outside", utc_timestamp(2), b"x")], TABLE_SCHEMAS["small_files"]
    )
    with pytest.raises(Exception, match="not a plain relative path"):
        restore_files(files_df, str(tmp_path / "tree"))


def test_restore_named_lines_preserves_order_across_partitions(cluster, tmp_path):
    first_lines = [f"\ufeff{n}" for n in range(100)]
    second_lines = ["", "z"]
    rows = (
        make_line_rows(second_lines, "pd.txt", 1)
        + make_line_rows(first_lines, "pd", 10)[::-1]
    )
    root = tmp_path / "tree"
    restore_named_lines(create_lines_df(cluster, rows), str(root))
    lines_df = text.with_line_id(text.read_lines(cluster, root)).orderBy(
        "file_path", "line_id"
    )
    assert [row.line for row in lines_df.collect()] == first_lines + second_lines
    assert len(list(root.iterdir())) > 1


def test_restore_lines_preserves_leading_byte_order_mark(spark, tmp_path):
    folder = restore_lines(
        create_lines_df(spark, make_line_rows(["\ufeffa"] * 20)), str(tmp_path / "x")
    )
    assert_same_rows(text.read_lines(spark, folder).select("line"), [("\ufeffa",)] * 20)


def test_batches_follow_arrival_times_with_skewed_data(spark):
    rows = (
        make_line_rows("a" * 50, day=1)
        + make_line_rows("b", day=2)
        + make_line_rows("c", day=9)
    )
    batches = split_into_arrival_batches(create_lines_df(spark, rows)).values()
    assert ["".join(row.line for row in batch.collect()) for batch in batches] == [
        "a" * 50,
        *"bc",
    ]


def test_walk_lists_entries_on_remote_filesystem(tmp_path, monkeypatch):
    write_files(tmp_path, {"root/a": b"1", "root/.a.crc": b"22", "root/sub/b": b"333"})
    remote_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    monkeypatch.setattr(task_files, "open_system", lambda _: (remote_fs, "root"))

    def list_entries(path):
        batches = task_files.walk(
            "remote:/root", 0, iter([pa.record_batch({"file_path": [path]})])
        )
        return pa.Table.from_batches(batches).drop_columns("modified_millis")

    assert_same_rows(list_entries(""), [("a", False, 1), ("sub", True, None)])
    assert_same_rows(list_entries("sub"), [("sub/b", False, 3)])


def test_write_files_raises_if_modification_times_cannot_be_preserved(
    tmp_path, monkeypatch
):
    remote_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    monkeypatch.setattr(task_files, "open_system", lambda _: (remote_fs, "root"))
    batches = [pa.record_batch({"path": ["a"], "micros": [0], "content": [b"1"]})]
    with pytest.raises(OSError, match="modification times"):
        list(task_files.write_files("remote:/root", iter(batches), keep_times=True))
    assert not list(tmp_path.iterdir())
    list(task_files.write_files("remote:/root", iter(batches)))
    assert (tmp_path / "root/a").read_bytes() == b"1"
