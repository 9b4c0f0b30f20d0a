import datetime as dt

import pytest

from linemill.incremental.catalog import ProductCatalog
from linemill.incremental.loads import FlowRecordTable, RequestTable
from linemill.incremental.traffic import DailyTotals, PhoneTotals
from linemill.incremental.words import WordCounts
from linemill.sources.small_files import read_files
from linemill.sources.tables import TABLE_SCHEMAS
from tests.odd_rows import ACCESS_LINES
from tests.support import (
    assert_same_rows,
    fail_on_read,
    make_flow_line,
    create_df,
    utc_timestamp,
    make_line_rows,
    create_lines_df,
    patch_to_fail_once,
    write_files,
)


def april_date(day):
    return dt.date(2024, 4, day)


def test_reloading_a_day_overwrites_only_that_partition(spark, tmp_path):
    table = FlowRecordTable(spark, tmp_path)
    initial_rows = make_line_rows(
        [make_flow_line("a", 1, 2), None], day=1
    ) + make_line_rows([make_flow_line("b", 3, 4)], first_id=3, day=2)
    table.load(create_lines_df(spark, initial_rows))
    table.load(create_lines_df(spark, make_line_rows(["cut"], first_id=4, day=2)))
    assert_same_rows(table.records(), [(1, april_date(1), "a", 1, 2, 3)])
    assert_same_rows(
        table.quarantine(),
        [
            (april_date(1), 2, "a.txt", "null_line", None),
            (april_date(2), 4, "a.txt", "too_few_fields", "cut"),
        ],
    )


def test_request_load_partitions_by_utc_date_and_quarantines_invalid_timestamps(
    spark, tmp_path
):
    table = RequestTable(spark, tmp_path)
    warning_line = "[warn] a b c d e f g h i j k"
    lines_df = create_lines_df(
        spark, make_line_rows([ACCESS_LINES[1], ACCESS_LINES[3], warning_line, "short"])
    )
    assert table.load(lines_df, "night-1")
    assert not table.load(lines_df, "night-1")
    dates_df = table.requests().select("line_id", "request_date")
    assert_same_rows(dates_df, [(1, april_date(30)), (2, dt.date(2024, 5, 1))])
    assert list(tmp_path.glob("*/kind=record/request_date=2024-05-01"))
    assert_same_rows(table.quarantine(), [(3, "a.txt", "bad_time", warning_line)])


def test_totals_merge_is_atomic_and_idempotent(spark, tmp_path):
    first_df = create_lines_df(
        spark, make_line_rows([make_flow_line("a", 1, 2), "bad"], day=1)
    )
    second_df = create_lines_df(
        spark,
        make_line_rows([make_flow_line("a", 10, 20), make_flow_line("", -1, 0)], day=2),
    )
    assert PhoneTotals(spark, tmp_path).merge(first_df, "1")
    with pytest.raises(Exception, match="stopped"):
        PhoneTotals(spark, tmp_path).merge(fail_on_read(second_df), "2")
    totals = PhoneTotals(spark, tmp_path)
    assert_same_rows(totals.read(), [("a", 1, 2, 3, 1, utc_timestamp(2))])
    assert totals.merge(second_df, "2")
    assert not totals.merge(first_df, "1")
    expected = [
        ("a", 11, 22, 33, 2, utc_timestamp(3)),
        ("", -1, 0, -1, 1, utc_timestamp(3)),
    ]
    assert_same_rows(totals.read(), expected)
    assert totals.merge(first_df, "3")
    assert_same_rows(
        totals.table.read_commit("3"), [("a", 12, 24, 36, 3, utc_timestamp(3))]
    )


def test_late_data_rewrites_only_affected_partitions(spark, tmp_path):
    totals = DailyTotals(spark, tmp_path)
    lines = [make_flow_line("a", 1, 0), make_flow_line("b", 2, 0)]
    totals.add(
        create_lines_df(
            spark, make_line_rows(lines, day=1) + make_line_rows(lines, day=2)
        ),
        "on-time",
    )
    late_df = create_lines_df(
        spark,
        make_line_rows([make_flow_line("a", 5, -5), make_flow_line("c", 4, 0)], day=2),
    )
    assert totals.add(late_df, "late")
    assert not totals.add(late_df, "late")
    assert [path.name for path in tmp_path.glob("*.late/log_date=*")] == [
        "log_date=2024-04-02"
    ]
    expected_changes = [(april_date(2), "a", 1, 1, 1), (april_date(2), "c", 1, None, 4)]
    assert_same_rows(totals.changes("late"), expected_changes)
    unchanged = [
        (april_date(day), *total) for day in (1, 2) for total in [("a", 1), ("b", 2)]
    ]
    assert_same_rows(totals.read(), [*unchanged, (april_date(2), "c", 4)])


def test_word_counts_recover_from_failure_and_process_each_path_once(
    spark, tmp_path, monkeypatch
):
    files = [
        ("a", utc_timestamp(5), b"x y"),
        ("b", utc_timestamp(6), b"x y"),
        ("late", utc_timestamp(1), b"y"),
    ]

    def create_files_df(num_files):
        return create_df(spark, files[:num_files], TABLE_SCHEMAS["small_files"])

    counts = WordCounts(spark, tmp_path)
    assert counts.update(create_files_df(1))
    patch_to_fail_once(monkeypatch, counts.counts, "upsert")
    with pytest.raises(RuntimeError, match="stopped"):
        counts.update(create_files_df(2))
    counts = WordCounts(spark, tmp_path)
    assert counts.update(create_files_df(3))
    paths_before_rerun = sorted(tmp_path.rglob("*"))
    assert not counts.update(create_files_df(3))
    assert sorted(tmp_path.rglob("*")) == paths_before_rerun
    assert_same_rows(
        counts.read(), [("x", 2, utc_timestamp(5)), ("y", 3, utc_timestamp(1))]
    )


def test_word_counts_ingest_new_files_from_directory(spark, tmp_path):
    counts = WordCounts(spark, tmp_path / "store")
    for files in [{"a": ["x"]}, {"new/b": ["x y"], "_c": ["x"]}]:
        counts.update(read_files(spark, write_files(tmp_path / "inbox", files)))
    assert_same_rows(counts.read().select("word", "cnt"), [("x", 2), ("y", 1)])


def test_out_of_order_feed_does_not_overwrite_newer_records(spark, tmp_path):
    catalog = ProductCatalog(spark, tmp_path)
    feeds = [
        ("start", "pd.txt", ["1\tpen", "2\tink"]),
        ("newer", "pd_2.txt", ["1\tquill", "2\tink"]),
        ("older", "pd_1.txt", ["1\tbiro", "3\tpad"]),
        ("older-again", "pd_1.txt", ["1\tbiro", "3\tpad"]),
    ]
    for batch_id, path, lines in feeds:
        catalog.merge(create_lines_df(spark, make_line_rows(lines, path)), batch_id)
    assert_same_rows(
        catalog.changes_since("start"),
        [
            ("1", "quill", "pd_2.txt", "updated"),
            ("2", "ink", "pd_2.txt", "unchanged"),
            ("3", "pad", "pd_1.txt", "inserted"),
        ],
    )
