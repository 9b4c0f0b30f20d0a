"""Test reports on small synthetic inputs against hand-computed results."""

import datetime as dt
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from linemill.plans import files, logs, orders, traffic, words
from tests.support import (
    assert_same_rows,
    make_flow_line,
    utc_timestamp,
    make_line_rows,
)

MIB = 1024 * 1024


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a plan on tables given as lists of rows."""

    def run_plan(plan, **tables):
        for name, rows in tables.items():
            pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{name}.parquet")
        return plan(spark, str(tmp_path))

    return run_plan


def days(phone: str, flow_by_day: dict[int, int]) -> list[dict]:
    return [
        make_line_rows([make_flow_line(phone, total - 1, 1)], day=day)[0]
        for day, total in flow_by_day.items()
    ]


def april_date(day: int) -> dt.date:
    return dt.date(2024, 4, 1) + dt.timedelta(day - 1)


def make_listing_rows(day: int, file_sizes: dict) -> list[dict]:
    timestamps = {"listed_at": utc_timestamp(day), "modified_at": utc_timestamp(1)}
    return [
        {"file_path": path, "byte_count": size, **timestamps}
        for path, size in file_sizes.items()
    ]


def test_anomaly_requires_over_ten_times_lower_median_and_at_least_seven_days(report):
    log_rows = days("a", dict(enumerate([1, 2, 3, 4, 5, 6, 40, 41], 1)))
    log_rows += days("six days", dict(enumerate([1, 1, 1, 1, 1, 99], 1)))
    log_rows += days("idle", dict(enumerate([0, 0, 0, 0, 0, 0, 99], 1)))
    assert_same_rows(
        report(traffic.flow_unusual_days, flow_log=log_rows),
        [("a", april_date(8), 41, 4, 8)],
    )


def test_running_totals_use_seven_calendar_day_window_and_monthly_reset(report):
    log_rows = days("a", {24: 1, 25: 10, 30: 100, 31: 1000})
    expected = [
        ("a", april_date(24), 1, 1, 1),
        ("a", april_date(25), 10, 11, 11),
        ("a", april_date(30), 100, 111, 111),
        ("a", dt.date(2024, 5, 1), 1000, 1110, 1000),
    ]
    assert_same_rows(report(traffic.flow_running_totals, flow_log=log_rows), expected)


def test_prefixes_roll_up_to_buckets_and_grand_total(report):
    flows = [
        ("1361", 1, 2),
        ("1361", 1, 2),
        ("1362", 10, 0),
        ("1500", 100, 0),
        ("13", 0, 1000),
    ]
    expected = [
        ("prefix", "136", 2, 3, 12, 4, 16),
        ("prefix", "150", 1, 1, 100, 0, 100),
        ("prefix", "13", 1, 1, 0, 1000, 1000),
        ("bucket", "0", 2, 3, 12, 4, 16),
        ("bucket", "4", 2, 2, 100, 1000, 1100),
        ("all", "", 4, 5, 112, 1004, 1116),
    ]
    log_rows = make_line_rows([make_flow_line(*flow) for flow in flows])
    assert_same_rows(report(traffic.flow_prefix_rollup, flow_log=log_rows), expected)


def test_domain_is_parsed_only_from_seven_field_records(report):
    lines = ["1 a ip É.Com 1 2 200", "2 a ip É.COM 10 20 0200", "3 b ip 5 5 404"]
    log_rows = make_line_rows([line.replace(" ", "\t") for line in lines])
    expected = [("É.com", 2, 1, 1, 11, 22, 33), ("", 1, 1, 1, 5, 5, 10)]
    assert_same_rows(report(traffic.flow_domain_totals, flow_log=log_rows), expected)


def test_session_gap_of_30_minutes_is_inclusive_across_time_zones(report):
    request_times = {
        "/c": "11:00:01 +0000",
        "/a": "10:00:00 +0000",
        "/b": "05:30:00 -0500",
    }
    line_template = 'ip - - [05/Apr/2024:{}] "GET {} HTTP/1.1" 200 5 "-" "Agent"'
    log_rows = make_line_rows(
        [line_template.format(time, page) for page, time in request_times.items()]
    )
    start, end, next_start = (
        utc_timestamp(5, 10) + dt.timedelta(seconds=s) for s in (0, 1800, 3601)
    )
    expected = [
        ("ip", start, end, 2, "/a", "/b"),
        ("ip", next_start, next_start, 1, "/c", "/c"),
    ]
    assert_same_rows(report(logs.access_sessions, access_log=log_rows), expected)


def test_listing_changes_compare_consecutive_snapshots(report):
    rows = make_listing_rows(1, {"/back": 1, "/unknown": None, "/same": 5}) * 2
    rows += make_listing_rows(8, {"/unknown": None, "/same": 5})
    rows += make_listing_rows(15, {"/back": 1, "/unknown": 0, "/same": 5})
    expected = [
        ("/back", utc_timestamp(8), "removed", 1, None),
        ("/back", utc_timestamp(15), "added", None, 1),
        ("/unknown", utc_timestamp(15), "changed", None, 0),
    ]
    assert_same_rows(report(files.listing_changes, file_listing=rows), expected)


def test_hotspots_include_only_folders_where_compaction_reduces_file_count(report):
    file_sizes = {
        "/a/1": 0,
        "/a/2": 15 * MIB,
        "/a/3": 6 * MIB,
        "/a/4": 20 * MIB,
        "/a/5": None,
    }
    file_sizes |= {"/a/b/1": 15 * MIB, "/a/b/2": 15 * MIB}
    rows = make_listing_rows(8, file_sizes) * 2 + make_listing_rows(
        1, {"/old/1": 1, "/old/2": 1}
    )
    result_df = report(files.small_file_hotspots, file_listing=rows)
    assert_same_rows(result_df, [("/a", 5, 3, 21 * MIB, 1)])


def test_reverting_to_previous_name_creates_new_version(report):
    result_df = report(
        orders.product_name_history,
        product_lines=make_line_rows(["1\tpen", "1\tpen"], "pd"),
        product_feeds=make_line_rows(["1\tpen"], "pd_2")
        + make_line_rows(["1\tquill"], "pd_1", 2),
    )
    expected = [
        ("pen", 2, "pd", "pd_1"),
        ("quill", 1, "pd_1", "pd_2"),
        ("pen", 1, "pd_2", None),
    ]
    assert_same_rows(
        result_df, [("1", version, *row) for version, row in enumerate(expected, 1)]
    )


def test_audit_suggests_smallest_padding_variant_for_unmatched_pid(report):
    result_df = report(
        orders.join_coverage_audit,
        order_lines=make_line_rows(
            ["A\t 7\t1", "B\t 7\t1", "C\t8\t1", "D\t07\t1", "E\t007\tx"]
        ),
        product_lines=make_line_rows(["07\tpen"]),
        product_feeds=make_line_rows(["007\tink", "007\tink"]),
    )
    unmatched_rows = [(" 7", "no_product", 2, "007"), ("8", "no_product", 1, None)]
    assert_same_rows(result_df, [*unmatched_rows, ("007", "never_ordered", 2, None)])


def test_reconciliation_prioritizes_bad_amount_then_name_then_amount_format(report):
    result_df = report(
        orders.join_modes_reconciliation,
        order_lines=make_line_rows(
            ["A\t1\t2147483648", "B\t1\t007", "C\t9\t+2", "D\t9\t-2"]
        ),
        product_lines=make_line_rows(["1\tpen"], "pd"),
        product_feeds=make_line_rows(["1\tquill"], "pd_1"),
    )
    expected = [
        (1, "bad_amount", "pen", "quill", "2147483648"),
        (2, "name", "pen", "quill", "007"),
        (3, "amount_text", None, None, "+2"),
    ]
    assert_same_rows(result_df, expected)


def test_host_counts_expose_false_positives_and_case_mismatches(report):
    lines = ["http://example.org/a"] * 2 + ["example.org:80", "HTTP://Example.org", ""]
    log_rows = make_line_rows([*lines, "http://a.test?to=http://example.org", None])
    expected_target = [("target", "example.org", 3, 2), ("target", "a.test", 1, 1)]
    expected_other = [("other", "example.org", 1, 1), ("other", "", 1, 1)]
    assert_same_rows(
        report(logs.routed_host_counts, url_log=log_rows),
        expected_target + expected_other,
    )


def test_index_is_sorted_by_word_across_part_files(cluster, report):
    vocabulary = [f"{n * 37 % 200}" for n in range(200)] + ["\uff5e", "\U0001f600"]
    index_df = report(words.word_file_index, text_lines=make_line_rows(vocabulary))
    part_files = sorted(Path(urlparse(uri).path) for uri in index_df.inputFiles())
    stored_words = [
        word
        for part_file in part_files
        for word in pq.read_table(part_file)["word"].to_pylist()
    ]
    assert len(part_files) > 1 and stored_words == sorted(vocabulary)


@pytest.mark.parametrize(
    "plan",
    [
        logs.log_routing_job,
        logs.sink_routed_logs,
        logs.stream_log_routing,
        logs.log_cleaning_job,
        logs.log_clean_and_route,
    ],
)
def test_leading_bom_character_is_preserved_in_every_output(report, plan):
    lines = [
        f"\ufeff{prefix}{' x' * 11}"
        for prefix in ("example.org", "other", "\ufeffother")
    ] * 2
    result_df = report(
        plan, url_log=make_line_rows(lines), access_log=make_line_rows(lines)
    )
    assert_same_rows(result_df.select("line"), zip(lines))
