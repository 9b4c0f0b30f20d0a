"""Check Spark's physical plans for inefficiencies that would go unnoticed on small test data."""

import re

import pytest

from linemill.jobs import orders as order_jobs
from linemill.operators.traffic import flow_records
from linemill.operators.traffic_reports import get_top_records_per_phone
from linemill.plans import logs, orders, traffic, words
from tests.support import (
    make_flow_line,
    make_line_rows,
    create_lines_df,
    get_physical_plan,
    write_files,
)


def count_shuffles(physical_plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", physical_plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("plan", "expected"),
    [
        (words.tokenize_words, 0),
        (traffic.parse_flow_records, 0),
        (logs.filter_min_fields, 0),
        (logs.route_by_substring, 0),
        (orders.join_broadcast_lookup, 0),
        (orders.union_tagged, 0),
        (words.word_count, 1),
        (words.document_word_count, 1),
        (traffic.flow_totals, 1),
        (orders.order_summaries, 1),
        (traffic.flow_running_totals, 2),
        (traffic.flow_unusual_days, 2),
        (logs.access_sessions, 2),
    ],
)
def test_plan_has_expected_shuffles_and_no_slow_operators(
    spark, tables, plan, expected
):
    physical_plan = get_physical_plan(plan(spark, tables))
    assert count_shuffles(physical_plan) == expected
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop|SinglePartition", physical_plan
    )


def test_flow_totals_use_column_pruning_single_split_and_partial_aggregation(
    spark, tables
):
    physical_plan = get_physical_plan(traffic.flow_totals(spark, tables))
    assert "ReadSchema: struct<line:string>" in physical_plan
    assert physical_plan.count("split(line") == 1
    assert "partial_try_sum" in physical_plan


def test_shuffle_and_broadcast_joins_use_expected_strategies(spark, tables):
    assert "SortMergeJoin" in get_physical_plan(
        orders.join_shuffle_lookup(spark, tables)
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        orders.join_broadcast_lookup(spark, tables)
    )


def with_row_counter(df, accumulator):
    """Return the same rows, incrementing the accumulator for each row read."""

    def count_rows(batches):
        for batch in batches:
            accumulator.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema)


@pytest.mark.parametrize("lookup", [False, True])
def test_join_job_and_result_scan_orders_once(spark, tmp_path, monkeypatch, lookup):
    rows_read = spark.sparkContext.accumulator(0)
    original_parse = order_jobs.parse_order_lines
    monkeypatch.setattr(
        order_jobs,
        "parse_order_lines",
        lambda lines_df, **kwargs: original_parse(
            with_row_counter(lines_df, rows_read), **kwargs
        ),
    )
    source = write_files(
        tmp_path / "in", {"order": ["A\t1\t1", "bad"] * 5, "pd": ["1\tpen"]}
    )
    options = {"lookup": True, "product_file": f"{source}/pd"} if lookup else {}
    joined_df = order_jobs.join_orders(
        spark, source + "/order" * lookup, f"{tmp_path}/out", **options
    )
    assert (len(joined_df.collect()), rows_read.value) == (5, 10)


def test_top_records_and_totals_share_single_scan(spark):
    rows_read = spark.sparkContext.accumulator(0)
    lines_df = create_lines_df(
        spark, make_line_rows([make_flow_line("a", up, 0) for up in range(10)])
    )
    top_df = get_top_records_per_phone(
        flow_records(with_row_counter(lines_df, rows_read))
    )
    assert (len(top_df.collect()), rows_read.value) == (3, 10)
