import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc, lit, when

from linemill.operators.ordering import (
    Lead,
    GroupSum,
    RowNumber,
    Lag,
    RunningSum,
    with_window_columns,
    sort_globally,
    top_n_per_group,
    with_row_number,
)
from tests.brute_force import group_by_key
from tests.support import (
    assert_same_rows,
    create_df,
    max_partition_fraction,
    get_physical_plan,
)


@pytest.mark.parametrize("group_by", [[], ["team"]])
def test_window_columns_match_standard_window_semantics(cluster, group_by):
    rng = random.Random(1)
    teams = ["hot"] * 6 + [None, None, "", "a", "z"]
    rows = [(rng.choice(teams), key, rng.randint(-9, 9)) for key in range(400)]
    rows += [("single", -1, 3)]
    rng.shuffle(rows)
    windowed_df = with_window_columns(
        create_df(cluster, rows, "team string, key int, value bigint"),
        [desc("key")],
        group_by,
        pos=RowNumber(),
        so_far=RunningSum("value"),
        total=GroupSum("value"),
        before=Lag("value"),
        after=Lead("value"),
    )
    expected = []
    for group_rows in group_by_key(
        (row[0] if group_by else 0, row) for row in rows
    ).values():
        group_rows.sort(key=lambda row: -row[1])
        values = [row[2] for row in group_rows]
        window_values = zip(accumulate(values), [None, *values], [*values[1:], None])
        for pos, (row, (running_sum, lag, lead)) in enumerate(
            zip(group_rows, window_values), 1
        ):
            expected.append((*row, pos, running_sum, sum(values), lag, lead))
    assert_same_rows(windowed_df, expected)
    assert "SinglePartition" not in get_physical_plan(windowed_df)
    assert max_partition_fraction(windowed_df) < 0.15


def test_tied_rows_get_consecutive_row_numbers(cluster):
    df = cluster.range(0, 300, 1, 6).select(lit("same").alias("line"))
    numbered_df = with_row_number(df, ["line"], many_ties=True)
    assert_same_rows(numbered_df, [("same", pos) for pos in range(1, 301)])


def test_row_number_handles_empty_input(spark):
    assert with_row_number(spark.range(0), ["id"]).collect() == []


def test_sort_distributes_tied_keys_across_partitions(spark):
    key = when(col("id") % 2 == 0, 5000).otherwise(col("id")).alias("key")
    sorted_df = sort_globally(
        spark.range(0, 10_000, 1, 16).select(key), "key", many_ties=True
    )
    keys = sorted_df.toArrow()["key"].to_pylist()
    assert len(keys) == 10_000 and keys == sorted(keys)
    assert max_partition_fraction(sorted_df) < 0.2


def test_top_n_applies_partial_limit_before_shuffle(spark):
    df = spark.range(0, 100, 1, 4).withColumn("odd", col("id") % 2)
    top_df = top_n_per_group(df, ["odd"], [desc("id")], 2)
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)
    assert_same_rows(top_df, [(98, 0, 1), (96, 0, 2), (99, 1, 1), (97, 1, 2)])
