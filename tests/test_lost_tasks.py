"""Test that results are unaffected when every task fails midway through its first attempt."""

from pyspark import TaskContext
from pyspark.sql.functions import col, when

from linemill.operators.lookup import salted_join
from linemill.operators.ordering import with_row_number
from linemill.sinks.text import write_text
from tests.support import assert_same_rows, read_output_lines

NUM_ROWS = 6000
EXPECTED_KEYS = sorted(
    0 if row_id % 3 == 0 else row_id % 100 for row_id in range(NUM_ROWS)
)


def create_flaky_keys_df(spark):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch.slice(0, len(batch) // 2)
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("lost")
            yield batch.slice(len(batch) // 2)

    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 100).alias("key")
    return (
        spark.range(0, NUM_ROWS, 1, 4)
        .select(key)
        .mapInArrow(fail_first_attempt, "key bigint")
    )


def test_rows_are_written_exactly_once_after_retry(spark, tmp_path):
    write_text(create_flaky_keys_df(spark), tmp_path / "plain", ["key"])
    assert sorted(map(int, read_output_lines(tmp_path / "plain"))) == EXPECTED_KEYS
    sort_options = {"order_by": ["key"], "many_ties": True}
    write_text(
        create_flaky_keys_df(spark), tmp_path / "sorted", ["key"], **sort_options
    )
    assert list(map(int, read_output_lines(tmp_path / "sorted"))) == EXPECTED_KEYS


def test_row_numbers_have_no_gaps_after_retry(spark):
    numbered_df = with_row_number(create_flaky_keys_df(spark), ["key"], many_ties=True)
    assert_same_rows(
        numbered_df, [(key, pos) for pos, key in enumerate(EXPECTED_KEYS, 1)]
    )


def test_salted_join_emits_rows_exactly_once_after_retry(spark):
    joined_df = salted_join(
        create_flaky_keys_df(spark), spark.range(50).toDF("key"), ["key"], "inner"
    )
    assert_same_rows(joined_df, [(key,) for key in EXPECTED_KEYS if key < 50])
