from pyspark.sql.functions import lit

from linemill.operators.traffic_audits import (
    find_redelivered_files,
    sum_traffic_by_file_atomically,
)
from tests.support import (
    assert_same_rows,
    make_flow_line,
    make_line_rows,
    create_lines_df,
)


def test_duplicate_file_detection_is_exact_despite_hash_collisions(spark):
    files = {"1": "aab", "2": "abb", "3": "aba", "4": "bab", "5": "abc"}
    rows = [
        row
        for name, lines in files.items()
        for row in make_line_rows(lines, name, day=int(name))
    ]
    duplicates_df = find_redelivered_files(
        create_lines_df(spark, rows), line_hash=lit(0).cast("bigint")
    )
    assert_same_rows(duplicates_df, [("3", "1", 3), ("4", "2", 3)])


def test_failed_file_is_excluded_from_totals(spark):
    valid_line = make_flow_line("a", 1, 2)
    rows = make_line_rows([valid_line, None, valid_line], "good") + make_line_rows(
        [valid_line, "", "x"], "bad", 10
    )
    outcomes_df, totals_df = sum_traffic_by_file_atomically(
        create_lines_df(spark, rows)
    )
    expected = [("good", "committed", None, 1, 6), ("bad", "failed", 11, None, None)]
    assert_same_rows(outcomes_df, expected)
    assert_same_rows(totals_df, [("good", "a", 2, 4, 6)])
