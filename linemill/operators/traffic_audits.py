"""Data quality checks for the traffic log: malformed lines, failed files and duplicates."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    explode,
    shiftright,
    struct,
    when,
    xxhash64,
)

from linemill.functions.numbers import checked_multiply, checked_sum
from linemill.operators.lookup import LookupTable, lookup_join
from linemill.operators.ordering import RowNumber, with_window_columns
from linemill.operators.traffic import (
    FLOW_COLUMNS,
    flow_records,
    flow_sums,
    parse_flow_lines,
)
from linemill.storage.workspace import checkpoint_reliably

COMMITTED, FAILED = "committed", "failed"


def find_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid lines with their rejection reason and line number within the file.

    Lines are parsed only once. Line numbers are computed from the ids alone, and only for files
    that contain a rejected line.
    """
    rejected = checkpoint_reliably(
        parse_flow_lines(lines)
        .filter(col("reason").isNotNull())
        .select("line_id", "file_path", "reason", "line")
    )
    line_ids = lines.select("file_path", "line_id")
    line_ids = lookup_join(
        line_ids, rejected.select("file_path").distinct(), "file_path", "left_semi"
    )
    line_numbers = with_window_columns(
        line_ids, ["line_id"], ["file_path"], line_no=RowNumber()
    )
    return rejected.join(line_numbers.drop("file_path"), "line_id").select(
        "line_id", "file_path", "line_no", "reason", "line"
    )


def sum_traffic_by_file_atomically(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sum traffic per file atomically: a malformed line fails its own file only.

    Returns the outcome of every file and the per-phone totals of the committed files.
    """
    is_malformed = col("reason") != "null_line"
    subtotals = checkpoint_reliably(
        parse_flow_lines(lines)
        .groupBy("file_path", "phone")
        .agg(
            *flow_sums(), F.min(when(is_malformed, col("line_id"))).alias("bad_line_id")
        )
    )
    is_committed = F.min("bad_line_id").isNull()
    outcomes = subtotals.groupBy("file_path").agg(
        when(is_committed, COMMITTED).otherwise(FAILED).alias("outcome"),
        F.min("bad_line_id").alias("first_bad_line_id"),
        when(is_committed, count("phone")).alias("phone_count"),
        when(is_committed, checked_sum("sum_flow")).alias("sum_flow"),
    )
    failed_files = outcomes.filter(col("outcome") == FAILED).select("file_path")
    totals = subtotals.filter(col("phone").isNotNull()).select(
        "file_path", *FLOW_COLUMNS
    )
    return outcomes, lookup_join(totals, failed_files, "file_path", "left_anti")


def sum_deduplicated_traffic(lines: DataFrame) -> DataFrame:
    """Sum traffic per phone over deduplicated lines, reporting the duplicates' count and traffic."""
    deduplicated = lines.groupBy("line").agg((count("*") - 1).alias("repeats"))
    return (
        flow_records(deduplicated)
        .groupBy("phone")
        .agg(
            *flow_sums(),
            F.sum("repeats").alias("repeat_count"),
            checked_sum(checked_multiply("sum_flow", "repeats")).alias("repeat_flow"),
        )
    )


def find_redelivered_files(
    lines: DataFrame, line_hash: Column | None = None
) -> DataFrame:
    """Find files that contain exactly the same lines as an earlier file, in any order.

    A fingerprint of aggregated line hashes identifies candidates without shuffling any lines.
    Only the candidates are then compared line by line, each against the earliest file with the
    same fingerprint. Files that differ are hash collisions, and the process is repeated to find
    duplicates among them.
    """
    lines = lines.filter(col("line").isNotNull())
    line_hash = xxhash64("line") if line_hash is None else line_hash
    fingerprints = checkpoint_reliably(
        lines.groupBy("file_path").agg(
            F.min("modified_at").alias("modified_at"),
            count("*").alias("line_count"),
            F.sum(shiftright(line_hash, 40)).alias("hash_sum"),
            bit_xor(line_hash).alias("hash_xor"),
        )
    )
    confirmed_dfs = []
    while True:
        candidates = checkpoint_reliably(_find_duplicate_candidates(fingerprints))
        false_positives = LookupTable(
            _find_false_positives(candidates, lines), "file_path"
        )
        confirmed_dfs.append(false_positives.join(candidates, "left_anti"))
        if false_positives.row_count < 2:
            duplicates = reduce(DataFrame.unionByName, confirmed_dfs)
            return duplicates.select("file_path", "original_path", "line_count")
        fingerprints = false_positives.join(candidates, "left_semi").drop(
            "original_path"
        )


def _find_duplicate_candidates(fingerprints: DataFrame) -> DataFrame:
    fingerprint_cols = ["line_count", "hash_sum", "hash_xor"]
    earliest_path = F.min(struct("modified_at", "file_path"))["file_path"]
    originals = (
        fingerprints.groupBy(fingerprint_cols)
        .agg(earliest_path.alias("original_path"), count("*").alias("files"))
        .filter(col("files") > 1)
        .drop("files")
    )
    matches = lookup_join(fingerprints, originals, fingerprint_cols, "inner")
    return matches.filter(col("file_path") != col("original_path"))


def _find_false_positives(candidates: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the candidates whose contents differ from their original.

    Both files have the same total line count, so a one-way check is enough: they match if each
    of the candidate's lines occurs equally often in the original.
    """
    paths = candidates.select(
        explode(array("file_path", "original_path")).alias("file_path")
    )
    line_counts = checkpoint_reliably(
        lookup_join(
            lines.select("file_path", "line"),
            paths.distinct(),
            "file_path",
            "left_semi",
        )
        .groupBy("file_path", "line")
        .count()
    )
    labelled = lookup_join(
        line_counts, candidates.select("file_path", "original_path"), "file_path"
    )
    original_lines = labelled.filter(col("original_path").isNull()).select(
        col("file_path").alias("original_path"), "line", "count"
    )
    candidate_lines = labelled.filter(col("original_path").isNotNull())
    unmatched = lookup_join(
        candidate_lines, original_lines, ["original_path", "line", "count"], "left_anti"
    )
    return unmatched.select("file_path").distinct()
