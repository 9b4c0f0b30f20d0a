"""Restore archived tables to folders of files so that file-based jobs can be rerun on them."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    lpad,
    spark_partition_id,
    unix_micros,
    when,
)

from linemill.functions.columns import with_pushdown_barrier
from linemill.functions.text import BYTE_ORDER_MARK
from linemill.operators.ordering import index_in_partition
from linemill.session import get_shuffle_partitions
from linemill.sinks.text import write_text
from linemill.sources.text import ESCAPED_NAMES_MARKER
from linemill.storage import filesystem, task_files


def restore_lines(lines: DataFrame, folder: str) -> str:
    """Write a line table as text files, for jobs that ignore file names and line order.

    Null lines are dropped because a text file cannot represent them. Readers strip a leading BOM
    (U+FEFF), so a first line that starts with one is prefixed with another. Returns ``folder``.
    """
    line = col("line")
    needs_bom = (index_in_partition() == 0) & line.startswith(BYTE_ORDER_MARK)
    escaped_line = when(needs_bom, concat(lit(BYTE_ORDER_MARK), line)).otherwise(line)
    # The barrier stops Spark from indexing in-memory rows before it partitions them.
    lines = lines.filter(line.isNotNull()).select(with_pushdown_barrier(line=line))
    write_text(lines.withColumn("line", escaped_line), folder, ["line"])
    return folder


def restore_named_lines(lines: DataFrame, folder: str) -> str:
    """Write a line table as text files, preserving file names and line order. Returns ``folder``.

    The table is range-partitioned and sorted by path and line ID, and each partition writes its
    files under ``slice-NNNNNNN/``. This spreads a huge file across tasks, while reading the
    restored files in path order still reproduces the table's order. Names are escaped so that
    every archived file is read, including those that Spark would treat as hidden.
    """
    sort_keys = ["file_path", "line_id"]
    partitioned_df = lines.filter(col("line").isNotNull()).repartitionByRange(
        *sort_keys
    )
    partition_id = lpad(spark_partition_id().cast("string"), 7, "0")
    path = concat(lit("slice-"), partition_id, lit("/"), "file_path")
    content = concat("line", lit("\n")).cast("binary")
    sorted_df = partitioned_df.sortWithinPartitions(sort_keys)
    return _write_tree(sorted_df, folder, path, content, as_text=True, escape=True)


def restore_files(files: DataFrame, folder: str) -> str:
    """Write each row of a file table as a file, preserving its name, content and modification time.

    Fails on file systems that do not support setting modification times. Returns ``folder``.
    """
    return _write_files(files, folder, keep_times=True)


def restore_contents(files: DataFrame, folder: str) -> str:
    """Like `restore_files`, but works on any file system, for jobs that ignore modification times.

    Names that Spark would treat as hidden or compressed are escaped; the readers unescape them.
    """
    return _write_files(files, folder, escape=True)


def _write_files(files: DataFrame, folder: str, **options: bool) -> str:
    """Write one file per row, repartitioning evenly first because file creation dominates cost."""
    files = files.repartition(get_shuffle_partitions(files.sparkSession), "file_path")
    return _write_tree(files, folder, col("file_path"), col("file_bytes"), **options)


def _write_tree(
    df: DataFrame, folder: str, path: Column, content: Column, **options
) -> str:
    spark = df.sparkSession
    filesystem.raise_if_exists(spark, folder)
    filesystem.make_folder(spark, folder)
    if options.get("escape"):
        filesystem.write_small_file(spark, f"{folder}/{ESCAPED_NAMES_MARKER}")
    write_fn = partial(
        task_files.write_files, filesystem.qualify_path(spark, folder), **options
    )
    chunks_df = df.select(
        path.alias("path"),
        unix_micros("modified_at").alias("micros"),
        content.alias("content"),
    )
    chunks_df.mapInArrow(write_fn, "file_count bigint").write.format("noop").mode(
        "append"
    ).save()
    return folder
