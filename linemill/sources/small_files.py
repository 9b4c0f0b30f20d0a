"""Readers for folders containing very many small text files.

For a small file, Spark's text reader spends more time on setup than on reading. This module reads
each small file whole and splits it into lines with a column expression, which is several times
faster. Large files in the same folder still use the text reader, which produces the same lines in
parallel.

Spark's readers also collect all file metadata on the driver. To avoid this, folders are listed on
the executors, and the listing remains a DataFrame that is partitioned into groups of small files.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    least,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from linemill.functions.numbers import floor_div
from linemill.functions.paths import is_hidden, strip_prefix
from linemill.functions.text import decode_file, split_lines
from linemill.operators.ordering import RowNumber, RunningSum, with_window_columns
from linemill.session import rebind_to_session, create_child_session
from linemill.sources.inventory import list_files
from linemill.sources.text import (
    LISTING_OPTIONS,
    scan_to_lines,
    scan_relative_path,
    with_line_id,
)
from linemill.storage import filesystem, task_files
from linemill.storage.workspace import new_temp_path, checkpoint_reliably

# Small files are read and rewritten in groups of up to this size.
SMALL_FILE_GROUP_BYTES = 20 * 1024 * 1024

# Approximate limit on files per scan, because Spark keeps a scan's file index on the driver.
FILES_PER_SCAN = 500_000

# Estimated cost of opening a file. Spark's 4 MiB default would fit only five files in a group.
_OPEN_COST_BYTES = 4096

# Hadoop's suffix for a file or folder that is still being uploaded. Spark's readers skip these.
_COPY_IN_PROGRESS_PATTERN = r"\._COPYING_(?:/|\z)"


class UnreadFilesError(OSError):
    """Raised when files in an inventory would be skipped, such as those still being copied."""


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the visible, non-empty files as (file_path, modified_at, byte_count, file_bytes).

    A file's content is read only if it is selected and the file passes any time and size filters.
    """
    scan_df = _scan(spark, str(path), "binaryFile")
    files_df = scan_df.select(
        scan_relative_path(spark, path), "modificationTime", "length", "content"
    )
    return _filter_hidden_files(
        files_df.toDF("file_path", "modified_at", "byte_count", "file_bytes")
    )


def filter_readable_files(inventory: DataFrame) -> DataFrame:
    """Filter an inventory to the files that jobs read, excluding hidden and empty files."""
    return _filter_hidden_files(inventory).filter(col("byte_count") > 0)


def explode_file_lines(files_df: DataFrame) -> DataFrame:
    """Explode the ``file_bytes`` of each non-hidden file into (line_no, line) rows."""
    exploded_lines = posexplode(split_lines(decode_file("file_bytes"))).alias(
        "line_no", "line"
    )
    return (
        _filter_hidden_files(files_df)
        .select("*", exploded_lines)
        .drop("file_bytes")
        .withColumn("line_no", col("line_no").cast("bigint") + 1)
    )


def decompress_files(files_df: DataFrame) -> DataFrame:
    """Decompress ``file_bytes`` for valid .gz, .bz2 and .deflate files; leave others unchanged."""
    decompress_udf = arrow_udf(task_files.inflate, "binary")
    is_compressed = col("file_path").rlike(task_files.COMPRESSED_NAME_PATTERN)
    decompressed_df = files_df.filter(is_compressed).withColumn(
        "file_bytes", decompress_udf("file_path", "file_bytes")
    )
    return files_df.filter(~is_compressed).union(decompressed_df)


def read_small_files(
    spark: SparkSession,
    path: str,
    group_bytes: int = SMALL_FILE_GROUP_BYTES,
    *,
    decompress: bool = False,
    inventory: DataFrame | None = None,
) -> DataFrame:
    """Like `read_lines`, with each task reading a group of files of up to ``group_bytes``.

    Files are decoded as is, regardless of extension, unless ``decompress`` is set. If the folder's
    ``inventory`` is given, raises `UnreadFilesError` instead of silently skipping a file.
    """
    reader = _FolderReader(spark, str(path), group_bytes, decompress, inventory)
    small_df, large_df = reader.read(lambda df: df)
    block_start = lit(0).cast("bigint").alias("block_start")
    small_df = small_df.select("file_path", "modified_at", block_start, "line")
    return small_df if large_df is None else small_df.unionByName(large_df)


def read_numbered_lines(
    spark: SparkSession,
    path: str,
    group_bytes: int = SMALL_FILE_GROUP_BYTES,
    *,
    decompress: bool = False,
) -> DataFrame:
    """Read (file_path, line_no, line), with lines numbered from 1 in each file.

    Small files are numbered as they are read, without a shuffle. Large files are split across
    tasks and numbered with a distributed sort.
    """

    def with_line_numbers(df: DataFrame) -> DataFrame:
        return with_window_columns(
            with_line_id(df), ["line_id"], ["file_path"], line_no=RowNumber()
        )

    small_df, large_df = _FolderReader(spark, str(path), group_bytes, decompress).read(
        with_line_numbers
    )
    small_df = small_df.select("file_path", "line_no", "line")
    return (
        small_df
        if large_df is None
        else small_df.unionByName(large_df.select(small_df.columns))
    )


@dataclass(frozen=True)
class _FolderReader:
    spark: SparkSession
    path: str
    group_bytes: int
    decompress: bool
    inventory: DataFrame | None = None

    def read(
        self, transform: Callable[[DataFrame], DataFrame]
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the numbered lines of the small files and the lines of the large files, if any.

        ``transform`` is applied to the large files' lines directly after each scan.
        """
        root = filesystem.get_base_folder(self.spark, self.path)
        files_df = self._listing(root).coalesce(
            self.spark.sparkContext.defaultParallelism
        )
        if self.inventory is not None:
            expected = filter_readable_files(self.inventory).count()
            actual = files_df.count()
            if actual != expected:
                raise UnreadFilesError(
                    f"{self.path} has {expected} files, but Spark reads {actual}"
                )

        # The text reader would decompress these by extension alone, and could not split them anyway.
        is_compressed = col("location").rlike(task_files.COMPRESSED_NAME_PATTERN)
        is_large = (col("byte_count") > self.group_bytes) & ~is_compressed
        small_df = self._read_small(root, files_df.filter(~is_large))
        return small_df, self._read_large(root, files_df.filter(is_large), transform)

    def _listing(self, root: str) -> DataFrame:
        """List the files to read, with their ``location`` under ``root``. Spark resolves globs."""
        if filesystem.is_folder(self.spark, self.path):
            files_df = list_files(self.spark, self.path, tick_millis=1, located=True)
            return filter_readable_files(files_df).filter(
                ~col("location").rlike(_COPY_IN_PROGRESS_PATTERN)
            )
        scan_conf = {"spark.sql.files.openCostInBytes": str(_OPEN_COST_BYTES)}
        files_df = _scan(
            create_child_session(self.spark, scan_conf), self.path, "binaryFile"
        ).select(
            scan_relative_path(self.spark, self.path),
            col("length").alias("byte_count"),
            col("modificationTime").alias("modified_at"),
            strip_prefix("path", root).alias("location"),
        )
        return checkpoint_reliably(
            rebind_to_session(self.spark, filter_readable_files(files_df))
        )

    def _read_small(self, root: str, files_df: DataFrame) -> DataFrame:
        files_df = files_df.select("file_path", "modified_at", "location", "byte_count")
        read_fn = partial(task_files.read_contents, root, decompress=self.decompress)
        contents_df = _partition_by_size(files_df, self.group_bytes).mapInArrow(
            read_fn, task_files.CONTENT_SCHEMA
        )
        return explode_file_lines(contents_df)

    def _read_large(
        self,
        root: str,
        files_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> DataFrame | None:
        """Read large files, staging batches in a temporary table if they need multiple scans."""

        def read_batch(paths: list[str]) -> DataFrame:
            return transform(scan_to_lines(_scan(self.spark, paths, "text"), self.path))

        num_batches = math.ceil(files_df.count() / FILES_PER_SCAN)
        batch_dfs = map(read_batch, _iter_path_batches(root, files_df, num_batches))
        if num_batches <= 1:
            return next(batch_dfs, None)
        staging_path = new_temp_path(self.spark, "large-file-lines")
        for batch_df in batch_dfs:
            batch_df.write.mode("append").parquet(staging_path)
        return self.spark.read.parquet(staging_path)


def _partition_by_size(files_df: DataFrame, group_bytes: int) -> DataFrame:
    """Bin-pack files into partitions of up to ``group_bytes``; a larger file gets its own.

    Files are sorted by descending weight and assigned to fixed-size bins by their starting offset
    in the running total. The bin size leaves headroom for the last file to overflow, and weights
    are capped so that a file takes at most one bin. Bins shrink if cores would otherwise be idle.
    """
    cost = col("byte_count") + min(_OPEN_COST_BYTES, group_bytes)
    total_cost, max_cost = (
        value or 0 for value in files_df.select(F.sum(cost), F.max(cost)).first()
    )
    cost_per_core = math.ceil(
        total_cost / files_df.sparkSession.sparkContext.defaultParallelism
    )
    bin_size = max(min(group_bytes - min(max_cost, group_bytes // 2), cost_per_core), 1)

    weighted_df = files_df.withColumn("weight", least(cost, lit(bin_size)))
    num_partitions = math.ceil(
        (weighted_df.select(F.sum("weight")).first()[0] or 1) / bin_size
    )
    cumulative_df = with_window_columns(
        weighted_df, [desc("weight"), "location"], end=RunningSum("weight")
    )
    partition_id = floor_div(col("end") - col("weight"), bin_size).cast("int")
    return cumulative_df.repartitionById(num_partitions, partition_id).select(
        files_df.columns
    )


def _iter_path_batches(
    root: str, files_df: DataFrame, count: int
) -> Iterator[list[str]]:
    for batch_index in range(count):
        batch_df = files_df.filter(
            pmod(xxhash64("location"), lit(count)) == batch_index
        )
        locations = batch_df.select("location").toArrow()["location"].to_pylist()
        yield [root + location for location in locations]


def _scan(spark: SparkSession, paths: str | list[str], file_format: str) -> DataFrame:
    """Scan a folder, a glob, or an explicit list of files without glob expansion."""
    reader = spark.read.format(file_format).options(**LISTING_OPTIONS)
    return reader.option("__globPaths__", isinstance(paths, str)).load(paths)


def _filter_hidden_files(df: DataFrame) -> DataFrame:
    return df.filter(~is_hidden("file_path"))
