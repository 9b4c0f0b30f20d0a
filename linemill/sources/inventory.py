"""Distributed recursive file listing that runs on the executors instead of the driver."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_millis

from linemill.functions.numbers import floor_div
from linemill.functions.paths import base_name
from linemill.session import get_shuffle_partitions
from linemill.sources.text import resolve_original_path
from linemill.storage import filesystem, task_files
from linemill.storage.workspace import checkpoint_reliably


def list_files(
    spark: SparkSession,
    root: str,
    paths_per_task: int = 2000,
    *,
    recursive: bool = True,
    tick_millis: int = 1000,
    located: bool = False,
) -> DataFrame:
    """List (file_path, file_name, byte_count, modified_at) for every file under ``root``.

    Without ``recursive``, only files directly in ``root`` are listed. Hidden and empty files are
    included, modification times are rounded down to a multiple of ``tick_millis``, and no file is
    opened. ``located`` adds ``location``, the physical path relative to ``root``, which differs
    from ``file_path`` if the name was escaped on restore.

    Each task visits at most ``paths_per_task`` paths beyond its input and returns the rest as
    pending. Pending paths are repartitioned for the next iteration, so even a single huge subtree
    or folder is listed in parallel.
    """
    if not filesystem.is_folder(spark, root):
        raise NotADirectoryError(f"not a folder: {root}")
    root = filesystem.qualify_path(spark, root)
    walk_fn = partial(task_files.walk, root, paths_per_task, recursive=recursive)
    pending_df = spark.range(1, numPartitions=1).select(lit("").alias("file_path"))
    listing_dfs = []
    while True:
        entries_df = checkpoint_reliably(
            pending_df.mapInArrow(walk_fn, task_files.ENTRY_SCHEMA)
        )
        listing_dfs.append(entries_df.filter("NOT is_pending"))
        pending_df = entries_df.filter("is_pending").select("file_path")
        pending_count = pending_df.count()
        if pending_count == 0:
            break
        pending_df = pending_df.repartition(
            min(pending_count, get_shuffle_partitions(spark)), "file_path"
        )
    path = resolve_original_path(spark, root, col("file_path"))
    truncated_millis = floor_div("modified_millis", tick_millis) * tick_millis
    return reduce(DataFrame.unionByName, listing_dfs).select(
        path.alias("file_path"),
        base_name(path).alias("file_name"),
        "byte_count",
        timestamp_millis(truncated_millis).alias("modified_at"),
        *([col("file_path").alias("location")] if located else []),
    )
