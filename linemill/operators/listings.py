"""Reports on recursive file listings: (file_path, listed_at, byte_count, modified_at)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lag,
    lead,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from linemill.functions.numbers import ceil_div, checked_sum
from linemill.functions.paths import folder_and_ancestors, parent_folder
from linemill.operators.lookup import lookup_join
from linemill.operators.ordering import Lead, Lag, with_window_columns


def get_latest_listing(listings: DataFrame) -> DataFrame:
    """Return the deduplicated files of the latest listing."""
    (latest_micros,) = listings.agg(unix_micros(F.max("listed_at"))).first()
    is_latest = col("listed_at") == timestamp_micros(lit(latest_micros).cast("bigint"))
    return listings.filter(is_latest).drop("listed_at").distinct()


def usage_by_folder(files: DataFrame) -> DataFrame:
    """Compute the recursive file count, size and latest modification time of every folder.

    Files are pre-aggregated by parent folder, so only folder rows are exploded per ancestor.
    """
    return (
        files.filter(col("file_path").contains("/"))
        .groupBy(parent_folder("file_path").alias("own_folder"))
        .agg(
            count("*").alias("files"),
            checked_sum("byte_count").alias("bytes"),
            F.max("modified_at").alias("newest"),
        )
        .withColumn("folder", explode(folder_and_ancestors("own_folder")))
        .groupBy("folder")
        .agg(
            F.sum("files").alias("file_count"),
            checked_sum("bytes").alias("total_bytes"),
            F.max("newest").alias("newest_modified_at"),
        )
    )


def estimate_compaction_savings(files: DataFrame, target_bytes: int) -> DataFrame:
    """Return the folders where compacting files under ``target_bytes`` reduces the file count."""
    is_small = col("byte_count").between(0, target_bytes - 1)
    compacted_file_count = greatest(ceil_div("small_bytes", target_bytes), lit(1))
    return (
        files.groupBy(parent_folder("file_path").alias("folder"))
        .agg(
            count("*").alias("file_count"),
            count_if(is_small).alias("small_count"),
            checked_sum(when(is_small, col("byte_count"))).alias("small_bytes"),
        )
        .withColumn("files_saved", col("small_count") - compacted_file_count)
        .filter(col("files_saved") > 0)
    )


def diff_listings(listings: DataFrame) -> DataFrame:
    """Return the files ``added``, ``removed`` or ``changed`` between consecutive listings.

    The window is partitioned by path, so each partition has at most one row per listing.
    """
    listing_times = with_window_columns(
        listings.select("listed_at").distinct(),
        ["listed_at"],
        previous_listing=Lag("listed_at"),
        next_listing=Lead("listed_at"),
    )
    file_window = Window.partitionBy("file_path").orderBy("listed_at")
    file_state = struct("byte_count", "modified_at")
    file_history = lookup_join(
        listings.distinct(), listing_times, "listed_at"
    ).withColumns(
        {
            "was_there": lag("listed_at")
            .over(file_window)
            .eqNullSafe(col("previous_listing")),
            "stays": lead("listed_at")
            .over(file_window)
            .eqNullSafe(col("next_listing")),
            "before": lag(file_state).over(file_window),
        }
    )

    def build_change(
        kind: str,
        listed_at_col: str,
        old_bytes_col: str | None,
        new_bytes_col: str | None,
    ):
        size_columns = {"old_bytes": old_bytes_col, "new_bytes": new_bytes_col}
        return struct(
            col(listed_at_col).alias("listed_at"),
            lit(kind).alias("change_kind"),
            *(
                (col(c) if c else lit(None)).cast("bigint").alias(n)
                for n, c in size_columns.items()
            ),
        )

    added_or_changed = when(
        ~col("was_there"), build_change("added", "listed_at", None, "byte_count")
    ).when(
        col("before") != file_state,
        build_change("changed", "listed_at", "before.byte_count", "byte_count"),
    )
    removed = when(
        ~col("stays"), build_change("removed", "next_listing", "byte_count", None)
    )
    changes = file_history.select("file_path", inline(array(added_or_changed, removed)))
    return changes.filter(col("change_kind").isNotNull())
