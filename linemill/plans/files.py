"""Plans for reading, listing and compacting the archived files, and reporting on file listings."""

from pyspark.sql import DataFrame, SparkSession

from linemill.jobs.files import (
    compact_small_files,
    load_lines,
    summarize_compaction,
    take_inventory,
)
from linemill.operators import listings
from linemill.plans.rerun import run_on_restored_files
from linemill.sinks.restore import restore_contents, restore_files, restore_lines
from linemill.sources.inventory import list_files
from linemill.sources.small_files import (
    SMALL_FILE_GROUP_BYTES,
    read_small_files,
    filter_readable_files,
)
from linemill.sources.tables import read_table
from linemill.sources.text import read_lines
from linemill.storage.workspace import new_temp_path


def _read_small_files_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "small_files")


def _read_latest_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.get_latest_listing(read_table(spark, data_dir, "file_listing"))


def scan_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the ``text_lines`` table to text files and read their lines."""
    restored_dir = restore_lines(
        read_table(spark, data_dir, "text_lines"), new_temp_path(spark, "prose")
    )
    return read_lines(spark, restored_dir).select("line")


def scan_small_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of the restored small files, combining files into groups of up to 20 MiB."""
    restored_dir = restore_contents(
        _read_small_files_table(spark, data_dir), new_temp_path(spark, "small-files")
    )
    return read_small_files(spark, restored_dir).select("file_path", "line")


def scan_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the restored small files that a job would read, excluding hidden and empty files."""
    restored_dir = restore_files(
        _read_small_files_table(spark, data_dir), new_temp_path(spark, "small-files")
    )
    readable_files = filter_readable_files(
        list_files(spark, restored_dir, tick_millis=1)
    )
    return readable_files.select("file_path", "byte_count", "modified_at")


def file_inventory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all restored small files with their name, size and modification time."""
    return spark.read.parquet(
        run_on_restored_files(
            take_inventory, _read_small_files_table(spark, data_dir), restore_files
        )
    )


def text_files_to_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the restored small files into a table of numbered lines."""
    return spark.read.parquet(
        run_on_restored_files(
            load_lines, _read_small_files_table(spark, data_dir), restore_contents
        )
    )


def small_files_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the restored small files and summarize the input and output per folder."""
    output = run_on_restored_files(
        compact_small_files, _read_small_files_table(spark, data_dir), restore_contents
    )
    return summarize_compaction(spark, output)


def folder_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recursive file counts and sizes for each folder in the latest listing."""
    return listings.usage_by_folder(_read_latest_listing(spark, data_dir))


def small_file_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find folders in the latest listing where compaction would reduce the file count."""
    return listings.estimate_compaction_savings(
        _read_latest_listing(spark, data_dir), SMALL_FILE_GROUP_BYTES
    )


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files added, removed or changed between consecutive listings."""
    return listings.diff_listings(read_table(spark, data_dir, "file_listing"))
