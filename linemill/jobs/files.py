"""Jobs on directory trees: building a file inventory, loading lines and compacting small files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    greatest,
    lit,
    md5,
    nullifzero,
    pmod,
    raise_error,
    regexp_extract,
    regexp_replace,
    right,
    xxhash64,
)

from linemill.functions.numbers import ceil_div, floor_div
from linemill.functions.paths import parent_folder, is_hidden
from linemill.operators.lookup import LookupTable
from linemill.operators.ordering import with_row_number
from linemill.session import get_shuffle_partitions
from linemill.sinks.tables import write_table
from linemill.sinks.text import write_text
from linemill.sources.inventory import list_files
from linemill.sources.small_files import (
    SMALL_FILE_GROUP_BYTES,
    read_numbered_lines,
    read_small_files,
)
from linemill.sources.text import (
    LISTING_OPTIONS,
    read_lines,
    scan_relative_path,
    with_line_id,
)
from linemill.storage.filesystem import raise_if_exists

# Manifest that maps each partition of a compacted output to its input directory.
FOLDER_MANIFEST = "_manifest/folders"

# A file may start with a BOM, which is not written out, so size estimates exclude these bytes.
_BYTE_ORDER_MARK_BYTES = 3


def take_inventory(
    spark: SparkSession, source: str, output: str, *, recursive: bool = True
) -> DataFrame:
    """Write the path, name, size and modification time of each file in a directory to Parquet."""
    raise_if_exists(spark, output)
    return write_table(list_files(spark, source, recursive=recursive), output)


def load_lines(
    spark: SparkSession, source: str, output: str, *, decompress: bool = False
) -> DataFrame:
    """Load text files into a Parquet table of numbered lines, replacing invalid UTF-8."""
    raise_if_exists(spark, output)
    return write_table(
        read_numbered_lines(spark, source, decompress=decompress), output
    )


def archive_lines(
    spark: SparkSession, source: str, output: str, *, dated: bool = False
) -> DataFrame:
    """Archive text files as a line table, the input format for reports and backfills.

    With ``dated``, add a ``log_date`` column parsed from the first YYYY-MM-DD in each file's path.
    """
    raise_if_exists(spark, output)
    lines = with_row_number(
        with_line_id(read_lines(spark, source)), ["file_path", "line_id"]
    )
    path_date = regexp_extract("file_path", r"\d{4}-\d\d-\d\d", 0).try_cast("date")
    no_date_error = raise_error(concat(lit("no date in the path "), "file_path"))
    log_date = [coalesce(path_date, no_date_error).alias("log_date")] if dated else []
    columns = [
        col("pos").alias("line_id"),
        "file_path",
        *log_date,
        "modified_at",
        "line",
    ]
    return write_table(lines.select(columns), output)


def compact_small_files(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    target_bytes: int = SMALL_FILE_GROUP_BYTES,
) -> None:
    """Compact each directory's text files into UTF-8, LF files of about ``target_bytes``.

    The number of splits per directory is computed from the file listing alone. Splits are spread
    across tasks, so a directory with most of the data does not cause skew. Each directory is
    written to ``name=NAME``, continuing in ``name=NAME.1`` and so on if splits outnumber tasks.

    If any listed file would be skipped, nothing is written, so it cannot be mistaken for compacted.
    """
    raise_if_exists(spark, output)
    inventory = list_files(spark, source, located=True)
    lines = read_small_files(spark, source, inventory=inventory)
    folders = LookupTable(_plan_compaction(inventory, target_bytes), "folder")
    write_table(
        folders.table.select("name", "folder", "files_in"),
        f"{output}/{FOLDER_MANIFEST}",
    )

    num_tasks = get_shuffle_partitions(spark)
    lines = lines.withColumn("folder", parent_folder("file_path"))
    split_id = pmod(xxhash64("file_path", "block_start", "line"), "pieces")
    partitioned = folders.join(lines, "inner").select(
        concat_ws(".", "name", nullifzero(floor_div(split_id, num_tasks))).alias(
            "name"
        ),
        pmod(F.hash("folder") + split_id, lit(num_tasks)).cast("int").alias("task"),
        "line",
    )
    partitioned = partitioned.repartitionById(num_tasks, "task")
    write_text(partitioned, output, ["line"], divide_by="name", folder_is_ours=True)


def summarize_compaction(spark: SparkSession, output: str) -> DataFrame:
    """Return the input file count and output line, byte and file counts per input directory."""
    output_stats = (
        spark.read.options(**LISTING_OPTIONS)
        .text(output)
        .groupBy(
            scan_relative_path(spark, output), col("_metadata.file_size").alias("bytes")
        )
        .agg(count("*").alias("lines"))
        .groupBy(regexp_extract("file_path", "name=([^./]*)", 1).alias("name"))
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("bytes").alias("byte_count"),
            count("*").alias("files_out"),
        )
    )
    manifest = spark.read.parquet(f"{output}/{FOLDER_MANIFEST}")
    return manifest.join(output_stats, "name", "left").drop("name").fillna(0)


def _plan_compaction(files: DataFrame, target_bytes: int) -> DataFrame:
    text_bytes = greatest(col("byte_count") - _BYTE_ORDER_MARK_BYTES, lit(0))
    return (
        files.filter(~is_hidden("file_path"))
        .groupBy(parent_folder("file_path").alias("folder"))
        .agg(count("*").alias("files_in"), F.sum(text_bytes).alias("text_bytes"))
        .withColumn("pieces", greatest(ceil_div("text_bytes", target_bytes), lit(1)))
        .withColumn("name", _output_folder_name("folder"))
    )


def _output_folder_name(folder: str) -> Column:
    """Build a readable, unique and filesystem-safe directory name from an arbitrary path."""
    slug = right(regexp_replace(folder, "[^A-Za-z0-9]+", "-"), lit(100))
    return concat_ws("-", slug, md5(folder))
