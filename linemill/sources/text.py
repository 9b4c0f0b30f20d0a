"""Read text files as DataFrames of lines.

A path may be a file, a folder (read recursively) or a glob. ``file_path`` is relative to the
folder. Files and folders whose names start with an underscore or a dot are hidden, except for
folders that Spark recognizes, such as ``_key=value`` partition folders.
"""

from codecs import BOM_UTF8
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    concat,
    count,
    left,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    row_number,
    split,
    struct,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from linemill.functions.paths import (
    base_name,
    parent_folder,
    has_stem,
    percent_decode,
    unescape_path,
    strip_prefix,
)
from linemill.functions.text import BYTE_ORDER_MARK, TAB
from linemill.operators.ordering import index_in_partition
from linemill.operators.orders import ORDER_FLAG, PRODUCT_FLAG
from linemill.session import rebind_to_session, create_child_session
from linemill.sources.tables import NO_MAX_FILE_AGE_OPTIONS
from linemill.storage import filesystem

LISTING_OPTIONS = {
    "recursiveFileLookup": "true",
    # Spark already skips most names with a leading underscore; this excludes the remaining files.
    "pathGlobFilter": "[!_]*",
    # On a mounted file system, the checksum file lookup fails if the name contains a colon.
    "fs.file.checksum.verify": "false",
    "fs.file.impl.disable.cache": "true",
}

# Marks a folder that was restored from an archive with escaped file names.
ESCAPED_NAMES_MARKER = "_ESCAPED_NAMES"

_ONE_FILE_PER_TASK_CONF = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
}


def read_lines(spark: SparkSession, path: str, *, raw: bool = False) -> DataFrame:
    """Read (file_path, modified_at, block_start, line). Lines end with LF, CR or CRLF.

    ``block_start`` is the byte offset of the file split that the line was read from. Invalid
    UTF-8 is replaced with U+FFFD unless ``raw`` is set, which preserves the original bytes.
    """
    return scan_to_lines(
        spark.read.options(**LISTING_OPTIONS).text(str(path)), path, raw
    )


def read_lines_stream(
    spark: SparkSession, folder: str, *, raw: bool = False
) -> DataFrame:
    """Like `read_lines`, but streams the text files that arrive in a folder."""
    reader = spark.readStream.options(**LISTING_OPTIONS, **NO_MAX_FILE_AGE_OPTIONS)
    return scan_to_lines(reader.text(str(folder)), folder, raw)


def read_tagged_lines(
    spark: SparkSession, path: str, order_file_stem: str = "order"
) -> DataFrame:
    """Read a folder of order and product files, adding each line's ``file_name`` and ``flag``.

    Files named ``order_file_stem``, ignoring the extension, contain orders; all others contain
    products. A filter on ``flag`` is pushed down to the listing, so pruned files are not opened.
    """
    flag = when(has_stem("file_path", order_file_stem), ORDER_FLAG).otherwise(
        PRODUCT_FLAG
    )
    return read_lines(spark, path).withColumns(
        {"file_name": base_name("file_path"), "flag": flag}
    )


def with_line_id(lines: DataFrame) -> DataFrame:
    """Add a ``line_id`` that increases within each file. ``lines`` must come directly from a scan.

    Apply filters first, because the row counter blocks predicate pushdown.
    """
    counter = monotonically_increasing_id().alias("counter")
    return lines.withColumn("line_id", struct("block_start", counter))


def read_output(
    spark: SparkSession,
    path: str,
    schema: str,
    *,
    divided_by: str | None = None,
    numbered: bool = False,
    with_path: bool = False,
) -> DataFrame:
    """Read a job's tab-separated output using ``schema``, given as a DDL string.

    Extra tabs are kept in the first column, since words and lines may contain them.
    ``divided_by`` is the DDL of the partition column. For a sorted output, ``numbered`` adds
    ``pos``: the line's 1-based position when the files in its folder are read in name order.
    """
    output_cols = _cast_fields(StructType.fromDDL(schema)) + (
        ["file_path"] if with_path else []
    )
    if divided_by is not None:
        (partition_field,) = StructType.fromDDL(divided_by)
        partition_dir = substring_index("file_path", "/", 1)
        partition_value = percent_decode(
            strip_prefix(partition_dir, f"{partition_field.name}=")
        )
        output_cols.append(
            partition_value.cast(partition_field.dataType).alias(partition_field.name)
        )
    if numbered:
        return _read_with_row_numbers(spark, path).select(*output_cols, "pos")
    return read_written_lines(spark, path).select(output_cols)


def read_written_lines(spark: SparkSession, path: str) -> DataFrame:
    """Like `read_lines`, but for job output: leading BOMs and invalid UTF-8 are kept as data."""
    scan_df = spark.read.options(**LISTING_OPTIONS).text(str(path))
    return scan_to_lines(restore_leading_bom(scan_df), path, raw=True)


def restore_leading_bom(scan_df: DataFrame) -> DataFrame:
    """Restore the leading BOM (U+FEFF) that Spark's text scan strips from a file.

    Checking the first three bytes of each file avoids a second pass over the lines.
    """
    spark = scan_df.sparkSession
    files = [
        filesystem.qualify_path(spark, unquote(uri)) for uri in scan_df.inputFiles()
    ]
    with ThreadPoolExecutor() as pool:
        prefixes = pool.map(
            lambda file: filesystem.read_first_bytes(spark, file, len(BOM_UTF8)), files
        )
    bom_files = [file for file, prefix in zip(files, prefixes) if prefix == BOM_UTF8]
    if not bom_files:
        return scan_df
    df = scan_df.select("*", "_metadata")
    in_bom_file = percent_decode("_metadata.file_path").isin(bom_files)
    in_bom_split = in_bom_file & (F.col("_metadata.file_block_start") == 0)
    is_first_line = (
        row_number().over(Window.partitionBy("_metadata.file_path").orderBy("index"))
        == 1
    )
    restored_value = concat(when(is_first_line, BYTE_ORDER_MARK).otherwise(""), "value")
    bom_splits_df = df.filter(in_bom_split).withColumn("index", index_in_partition())
    return df.filter(~in_bom_split).union(
        bom_splits_df.withColumn("value", restored_value).drop("index")
    )


def scan_relative_path(spark: SparkSession, path: str) -> Column:
    """Return the relative ``file_path`` column for a scan of ``path``."""
    root = filesystem.get_base_folder(spark, path)
    location = strip_prefix(
        "_metadata.file_path", filesystem.percent_encode_folder(spark, root)
    )
    return resolve_original_path(spark, root, percent_decode(location)).alias(
        "file_path"
    )


def resolve_original_path(spark: SparkSession, root: str, location: Column) -> Column:
    """Return a file's original path, unescaping ``location`` if ``root`` has escaped names."""
    is_escaped = filesystem.exists(spark, f"{root}/{ESCAPED_NAMES_MARKER}")
    return unescape_path(location) if is_escaped else location


def scan_to_lines(scan_df: DataFrame, path: str, raw: bool = False) -> DataFrame:
    """Project a Spark text scan of ``path`` to the schema of `read_lines`."""
    return scan_df.select(
        scan_relative_path(scan_df.sparkSession, path),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("_metadata.file_block_start").alias("block_start"),
        (F.col("value") if raw else make_valid_utf8("value")).alias("line"),
    )


def _cast_fields(schema: StructType) -> list[Column]:
    first, *rest = schema.fields
    tail = substring_index("line", TAB, -len(rest))
    head = left("line", length("line") - length(tail) - 1) if rest else F.col("line")
    raw_cols = [head, *(split(tail, TAB)[index] for index in range(len(rest)))]
    return [
        col.cast(field.dataType).alias(field.name)
        for col, field in zip(raw_cols, [first, *rest])
    ]


def _read_with_row_numbers(spark: SparkSession, path: str) -> DataFrame:
    """Number the lines of a sorted output without shuffling them.

    Each part file was written by one task, so one task can read and number it. The broadcast
    table has one row per part file; a sort writes at most `MAX_SORTED_FILES` of them, plus one per
    subfolder. A file larger than the total size of its lines starts with a BOM (U+FEFF) that the
    reader stripped.
    """
    reader = create_child_session(spark, _ONE_FILE_PER_TASK_CONF).read.options(
        **LISTING_OPTIONS
    )
    lines = rebind_to_session(
        spark,
        reader.text(str(path)).select(
            scan_relative_path(spark, path),
            "_metadata.file_size",
            F.col("value").alias("line"),
        ),
    )
    folder_window = Window.partitionBy(parent_folder("file_path")).orderBy("file_path")
    unread_bytes = F.first("file_size") - F.sum(octet_length("line") + 1)
    offsets_df = (
        lines.groupBy("file_path")
        .agg(
            count("*").alias("count"),
            (unread_bytes == len(BOM_UTF8)).alias("is_marked"),
        )
        .withColumn("offset", F.sum("count").over(folder_window) - F.col("count"))
    )
    needs_bom = F.col("is_marked") & (F.col("index") == 0)
    line = when(needs_bom, concat(lit(BYTE_ORDER_MARK), "line")).otherwise(
        F.col("line")
    )
    return (
        lines.withColumn("index", index_in_partition())
        .join(broadcast(offsets_df), "file_path")
        .withColumns({"pos": F.col("offset") + F.col("index") + 1, "line": line})
    )
