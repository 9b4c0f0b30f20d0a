"""Schemas and readers for the Parquet tables that archive raw files, one ``NAME.parquet`` each.

A *line table* has one row per line of a text file: ``line_id`` increases within a file, and
``modified_at`` is the file's arrival time. A *file table* has one row per file.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

LINE_SCHEMA = "line_id bigint, file_path string, modified_at timestamp, line string"
DATED_LINE_SCHEMA = "line_id bigint, file_path string, log_date date, modified_at timestamp, line string"

TABLE_SCHEMAS = {
    "text_lines": LINE_SCHEMA,
    "flow_log": DATED_LINE_SCHEMA,
    "order_lines": LINE_SCHEMA,
    "product_lines": LINE_SCHEMA,
    "product_feeds": LINE_SCHEMA,
    "url_log": LINE_SCHEMA,
    "access_log": LINE_SCHEMA,
    "small_files": "file_path string, modified_at timestamp, file_bytes binary",
    "file_listing": (
        "file_path string, listed_at timestamp, byte_count bigint, modified_at timestamp"
    ),
    "documents": "doc_id bigint, text string",
}

# By default a file stream ignores files over a week older than the newest one, but late-arriving
# files must still be processed.
NO_MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def read_table(
    spark: SparkSession, data_dir: str, name: str, *other_names: str
) -> DataFrame:
    """Read a table, or the union of several with the same schema, without schema inference."""
    paths = (f"{data_dir}/{table}.parquet" for table in (name, *other_names))
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(*paths)


def read_table_stream(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder, using the given schema."""
    return (
        spark.readStream.schema(schema)
        .options(**NO_MAX_FILE_AGE_OPTIONS)
        .parquet(str(folder))
    )
