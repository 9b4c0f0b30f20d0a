"""Shared helpers for corpus operators: column expressions and intermediate tables."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    make_valid_utf8,
    struct,
    transform,
    when,
    xxhash64,
)

from linemill.functions.columns import ColumnOrName, as_column
from linemill.storage.workspace import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text(text: ColumnOrName = "text") -> Column:
    """Return a non-null, valid UTF-8 ``text`` column for use as task input."""
    return make_valid_utf8(coalesce(as_column(text), lit(""))).alias("text")


def row_key(*extra_cols: str) -> Column:
    """Build a ``row_key`` for joining results back to documents, even with null or duplicate ids.

    The key is a struct of the id and a hash of the text and ``extra_cols``. Keys sort by id first.
    """
    # Make the hash nullable to match the stored schema: a join that casts its key cannot reuse
    # its shuffle.
    content_hash = when(lit(1) == 1, xxhash64("text", *extra_cols))
    return struct("doc_id", content_hash.alias("content")).alias("row_key")


def with_row_key(documents: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``row_key`` and nest the full row in a ``document`` struct to avoid name collisions."""
    return documents.select(row_key(*extra_cols), struct("*").alias("document"))


def build_output_schema(df: DataFrame, col_name: str, extra_fields_ddl: str) -> str:
    """Build a task's DDL output schema: one input column followed by ``extra_fields_ddl``."""
    return (
        f"{col_name} {df.schema[col_name].dataType.simpleString()}, {extra_fields_ddl}"
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` in ``body`` so it is evaluated once, even inside higher-order functions."""
    return transform(array(value), lambda x: body(x))[0]


def write_down(df: DataFrame) -> DataFrame:
    """Materialize an intermediate DataFrame to shared storage so that it survives executor loss."""
    with freeing_shuffle_files(df.sparkSession):
        return materialize(df)


@contextmanager
def freeing_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Delete each query's shuffle files as soon as it finishes, within this context.

    Otherwise Spark retains them until garbage collection, so a multi-step job would need disk
    space for all of its shuffles rather than just the largest.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
