"""Malformed line handling for file-based jobs: quarantine the lines, or fail in strict mode."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, struct, when

from linemill.functions.text import join_with_tabs
from linemill.sinks.text import write_text

# The leading underscore hides the quarantine from downstream jobs that read the output folder.
QUARANTINE_FOLDER = "_quarantine"
REJECTED_COLUMN = "rejected"


class MalformedInputError(ValueError):
    """Raised when a job in strict mode encounters a line it cannot parse."""


def mark_rejects(parsed: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and add a ``rejected`` struct column, which is null for valid lines.

    Only malformed lines keep their raw text, and each has a unique ``rejected`` value. Adding that
    column to the grouping keys therefore preserves every malformed line through an aggregation.
    """
    unique_id = monotonically_increasing_id().alias("counter")
    details = when(
        col("reason").isNotNull(), struct("reason", "file_path", "line", unique_id)
    )
    return parsed.select(*columns, details.alias(REJECTED_COLUMN))


@contextmanager
def screened(
    marked: DataFrame, output: str, kind: str, strict: bool
) -> Iterator[DataFrame]:
    """Yield the valid rows from `mark_rejects`, caching so the input is read and parsed only once.

    Malformed lines are written to ``OUTPUT/_quarantine/KIND`` as reason, file path and raw line.
    In strict mode, the first one raises `MalformedInputError` instead, before anything is written.
    """
    marked = marked.persist()
    try:
        if strict:
            raise_on_rejects(marked)
        else:
            write_rejects(marked, output, kind)
        yield marked.filter(col(REJECTED_COLUMN).isNull()).drop(REJECTED_COLUMN)
    finally:
        marked.unpersist()


def folder(output: str, kind: str) -> str:
    """Return the quarantine path for the given kind of input."""
    return f"{output}/{QUARANTINE_FOLDER}/{kind}"


def rejected_line_struct() -> Column:
    """Format a rejected line as its tab-separated reason, file path and raw text."""
    return join_with_tabs(
        *(col(REJECTED_COLUMN)[name] for name in ("reason", "file_path", "line"))
    )


def write_rejects(marked: DataFrame, output: str, kind: str) -> None:
    """Write the lines flagged by `mark_rejects` to the quarantine folder."""
    rejects = marked.filter(col(REJECTED_COLUMN).isNotNull()).select(
        rejected_line_struct().alias("line")
    )
    write_text(rejects.hint("rebalance"), folder(output, kind), ["line"])


def raise_on_rejects(marked: DataFrame) -> None:
    """Raise `MalformedInputError` if `mark_rejects` flagged any line."""
    reject = (
        marked.filter(col(REJECTED_COLUMN).isNotNull())
        .select(f"{REJECTED_COLUMN}.*")
        .first()
    )
    if reject is not None:
        raise MalformedInputError(
            f"{reject.reason} in {reject.file_path}: {reject.line!r}"
        )
