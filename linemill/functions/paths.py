"""Column expressions for slash-separated paths. Paths are literal strings, never normalised."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    left,
    length,
    lit,
    regexp_replace,
    replace,
    split,
    substr,
    substring_index,
    transform,
    url_decode,
    when,
)

from linemill.functions.columns import ColumnOrName, as_column


def base_name(path: ColumnOrName) -> Column:
    """Return the last segment of a path."""
    return substring_index(path, "/", -1)


def parent_folder(path: ColumnOrName) -> Column:
    """Return the path before its last slash, or an empty string if it has none."""
    return left(path, length(path) - length(base_name(path)) - 1)


def folder_and_ancestors(folder: ColumnOrName) -> Column:
    """Return a directory and its ancestors: ``/a/b`` gives ``["", "/a", "/a/b"]``."""
    return transform(
        split(folder, "/"),
        lambda _, depth: call_function("substring_index", folder, lit("/"), depth + 1),
    )


def has_stem(path: ColumnOrName, stem: str) -> Column:
    """Check whether the base name is ``stem`` with at most one extension."""
    name = base_name(path)
    extension = substring_index(path, ".", -1)
    return (name == concat(lit(f"{stem}."), extension)) | (name == stem)


def strip_prefix(path: ColumnOrName, prefix: str) -> Column:
    """Remove a prefix the path is known to have, slicing by bytes to avoid scanning the string."""
    suffix = substr(as_column(path).cast("binary"), lit(len(prefix.encode()) + 1))
    return suffix.cast("string")


def is_hidden(path: ColumnOrName) -> Column:
    """Check whether any segment starts with an underscore or a dot; such paths are not input."""
    path = as_column(path)
    return (
        path.startswith("_")
        | path.startswith(".")
        | path.contains("/_")
        | path.contains("/.")
    )


def unescape_path(path: Column) -> Column:
    """Return a restored file's original path by stripping one tilde from each end of a segment."""
    unescaped = regexp_replace(path, r"(?<![^/])~|~(?![^/])", "")
    return when(path.contains("~"), unescaped).otherwise(path)


def percent_decode(path: ColumnOrName) -> Column:
    """Decode a percent-encoded URI path, preserving literal plus signs."""
    path = as_column(path)
    decoded = url_decode(replace(path, lit("+"), lit("%2B")))
    return when(path.contains("%"), decoded).otherwise(path)
