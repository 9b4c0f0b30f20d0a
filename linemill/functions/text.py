"""Column expressions for splitting, decoding and joining unquoted text."""

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    concat_ws,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    split,
    substring_index,
    translate,
    try_element_at,
    when,
)

from linemill.functions.columns import ColumnOrName, as_column, cached_expression

TAB = "\t"
SPACE = " "
BYTE_ORDER_MARK = "\ufeff"
MISSING_TEXT = "null"


def fields(line: ColumnOrName, separator: str) -> Column:
    """Split a line on one character, dropping trailing empty fields.

    Leading and inner empty fields stay. An empty line has one empty field, a line of nothing but
    separators has none, and a null line gives null.
    """
    if len(separator) != 1:
        raise ValueError(f"the separator must be one character, not {separator!r}")
    line = as_column(line)
    pattern = re.escape(separator)
    trimmed = rtrim(line, lit(separator))
    return (
        when(~line.endswith(separator), split(line, pattern))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(split(trimmed, pattern))
    )


@cached_expression
def line_fields(separator: str) -> Column:
    """Apply `fields` to the ``line`` column. Cached because nearly every job starts with it."""
    return fields("line", separator)


def has_min_fields(line: ColumnOrName, separator: str, min_count: int) -> Column:
    """Check whether a line has at least ``min_count`` `fields`, avoiding a split if possible."""
    if min_count < 2:
        return array_size(fields(line, separator)) >= min_count
    trimmed = rtrim(line) if separator == SPACE else rtrim(line, lit(separator))
    prefix = substring_index(trimmed, separator, min_count - 1)
    return octet_length(prefix) < octet_length(trimmed)


def field(index: int, array: ColumnOrName = "fields") -> Column:
    """Return the field at a 1-based ``index`` (from the end if negative), or null if absent."""
    return try_element_at(array, lit(index))


def split_lines(text: ColumnOrName) -> Column:
    """Split text on LF, CR or CRLF; a trailing terminator does not add an empty line."""
    return regexp_extract_all(text, lit(r"(?!\z)([^\r\n]*)(?:\r\n?|\n|\z)"), 1)


def decode_file(content: ColumnOrName) -> Column:
    """Decode a file as UTF-8 and strip its byte order mark; invalid sequences become U+FFFD."""
    text = make_valid_utf8(as_column(content).cast("string"))
    return regexp_replace(text, rf"\A{BYTE_ORDER_MARK}", "")


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters only, as required for comparing host names."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def remove_substring(text: ColumnOrName, substring: str) -> Column:
    """Remove every occurrence of ``substring`` from the text."""
    return replace(text, lit(substring), lit(""))


def join_with_tabs(*columns: ColumnOrName) -> Column:
    """Format the values as an unquoted, tab-separated line, writing nulls as ``null``."""
    values = (coalesce(as_column(c).cast("string"), lit(MISSING_TEXT)) for c in columns)
    return concat_ws(TAB, *values)
