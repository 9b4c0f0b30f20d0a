"""Filter log lines by field count and route them by content.

Filtering and routing are row-level operations, so they need no shuffle and work on streams.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, regexp_extract, size, when

from linemill.functions.routing import OTHER_ROUTE, route_by_rules, route_by_substring
from linemill.functions.text import SPACE, ascii_lower, has_min_fields, line_fields

# A complete access log line has at least 12 space-separated fields.
MIN_FIELDS = 12
DROPPED_ROUTE = "dropped"


def is_complete(min_fields: int = MIN_FIELDS) -> Column:
    """Return whether ``line`` has at least ``min_fields`` fields, regardless of their content."""
    return has_min_fields("line", SPACE, min_fields)


def drop_incomplete_lines(lines: DataFrame, min_fields: int = MIN_FIELDS) -> DataFrame:
    """Keep the lines with at least ``min_fields`` fields, unchanged."""
    return lines.filter(is_complete(min_fields))


def audit_cleaning(lines: DataFrame, min_fields: int = MIN_FIELDS) -> DataFrame:
    """Count lines and bytes per file and field count, to audit `drop_incomplete_lines`."""
    return (
        _drop_null_lines(lines)
        .groupBy("file_path", size(line_fields(SPACE)).alias("field_count"))
        .agg(
            count("*").alias("line_count"),
            F.sum(octet_length("line")).alias("byte_count"),
        )
        .withColumn("kept", col("field_count") >= min_fields)
    )


def route(lines: DataFrame, substring: str) -> DataFrame:
    """Add ``route``: ``target`` for lines that contain the substring, else ``other``."""
    return _drop_null_lines(lines).withColumn(
        "route", route_by_substring("line", substring)
    )


def route_many(
    lines: DataFrame, rules: Sequence[tuple[str, str]], default: str = OTHER_ROUTE
) -> DataFrame:
    """Add the ``route`` of the first ``(substring, route)`` rule that each line matches."""
    return _drop_null_lines(lines).withColumn(
        "route", route_by_rules("line", rules, default)
    )


def clean_and_route(
    lines: DataFrame, substring: str, min_fields: int = MIN_FIELDS
) -> DataFrame:
    """Route lines as `route` does, but send incomplete lines to ``dropped``."""
    route_if_complete = when(
        is_complete(min_fields), route_by_substring("line", substring)
    )
    return _drop_null_lines(lines).withColumn(
        "route", route_if_complete.otherwise(DROPPED_ROUTE)
    )


def count_routed_hosts(lines: DataFrame, substring: str) -> DataFrame:
    """Count URL lines per route and host, to expose false matches and case-sensitivity misses."""
    host = regexp_extract("line", r"(?s)\A(?:.*?://)?([^/?#: \t]*)", 1)
    return (
        route(lines.groupBy("line").count(), substring)
        .groupBy("route", ascii_lower(host).alias("host"))
        .agg(F.sum("count").alias("line_count"), count("*").alias("distinct_count"))
    )


def _drop_null_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(col("line").isNotNull())
