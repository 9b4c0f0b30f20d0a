"""Log cleaning and routing jobs. Lines are written byte for byte, even if not valid UTF-8."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from linemill.functions.routing import OTHER_ROUTE, TARGET_ROUTE
from linemill.operators import logs
from linemill.sinks.text import write_text
from linemill.sources.text import read_lines

CLEANED_ROUTES = TARGET_ROUTE, OTHER_ROUTE, logs.DROPPED_ROUTE


def clean_log(
    spark: SparkSession, source: str, output: str, *, min_fields: int = logs.MIN_FIELDS
) -> None:
    """Keep lines with at least ``min_fields`` space-separated fields, without a shuffle."""
    write_text(
        logs.drop_incomplete_lines(read_lines(spark, source, raw=True), min_fields),
        output,
        ["line"],
    )


def route_log(spark: SparkSession, source: str, output: str, *, substring: str) -> None:
    """Split a log by a substring into the sorted outputs ``route=target`` and ``route=other``."""
    routed = logs.route(read_lines(spark, source, raw=True), substring)
    write_sorted_routes(routed, output)


def route_log_by_rules(
    spark: SparkSession, source: str, output: str, *, rules: Sequence[tuple[str, str]]
) -> None:
    """Write each line, unsorted, to the route of its first matching ``(substring, route)`` rule."""
    routed = logs.route_many(read_lines(spark, source, raw=True), rules)
    write_text(routed, output, ["line"], divide_by="route")


def clean_and_route_log(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    substring: str,
    min_fields: int = logs.MIN_FIELDS,
) -> None:
    """Split a log into sorted ``target``, ``other`` and ``dropped`` outputs in a single commit."""
    routed = logs.clean_and_route(
        read_lines(spark, source, raw=True), substring, min_fields
    )
    write_sorted_routes(routed, output, CLEANED_ROUTES)


def write_sorted_routes(
    routed: DataFrame, output: str, routes: Sequence[str] = (TARGET_ROUTE, OTHER_ROUTE)
) -> None:
    """Write (route, line) rows as sorted text partitioned by route, in a single pass."""
    partitioning = {"divide_by": "route", "divisions": routes}
    write_text(
        routed, output, ["line"], order_by=["line"], many_ties=True, **partitioning
    )
