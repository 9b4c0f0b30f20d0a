"""Parse cleaned access logs into typed requests and build reports on them.

A complete line is space-separated: client, two unused fields, time, zone, method, target,
protocol, status, bytes, referrer, and a user agent that may itself contain spaces.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    lag,
    lit,
    nullif,
    size,
    struct,
    substr,
    substring_index,
    unix_seconds,
)

from linemill.functions.columns import (
    ColumnOrName,
    cached_expression,
    with_pushdown_barrier,
)
from linemill.functions.numbers import checked_sum, parse_integer_matching
from linemill.functions.text import SPACE, field, line_fields, remove_substring
from linemill.functions.times import (
    time_bucket_index,
    utc_date,
    utc_hour,
    parse_log_timestamp,
)
from linemill.operators.logs import drop_incomplete_lines, is_complete
from linemill.operators.ordering import top_n_per_group

# 1-based field positions.
CLIENT = 1
TIME = 4
ZONE = 5
METHOD = 6
TARGET = 7
STATUS = 9
BYTES = 10
REFERRER = 11
AGENT = 12

SESSION_GAP_SECONDS = 1800


def parse_access_lines(lines: DataFrame) -> DataFrame:
    """Drop incomplete lines and add typed columns; ``requested_at`` is null if it is invalid."""
    timestamp_expr, typed_columns = _build_parse_expressions()
    fields_df = drop_incomplete_lines(lines).withColumn("fields", line_fields(SPACE))
    return (
        fields_df.select(*lines.columns, timestamp_expr)
        .withColumns(typed_columns)
        .drop("fields")
    )


def parse_valid_requests(lines: DataFrame) -> DataFrame:
    """Parse the log, keeping only complete lines with a valid timestamp."""
    return parse_access_lines(lines).filter(col("requested_at").isNotNull())


def is_valid_request() -> Column:
    """Return whether `parse_valid_requests` would keep ``line``."""
    return _parse_request_time(line_fields(SPACE)).isNotNull() & is_complete()


def count_by_hour(requests: DataFrame) -> DataFrame:
    """Count requests, errors (status 4xx and 5xx) and bytes sent per UTC hour."""
    return requests.groupBy(utc_hour("requested_at").alias("hour_start")).agg(
        count("*").alias("request_count"),
        count_if(col("status_code").between(400, 599)).alias("error_count"),
        checked_sum("bytes_sent").alias("bytes_sent"),
    )


def top_pages_per_day(requests: DataFrame, limit: int = 20) -> DataFrame:
    """Return the most requested pages per UTC day, with exact distinct visitor counts."""
    page_counts = requests.groupBy(
        utc_date("requested_at").alias("request_date"),
        _strip_query_string("request_target").alias("page"),
    ).agg(
        count("*").alias("view_count"),
        count_distinct("client_ip").alias("visitor_count"),
    )
    top_pages = top_n_per_group(
        page_counts, ["request_date"], [desc("view_count"), "page"], limit
    )
    return top_pages.select(
        "request_date", "pos", "page", "view_count", "visitor_count"
    )


def sessionize(
    requests: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Group each client's requests into sessions, split at gaps longer than ``gap_seconds``.

    Requests in the same ``gap_seconds``-wide time bucket always share a session, so they are
    pre-aggregated before the shuffle. The window then processes at most one row per bucket, even
    for a high-volume client such as a crawler.
    """
    request = struct("requested_at", "line_id", "request_target")
    buckets = requests.groupBy(
        "client_ip", time_bucket_index("requested_at", gap_seconds).alias("slot")
    ).agg(
        F.min(request).alias("first"),
        F.max(request).alias("last"),
        count("*").alias("n"),
    )
    client_window = Window.partitionBy("client_ip").orderBy("slot")
    previous_request_at = lag("last.requested_at").over(client_window)
    idle_seconds = unix_seconds("first.requested_at") - unix_seconds(
        previous_request_at
    )
    return (
        buckets.withColumn("is_break", idle_seconds > gap_seconds)
        .withColumn("session", count_if("is_break").over(client_window))
        .groupBy("client_ip", "session")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("n").alias("n"),
        )
        .select(
            "client_ip",
            col("first.requested_at").alias("started_at"),
            col("last.requested_at").alias("ended_at"),
            col("n").alias("request_count"),
            col("first.request_target").alias("entry_target"),
            col("last.request_target").alias("exit_target"),
        )
    )


def extract_referrer_links(lines: DataFrame, site: str) -> DataFrame:
    """Extract (src, dst) page pairs from complete lines whose referrer is a page of ``site``."""
    site = site.removesuffix("/")
    fields_df = drop_incomplete_lines(lines).select(line_fields(SPACE).alias("fields"))
    referrals = fields_df.select(
        with_pushdown_barrier(
            referrer=_strip_quotes(field(REFERRER)), target=field(TARGET)
        )
    )
    return referrals.filter(col("referrer").startswith(f"{site}/")).select(
        _strip_query_string(substr("referrer", lit(len(site) + 1))).alias("src"),
        _strip_query_string("target").alias("dst"),
    )


@cached_expression
def _build_parse_expressions() -> tuple[Column, dict[str, Column]]:
    user_agent = array_join(F.slice("fields", AGENT, size("fields")), SPACE)
    return with_pushdown_barrier(
        fields="fields", requested_at=_parse_request_time("fields")
    ), {
        "client_ip": field(CLIENT),
        "http_method": _strip_quotes(field(METHOD)),
        "request_target": field(TARGET),
        "status_code": parse_integer_matching(field(STATUS), "[0-9]{3}", "int"),
        "bytes_sent": parse_integer_matching(field(BYTES), "[0-9]{1,18}", "bigint"),
        "referrer": nullif(_strip_quotes(field(REFERRER)), lit("-")),
        "user_agent": _strip_quotes(user_agent),
    }


def _parse_request_time(fields: ColumnOrName) -> Column:
    return parse_log_timestamp(
        concat(field(TIME, fields), lit(SPACE), field(ZONE, fields))
    )


def _strip_query_string(target: ColumnOrName) -> Column:
    return substring_index(target, "?", 1)


def _strip_quotes(text: Column) -> Column:
    return remove_substring(text, '"')
