"""Timestamp parsing and UTC date helpers, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    substring,
    timestamp_seconds,
    try_to_timestamp,
    unix_seconds,
    when,
)

from linemill.functions.columns import ColumnOrName, as_column
from linemill.functions.numbers import floor_div

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
DAYS_PER_WEEK = 7

_MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
_LOG_TIMESTAMP_PATTERN = (
    rf"\A\[[0-9]{{2}}/(?:{_MONTHS})/(?!0000)[0-9]{{4}}"
    r":(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    r" [+-](?:(?:0[0-9]|1[0-7])[0-5][0-9]|1800)\]\z"
)


def parse_log_timestamp(text: ColumnOrName) -> Column:
    """Parse a timestamp in the exact format ``[05/Apr/2024:17:16:46 -0500]``; null if invalid."""
    text = as_column(text)
    timestamp = try_to_timestamp(substring(text, 2, 26), lit("dd/MMM/yyyy:HH:mm:ss xx"))
    return when(text.rlike(_LOG_TIMESTAMP_PATTERN), timestamp)


def time_bucket_index(timestamp: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of the timestamp's fixed-width time bucket, counted from the Unix epoch."""
    return floor_div(unix_seconds(timestamp), bucket_seconds)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        time_bucket_index(timestamp, SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        time_bucket_index(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )
