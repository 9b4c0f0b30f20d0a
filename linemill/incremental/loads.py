"""Typed, date-partitioned tables loaded from the traffic and web logs.

A load writes valid records and quarantined lines in a single pass and a single commit, to the
``kind=record`` and ``kind=quarantine`` partitions, so the two always reflect the same input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from linemill.functions.times import utc_date
from linemill.operators.access import parse_access_lines
from linemill.operators.traffic import FLOW_COLUMNS, FLOW_SCHEMA, parse_flow_lines
from linemill.storage.versioned import PartitionedTable, VersionedTable

RECORD, QUARANTINE = "record", "quarantine"
REJECT_SCHEMA = "file_path string, reason string, line string, kind string"

REQUEST_TYPES = {
    "line_id": "bigint",
    "client_ip": "string",
    "requested_at": "timestamp",
    "http_method": "string",
    "request_target": "string",
    "status_code": "int",
    "bytes_sent": "bigint",
    "referrer": "string",
    "user_agent": "string",
}


def with_record_kind(parsed: DataFrame) -> DataFrame:
    """Tag rows as record or quarantine; only quarantined rows keep their raw line and file path."""
    is_invalid = col("reason").isNotNull()
    return parsed.withColumns(
        {
            "kind": when(is_invalid, QUARANTINE).otherwise(RECORD),
            "file_path": when(is_invalid, col("file_path")),
            "line": when(is_invalid, col("line")),
        }
    )


def select_valid_records(table: VersionedTable) -> DataFrame:
    """Return valid records from a table partitioned by ``kind``, pruning quarantine partitions."""
    return table.read().filter(col("kind") == RECORD)


def select_quarantined_lines(table: VersionedTable, *columns: str) -> DataFrame:
    """Return quarantined lines, with file path and reason, from a table partitioned by ``kind``."""
    quarantined = table.read().filter(col("kind") == QUARANTINE)
    return quarantined.select(*columns, "line_id", "file_path", "reason", "line")


class FlowRecordTable:
    """Traffic records partitioned by ``log_date``. Reloading a day overwrites only that day."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"line_id bigint, log_date date, {FLOW_SCHEMA}, {REJECT_SCHEMA}"
        self.table = PartitionedTable(spark, path, schema, ["log_date", "kind"])

    def load(self, lines: DataFrame) -> None:
        """Load one or more complete days of log lines."""
        self.table.replace_partitions(with_record_kind(parse_flow_lines(lines)))

    def records(self) -> DataFrame:
        """Return the valid records."""
        return select_valid_records(self.table).select(
            "line_id", "log_date", *FLOW_COLUMNS
        )

    def quarantine(self) -> DataFrame:
        """Return the malformed lines with their rejection reason."""
        return select_quarantined_lines(self.table, "log_date")


class RequestTable:
    """Web requests partitioned by UTC ``request_date``. Loads append, as lines can arrive late."""

    def __init__(self, spark: SparkSession, path: str):
        request_ddl = ", ".join(
            f"{name} {data_type}" for name, data_type in REQUEST_TYPES.items()
        )
        schema = f"{request_ddl}, request_date date, {REJECT_SCHEMA}"
        self.table = VersionedTable(spark, path, schema, ["kind", "request_date"])

    def load(self, lines: DataFrame, label: str) -> bool:
        """Clean and append a batch of lines, unless this label was already committed."""
        parsed = parse_access_lines(lines).withColumns(
            {
                "reason": when(col("requested_at").isNull(), "bad_time"),
                "request_date": utc_date("requested_at"),
            }
        )
        return self.table.append(with_record_kind(parsed), label)

    def requests(self) -> DataFrame:
        """Return the valid requests, including ``request_date`` for partition pruning."""
        return select_valid_records(self.table).select(*REQUEST_TYPES, "request_date")

    def quarantine(self) -> DataFrame:
        """Return the lines that passed cleaning but have no valid timestamp."""
        return select_quarantined_lines(self.table)
