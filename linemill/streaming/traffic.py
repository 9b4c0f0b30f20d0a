"""Totals, deduplication and quota alerts on a stream of traffic log lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, greatest, lit, struct, trunc

from linemill.functions.numbers import checked_add, checked_sum
from linemill.functions.routing import PHONE_BUCKETS, PrefixBuckets
from linemill.operators import traffic
from linemill.operators.lookup import lookup_join
from linemill.operators.ordering import RunningSum, with_window_columns
from linemill.sinks.quarantine import REJECTED_COLUMN, mark_rejects
from linemill.storage.versioned import KeyedTable, VersionedTable
from linemill.storage.workspace import checkpoint_reliably
from linemill.streaming.base import (
    StreamJob,
    batch_label,
    create_update_writer,
    create_foreach_batch_writer,
)

DEFAULT_QUOTA_BYTES = 50 * 1024 * 1024


class FlowTotalsStream(StreamJob):
    """Maintains totals per phone, partitioned by bucket, and quarantines malformed lines."""

    def __init__(
        self, spark: SparkSession, store: str, buckets: PrefixBuckets = PHONE_BUCKETS
    ):
        super().__init__(spark, store)
        self.buckets = buckets
        schema_ddl = f"{traffic.FLOW_SCHEMA}, bucket int"
        self.totals = KeyedTable(
            spark, f"{store}/totals", schema_ddl, ["bucket", "phone"], ["bucket"]
        )
        schema_ddl = "file_path string, reason string, line string"
        self.rejects = VersionedTable(spark, f"{store}/quarantine", schema_ddl)

    def writers(self, lines_df: DataFrame):
        return {"totals": lines_df.writeStream.foreachBatch(self._process)}

    def read(self) -> DataFrame:
        return self.totals.read()

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their source file and rejection reason."""
        return self.rejects.read_in_step_with(self.totals)

    def _process(self, lines_df: DataFrame, batch_id: int) -> None:
        """Compute a batch's subtotals and rejected lines in a single pass, then commit both."""
        label = batch_label(batch_id)
        is_rejected = col(REJECTED_COLUMN).isNotNull()
        flagged_df = mark_rejects(
            traffic.parse_flow_lines(lines_df), "phone", "up_flow", "down_flow"
        )
        subtotals_df = checkpoint_reliably(
            traffic.sum_traffic_by_phone(flagged_df, REJECTED_COLUMN)
        )
        self.rejects.append(
            subtotals_df.filter(is_rejected).select(f"{REJECTED_COLUMN}.*"), label
        )
        self.totals.merge(subtotals_df.filter(~is_rejected), self._totals_of, label)

    def _totals_of(self, subtotals_df: DataFrame) -> DataFrame:
        return traffic.with_bucket(
            traffic.sum_traffic_by_phone(subtotals_df), self.buckets
        )


class FlowDeduplicationStream(StreamJob):
    """Appends each distinct record line to a table once, no matter how late its duplicates arrive.

    ``dropDuplicates`` would send every duplicate of a line to one task. An aggregation combines
    duplicates before the shuffle instead, and tracks the timestamps of the first and last batch
    containing the line: a line is new exactly when the two are equal.
    """

    def __init__(self, spark: SparkSession, store: str):
        super().__init__(spark, store)
        schema_ddl = "line string, phone string, up_flow bigint, down_flow bigint"
        self.records = VersionedTable(spark, f"{store}/records", schema_ddl)

    def writers(self, lines_df: DataFrame):
        batch_times_df = (
            traffic.flow_records(lines_df)
            .withColumn("batch_time", current_timestamp())
            .groupBy("line")
            .agg(F.min("batch_time").alias("first"), F.max("batch_time").alias("last"))
        )
        new_lines_df = batch_times_df.filter(col("first") == col("last")).select("line")
        records_df = traffic.flow_records(new_lines_df).select(
            self.records.schema.names
        )
        return {"records": create_update_writer(records_df, self.records.append)}

    def read(self) -> DataFrame:
        return self.records.read()


class QuotaAlertStream(StreamJob):
    """Emits one alert per phone and month, for the first record at which usage reaches the quota.

    Lines must arrive ordered by ``modified_at``, then ``line_id``. A per-key state function would
    process all of a hot key's records in one task. Instead, each batch is aggregated first, and a
    distributed running sum is computed only for the phones that might reach the quota in it.
    """

    _KEY = ["phone", "month_start"]

    def __init__(
        self, spark: SparkSession, store: str, quota: int = DEFAULT_QUOTA_BYTES
    ):
        super().__init__(spark, store)
        self.quota = quota
        key_ddl = "phone string, month_start date"
        alert_ddl = "line_id bigint, alerted_at timestamp, running_flow bigint"
        self.alerts = VersionedTable(
            spark, f"{store}/alerts", f"{key_ddl}, {alert_ddl}"
        )
        self.usage = KeyedTable(
            spark,
            f"{store}/usage",
            f"{key_ddl}, used bigint",
            self._KEY,
            ["month_start"],
        )

    def writers(self, lines_df: DataFrame):
        month_start = trunc("log_date", "month").alias("month_start")
        records_df = traffic.flow_records(lines_df)
        records_df = records_df.select(
            "phone", month_start, "modified_at", "line_id", "sum_flow"
        )
        return {"alerts": create_foreach_batch_writer(records_df, self._process)}

    def read(self) -> DataFrame:
        return self.alerts.read()

    def _process(self, records_df: DataFrame, label: str) -> None:
        """Commit a batch's alerts before its usage, so a replay still sees the pre-batch usage."""
        if self.usage.has(label):
            return
        (first_month,) = records_df.agg(F.min("month_start")).first()
        month_filter = col("month_start") >= lit(first_month)
        usage_df = checkpoint_reliably(
            records_df.groupBy(self._KEY)
            .agg(
                checked_sum("sum_flow").alias("added"),
                checked_sum(greatest("sum_flow", lit(0))).alias("most_added"),
            )
            .join(self.usage.read().filter(month_filter), self._KEY, "left")
            .fillna(0, ["used"])
        )
        candidates_df = (
            usage_df.filter(checked_add("used", "most_added") >= self.quota)
            .join(self.alerts.read().filter(month_filter), self._KEY, "left_anti")
            .select(*self._KEY, "used")
        )
        self.alerts.append(self._first_crossings(records_df, candidates_df), label)
        self.usage.upsert(
            usage_df.withColumn("used", checked_add("used", "added")), label
        )
        self.alerts.fold()

    def _first_crossings(
        self, records_df: DataFrame, candidates_df: DataFrame
    ) -> DataFrame:
        running_totals_df = with_window_columns(
            lookup_join(records_df, candidates_df, self._KEY, "inner"),
            ["modified_at", "line_id"],
            self._KEY,
            added=RunningSum("sum_flow"),
        ).withColumn("running_flow", checked_add("used", "added"))
        alert_struct = struct(
            col("modified_at").alias("alerted_at"), "line_id", "running_flow"
        )
        return (
            running_totals_df.filter(col("running_flow") >= self.quota)
            .groupBy(self._KEY)
            .agg(F.min(alert_struct).alias("first"))
            .select(*self._KEY, "first.*")
        )
