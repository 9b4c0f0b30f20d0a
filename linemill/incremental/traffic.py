"""Traffic totals and sketches, updated incrementally without reprocessing old logs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, lit

from linemill.functions.numbers import checked_add, checked_sum
from linemill.functions.times import utc_date
from linemill.operators.sketches import estimate_active_phones, sketch_daily_phones
from linemill.operators.traffic import (
    FLOW_COLUMNS,
    FLOW_SCHEMA,
    flow_records,
    flow_sums,
)
from linemill.storage.versioned import KeyedTable, PartitionedTable
from linemill.storage.workspace import checkpoint_reliably


class PhoneTotals:
    """Running totals per phone. Each batch is applied exactly once, identified by its label."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{FLOW_SCHEMA}, record_count bigint, last_modified_at timestamp"
        self.table = KeyedTable(spark, path, schema, ["phone"])

    def merge(self, lines: DataFrame, label: str) -> bool:
        """Insert new phones and add to existing totals. Return False if already committed."""
        records = flow_records(lines).select(
            *FLOW_COLUMNS,
            lit(1).alias("record_count"),
            col("modified_at").alias("last_modified_at"),
        )
        return self.table.merge(records, _aggregate_phone_totals, label)

    def read(self) -> DataFrame:
        """Return the totals as of the last committed merge."""
        return self.table.read()


def _aggregate_phone_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("phone").agg(
        *flow_sums(),
        F.sum("record_count").alias("record_count"),
        F.max("last_modified_at").alias("last_modified_at"),
    )


def is_late() -> Column:
    """Check whether a line's file arrived more than one UTC day after its ``log_date``."""
    return datediff(utc_date("modified_at"), "log_date") > 1


class DailyTotals:
    """Totals per day and phone. A batch rewrites only the date partitions it affects."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "log_date date, phone string, sum_flow bigint, added_count bigint, old_sum_flow bigint"
        self.table = PartitionedTable(spark, path, schema, ["log_date"])

    def add(self, lines: DataFrame, label: str) -> bool:
        """Add a batch of log lines to the daily totals. Return False if already committed."""
        if self.table.has(label):
            return False
        batch_totals = checkpoint_reliably(
            flow_records(lines)
            .groupBy("log_date", "phone")
            .agg(
                checked_sum("sum_flow").alias("added_flow"),
                count("*").alias("added_count"),
            )
        )
        dates = [
            row.log_date for row in batch_totals.select("log_date").distinct().collect()
        ]
        existing = self.read().filter(col("log_date").isin(dates))
        total = checked_add(
            *(coalesce(c, lit(0)) for c in ("old_sum_flow", "added_flow"))
        )
        updated = (
            existing.withColumnRenamed("sum_flow", "old_sum_flow")
            .join(batch_totals, ["log_date", "phone"], "full")
            .withColumn("sum_flow", total)
        )
        return self.table.replace_partitions(
            updated.hint("rebalance", "log_date"), label
        )

    def read(self) -> DataFrame:
        """Return the current totals as (log_date, phone, sum_flow)."""
        return self.table.read().select("log_date", "phone", "sum_flow")

    def changes(self, label: str) -> DataFrame:
        """Return old and new totals for the rows a batch upserted; old is null for inserts."""
        upserted = self.table.read_commit(label).filter(col("added_count").isNotNull())
        return upserted.select(
            "log_date",
            "phone",
            "added_count",
            "old_sum_flow",
            col("sum_flow").alias("new_sum_flow"),
        )


class DailyPhoneSketches:
    """Cardinality sketches of active phones per day and bucket, merged for weekly estimates."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "log_date date, bucket int, record_count bigint, sketch binary"
        self.table = KeyedTable(spark, path, schema, ["log_date", "bucket"])

    def load(self, lines: DataFrame, label: str) -> bool:
        """Build and upsert the sketches for one or more complete days of log lines."""
        return self.table.upsert(sketch_daily_phones(flow_records(lines)), label)

    def active_phones(self) -> DataFrame:
        """Estimate distinct phones per bucket for each day and its trailing week."""
        return estimate_active_phones(self.table.read())
