"""Streaming jobs that clean, route and aggregate logs by hour as files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from linemill.operators import logs
from linemill.operators.access import parse_valid_requests, count_by_hour
from linemill.sources.text import restore_leading_bom
from linemill.storage.versioned import KeyedTable
from linemill.streaming.base import StreamJob, create_update_writer


class LogCleaningStream(StreamJob):
    """Drops incomplete lines from a (file_path, line) stream and appends the rest to Parquet."""

    takes_raw_lines = True

    def __init__(
        self, spark: SparkSession, store: str, *, min_fields: int = logs.MIN_FIELDS
    ):
        super().__init__(spark, store)
        self.min_fields = min_fields
        self.output = f"{store}/lines"

    def writers(self, lines_df: DataFrame):
        valid_df = logs.drop_incomplete_lines(lines_df, self.min_fields).select(
            "file_path", "line"
        )
        return {
            "lines": valid_df.writeStream.format("parquet").option("path", self.output)
        }

    def read(self) -> DataFrame:
        return self.spark.read.schema("file_path string, line string").parquet(
            self.output
        )


class LogRoutingStream(StreamJob):
    """Appends each line to the text output ``route=target`` or ``route=other``.

    One entry in the sink's log commits a batch's files of both routes, so a stop between the two
    can neither lose nor repeat a line.
    """

    takes_raw_lines = True

    def __init__(self, spark: SparkSession, store: str, *, substring: str):
        super().__init__(spark, store)
        self.substring = substring
        self.output = f"{store}/routes"

    def writers(self, lines_df: DataFrame):
        routed_df = logs.route(lines_df, self.substring).select("route", "line")
        writer = routed_df.writeStream.format("text").partitionBy("route")
        return {"routes": writer.option("path", self.output)}

    def read(self) -> DataFrame:
        routed_df = restore_leading_bom(self.spark.read.text(self.output))
        # The route column comes from partition discovery, so it is missing until a line is written.
        route = (
            col("route") if "route" in routed_df.columns else lit(None).cast("string")
        )
        return routed_df.select(route.alias("route"), col("value").alias("line"))


class HourlyAccessStream(StreamJob):
    """Maintains request, error and byte counts per hour.

    There is no watermark: late data always updates its hour, and the state grows by only one row
    per hour.
    """

    def __init__(self, spark: SparkSession, store: str):
        super().__init__(spark, store)
        schema_ddl = "hour_start timestamp, request_count bigint, error_count bigint, bytes_sent bigint"
        self.hours = KeyedTable(spark, f"{store}/hours", schema_ddl, ["hour_start"])

    def writers(self, lines_df: DataFrame):
        return {
            "hours": create_update_writer(
                count_by_hour(parse_valid_requests(lines_df)), self.hours.upsert
            )
        }

    def read(self) -> DataFrame:
        return self.hours.read()
