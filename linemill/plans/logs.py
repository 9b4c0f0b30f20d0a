"""Plans for cleaning, routing and analyzing the archived URL log and access log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linemill.incremental.loads import RequestTable
from linemill.jobs.logs import CLEANED_ROUTES, clean_log, route_log, write_sorted_routes
from linemill.learning.templates import learn_templates
from linemill.operators import access, logs
from linemill.operators.graph import page_rank
from linemill.operators.ordering import with_row_number
from linemill.plans.rerun import run_on_restored_files
from linemill.plans.site import OWN_SITE_URL, SITE_ROUTES, TARGET_SITE
from linemill.sinks.text import write_text
from linemill.sources.tables import read_table
from linemill.sources.text import read_output
from linemill.storage.workspace import new_temp_path
from linemill.streaming.backfill import backfill, backfill_as_text
from linemill.streaming.logs import (
    HourlyAccessStream,
    LogCleaningStream,
    LogRoutingStream,
)


def _read_url_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "url_log")


def _read_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_log")


def _read_routed_output(spark: SparkSession, output: str) -> DataFrame:
    output_df = read_output(
        spark, output, "line string", divided_by="route string", numbered=True
    )
    return output_df.select("route", "pos", "line")


def route_by_substring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each URL log line as ``target`` or ``other``."""
    return logs.route(_read_url_log(spark, data_dir), TARGET_SITE).select(
        "route", "line"
    )


def sort_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the URL log lines in byte order, keeping duplicates."""
    lines = (
        _read_url_log(spark, data_dir).select("line").filter(col("line").isNotNull())
    )
    return with_row_number(lines, ["line"], many_ties=True)


def sink_routed_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the URL log table to two sorted text outputs in one pass and read them back."""
    output = new_temp_path(spark, "routes")
    write_sorted_routes(route_by_substring(spark, data_dir), output)
    output_df = read_output(spark, output, "line string", divided_by="route string")
    return output_df.select("route", "line")


def log_routing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the routing job on the URL log files and return both outputs with line positions."""
    return _read_routed_output(
        spark,
        run_on_restored_files(
            route_log, _read_url_log(spark, data_dir), substring=TARGET_SITE
        ),
    )


def log_multi_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each URL log line using the site rules, writing one text output per route."""
    routed = logs.route_many(_read_url_log(spark, data_dir), SITE_ROUTES)
    write_text(routed, new_temp_path(spark, "routes"), ["line"], divide_by="route")
    return routed.select("line_id", "route", "line")


def routed_host_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count URL log lines by route and host."""
    return logs.count_routed_hosts(_read_url_log(spark, data_dir), TARGET_SITE)


def stream_log_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the streaming routing job from the URL log files and return both outputs."""
    job = LogRoutingStream(spark, new_temp_path(spark, "routes"), substring=TARGET_SITE)
    return backfill_as_text(job, _read_url_log(spark, data_dir))


def filter_min_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the access log lines that have more than eleven fields, with their file paths."""
    return logs.drop_incomplete_lines(_read_access_log(spark, data_dir)).select(
        "file_path", "line"
    )


def log_cleaning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job on the access log files and return its output."""
    return read_output(
        spark,
        run_on_restored_files(clean_log, _read_access_log(spark, data_dir)),
        "line string",
    )


def log_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lines kept and dropped by cleaning, per file and field count."""
    return logs.audit_cleaning(_read_access_log(spark, data_dir))


def log_clean_and_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the access log into sorted target, other and dropped outputs, with line positions."""
    output = new_temp_path(spark, "routes")
    routed = logs.clean_and_route(_read_access_log(spark, data_dir), TARGET_SITE)
    write_sorted_routes(routed, output, CLEANED_ROUTES)
    return _read_routed_output(spark, output)


def stream_log_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the streaming cleaning job from the access log and return the retained lines."""
    return backfill(
        LogCleaningStream(spark, new_temp_path(spark, "clean")),
        _read_access_log(spark, data_dir),
    )


def log_line_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine access log templates to show which formats cleaning drops and which unexpected ones pass."""
    return learn_templates(_read_access_log(spark, data_dir))


def access_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned access log into a typed table partitioned by request date."""
    table = RequestTable(spark, new_temp_path(spark, "requests"))
    table.load(_read_access_log(spark, data_dir), "archive")
    return table.requests().drop("request_date")


def access_daily_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most requested pages per day, with their distinct visitor counts."""
    return access.top_pages_per_day(
        access.parse_valid_requests(_read_access_log(spark, data_dir))
    )


def access_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each client's requests using a 30-minute inactivity timeout."""
    return access.sessionize(
        access.parse_valid_requests(_read_access_log(spark, data_dir))
    )


def stream_access_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the streaming hourly totals of requests, errors and bytes from the access log."""
    return backfill(
        HourlyAccessStream(spark, new_temp_path(spark, "hours")),
        _read_access_log(spark, data_dir),
    )


def page_link_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank for the site's pages from the referrer links in the access log."""
    return page_rank(
        access.extract_referrer_links(_read_access_log(spark, data_dir), OWN_SITE_URL)
    )
