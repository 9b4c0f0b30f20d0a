"""Aggregations, sorts, loads, audits and models for the archived phone traffic log."""

from pyspark.sql import DataFrame, SparkSession

from linemill.incremental.loads import FlowRecordTable
from linemill.incremental.traffic import DailyPhoneSketches, DailyTotals, is_late
from linemill.jobs.traffic import (
    RANKED_SCHEMA,
    rank_traffic,
    sort_traffic,
    total_traffic,
    write_sorted_by_flow,
)
from linemill.learning.forecast import TrafficForecast, WeeklyTraffic
from linemill.learning.segments import UsageSegments, compute_usage_features
from linemill.operators import sketches, traffic, traffic_audits, traffic_reports
from linemill.operators.ordering import with_row_number
from linemill.operators.traffic import FLOW_COLUMNS, FLOW_SCHEMA
from linemill.plans.rerun import run_on_restored_files
from linemill.plans.site import TARGET_SITE
from linemill.sinks.tables import write_table
from linemill.sinks.text import write_text
from linemill.sources.tables import read_table
from linemill.sources.text import read_output
from linemill.storage.workspace import new_temp_path, checkpoint_reliably
from linemill.streaming.backfill import backfill
from linemill.streaming.traffic import (
    FlowDeduplicationStream,
    FlowTotalsStream,
    QuotaAlertStream,
)


def _read_flow_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flow_log")


def _read_flow_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.flow_records(_read_flow_log(spark, data_dir))


def parse_flow_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse log lines with varying field counts into typed records."""
    return _read_flow_records(spark, data_dir).select("line_id", *FLOW_COLUMNS)


def flow_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum upload, download and total traffic per phone."""
    return traffic.sum_traffic_by_phone(_read_flow_records(spark, data_dir))


def bucket_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each record to a bucket by phone prefix."""
    return traffic.with_bucket(_read_flow_records(spark, data_dir)).select(
        "line_id", "phone", "bucket"
    )


def sort_flow_by_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to records in descending order of total traffic."""
    records = _read_flow_records(spark, data_dir).select(FLOW_COLUMNS)
    return with_row_number(records, traffic.traffic_desc_order(), many_ties=True)


def sort_within_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-phone totals with row numbers ordered by phone within each bucket."""
    return with_row_number(
        traffic.with_bucket(flow_totals(spark, data_dir)), ["phone"], ["bucket"]
    )


def sink_prefix_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the totals as sorted text partitioned by bucket and read them back."""
    output = new_temp_path(spark, "bucketed-totals")
    totals = traffic.with_bucket(flow_totals(spark, data_dir))
    write_text(totals, output, FLOW_COLUMNS, order_by=["phone"], divide_by="bucket")
    return read_output(spark, output, FLOW_SCHEMA, divided_by="bucket int")


def flow_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the totals job on the log files and return its output with line numbers."""
    output = run_on_restored_files(total_traffic, _read_flow_log(spark, data_dir))
    return read_output(spark, output, FLOW_SCHEMA, numbered=True)


def flow_totals_bucketed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the totals job and return its five buckets with per-bucket line numbers."""
    output = run_on_restored_files(
        total_traffic, _read_flow_log(spark, data_dir), bucketed=True
    )
    return read_output(
        spark, output, FLOW_SCHEMA, divided_by="bucket int", numbered=True
    )


def flow_sort_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sort job on the log files and return its output with line numbers."""
    output = run_on_restored_files(sort_traffic, _read_flow_log(spark, data_dir))
    return read_output(spark, output, FLOW_SCHEMA, numbered=True).select(
        "pos", *FLOW_COLUMNS
    )


def flow_sort_within_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export records to five sorted buckets and read them back with per-bucket line numbers."""
    output = new_temp_path(spark, "sorted-buckets")
    write_sorted_by_flow(
        _read_flow_records(spark, data_dir).select(FLOW_COLUMNS), output, bucketed=True
    )
    output_df = read_output(
        spark, output, FLOW_SCHEMA, divided_by="bucket int", numbered=True
    )
    return output_df.select("bucket", "pos", *FLOW_COLUMNS)


def flow_totals_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the rank job on exported totals and return phones by traffic with a running total."""
    totals_path = new_temp_path(spark, "totals")
    output = new_temp_path(spark, "ranked-totals")
    write_text(flow_totals(spark, data_dir), totals_path, FLOW_COLUMNS)
    rank_traffic(spark, totals_path, output, strict=True)
    return read_output(spark, output, RANKED_SCHEMA)


def flow_records_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log into a typed table partitioned by day, quarantining malformed lines."""
    table = FlowRecordTable(spark, new_temp_path(spark, "flow-records"))
    table.load(_read_flow_log(spark, data_dir))
    return table.records()


def flow_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write malformed lines to a quarantine table with their location and rejection reason."""
    rejects = traffic_audits.find_rejected_lines(_read_flow_log(spark, data_dir))
    return write_table(rejects, new_temp_path(spark, "flow-quarantine"))


def flow_totals_strict_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's strict validation outcome and write totals for fully valid files only."""
    outcomes, totals = traffic_audits.sum_traffic_by_file_atomically(
        _read_flow_log(spark, data_dir)
    )
    write_table(totals, new_temp_path(spark, "file-totals"))
    return outcomes


def flow_daily_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes that late-arriving files made to the stored daily totals."""
    log = _read_flow_log(spark, data_dir)
    totals = DailyTotals(spark, new_temp_path(spark, "daily-totals"))
    totals.add(log.filter(~is_late()), "on-time")
    totals.add(log.filter(is_late()), "late")
    return totals.changes("late").withColumnRenamed("added_count", "late_count")


def redelivered_flow_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find log files that duplicate an earlier file under a different name."""
    return traffic_audits.find_redelivered_files(_read_flow_log(spark, data_dir))


def flow_totals_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated totals along with the count and traffic of the duplicate lines."""
    return traffic_audits.sum_deduplicated_traffic(_read_flow_log(spark, data_dir))


def flow_prefix_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up phones, records and traffic by prefix, by bucket and overall to show bucket skew."""
    return traffic_reports.roll_up_prefixes(_read_flow_records(spark, data_dir))


def flow_top_phones_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten phones by traffic for each day and bucket."""
    return traffic_reports.get_top_phones_per_day(_read_flow_records(spark, data_dir))


def flow_top_records_per_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each phone's top three records by traffic, along with its total."""
    return traffic_reports.get_top_records_per_phone(
        _read_flow_records(spark, data_dir)
    )


def flow_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily, rolling seven-day and month-to-date traffic per phone."""
    return traffic_reports.compute_running_totals(_read_flow_records(spark, data_dir))


def flow_domain_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic, distinct phones and failed requests by domain."""
    return traffic_reports.sum_traffic_by_domain(_read_flow_records(spark, data_dir))


def flow_routed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each phone's traffic between the target site and all other sites."""
    return traffic_reports.split_by_target(
        _read_flow_records(spark, data_dir), TARGET_SITE
    )


def flow_unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with over ten times a phone's median traffic, due to abuse or a truncated line."""
    return traffic_reports.find_anomalous_days(_read_flow_records(spark, data_dir))


def phone_address_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group phones into connected components by shared address, with component size and traffic."""
    return traffic_reports.group_by_shared_address(_read_flow_records(spark, data_dir))


def approx_flow_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of record traffic per bucket."""
    return sketches.estimate_flow_quantiles(_read_flow_records(spark, data_dir))


def approx_active_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active phones per bucket, day and trailing week from stored daily sketches."""
    daily_sketches = DailyPhoneSketches(spark, new_temp_path(spark, "phone-sketches"))
    daily_sketches.load(_read_flow_log(spark, data_dir), "archive")
    return daily_sketches.active_phones()


def stream_flow_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals per phone and bucket with a streaming aggregation over the log."""
    return backfill(
        FlowTotalsStream(spark, new_temp_path(spark, "totals")),
        _read_flow_log(spark, data_dir),
    )


def stream_flow_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the log's records with a streaming job."""
    job = FlowDeduplicationStream(spark, new_temp_path(spark, "distinct-records"))
    return backfill(job, _read_flow_log(spark, data_dir))


def stream_flow_quota_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log and emit an alert when a phone reaches 50 MiB in a month."""
    return backfill(
        QuotaAlertStream(spark, new_temp_path(spark, "alerts")),
        _read_flow_log(spark, data_dir),
    )


def phone_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a clustering model, then assign each phone to one of four usage segments."""
    features = checkpoint_reliably(
        compute_usage_features(_read_flow_records(spark, data_dir))
    )
    model = UsageSegments.learn(features)
    model.save(spark, new_temp_path(spark, "usage-segments"))
    return model.assign(features)


def phone_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, then return actual and forecast traffic for the held-out last week."""
    history = WeeklyTraffic(_read_flow_records(spark, data_dir))
    model = TrafficForecast.learn(history.examples(week=1))
    model.save(spark, new_temp_path(spark, "traffic-forecast"))
    return model.predict(history.examples(week=0))
