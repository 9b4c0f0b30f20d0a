"""Aggregate or sort traffic logs and write ``phone<TAB>up<TAB>down<TAB>sum`` lines."""

from pyspark.sql import DataFrame, SparkSession

from linemill.functions.routing import PHONE_BUCKETS, PrefixBuckets
from linemill.operators import traffic
from linemill.operators.traffic import FLOW_COLUMNS
from linemill.operators.traffic_reports import rank_phones
from linemill.sinks.quarantine import REJECTED_COLUMN, mark_rejects, screened
from linemill.sinks.text import write_text
from linemill.sources.text import read_lines, read_written_lines
from linemill.storage.filesystem import raise_if_exists

RANKED_SCHEMA = f"{traffic.FLOW_SCHEMA}, pos bigint, running_flow bigint"


def total_traffic(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    bucketed: bool = False,
    buckets: PrefixBuckets | None = None,
    strict: bool = False,
) -> None:
    """Sum traffic per phone and write it sorted by phone, optionally partitioned by bucket.

    Set ``bucketed`` to use the default phone buckets, or pass custom ``buckets``. Malformed lines
    are quarantined, or fail the job in ``strict`` mode.
    """
    raise_if_exists(spark, output)
    flagged_df = _read_with_reject_flags(spark, source, traffic.LOG_PHONE_FIELD)
    with screened(
        traffic.sum_traffic_by_phone(flagged_df, REJECTED_COLUMN),
        output,
        "traffic",
        strict,
    ) as totals:
        _write_flows(totals, output, bucketed, buckets, order_by=["phone"])


def sort_traffic(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    from_totals: bool = False,
    bucketed: bool = False,
    buckets: PrefixBuckets | None = None,
    strict: bool = False,
) -> None:
    """Sort records by total traffic in descending order, optionally partitioned by bucket.

    The input is the raw log or, with ``from_totals``, the output of `total_traffic`.
    """
    raise_if_exists(spark, output)
    phone_field = traffic.OUTPUT_PHONE_FIELD if from_totals else traffic.LOG_PHONE_FIELD
    with screened(
        _read_with_reject_flags(spark, source, phone_field), output, "traffic", strict
    ) as records:
        write_sorted_by_flow(records, output, bucketed, buckets)


def rank_traffic(
    spark: SparkSession, source: str, output: str, *, strict: bool = False
) -> None:
    """Sort the output of `total_traffic`, adding each phone's rank and the running total."""
    raise_if_exists(spark, output)
    flagged_df = _read_with_reject_flags(spark, source, traffic.OUTPUT_PHONE_FIELD)
    with screened(flagged_df, output, "traffic", strict) as totals:
        ranked_df = rank_phones(totals)
        write_text(
            ranked_df, output, ranked_df.columns, order_by=["pos"], folder_is_ours=True
        )


def write_sorted_by_flow(
    records: DataFrame,
    output: str,
    bucketed: bool = False,
    buckets: PrefixBuckets | None = None,
) -> None:
    """Write records in the `sort_traffic` output format. The caller must validate ``output``."""
    sort_options = {"order_by": traffic.traffic_desc_order(), "many_ties": True}
    _write_flows(records, output, bucketed, buckets, **sort_options)


def _read_with_reject_flags(
    spark: SparkSession, source: str, phone_field: int
) -> DataFrame:
    reader = (
        read_lines if phone_field == traffic.LOG_PHONE_FIELD else read_written_lines
    )
    return mark_rejects(
        traffic.parse_flow_lines(reader(spark, source), phone_field), *FLOW_COLUMNS
    )


def _write_flows(
    df: DataFrame, output: str, bucketed: bool, buckets: PrefixBuckets | None, **layout
) -> None:
    if bucketed or buckets:
        buckets = buckets or PHONE_BUCKETS
        df = traffic.with_bucket(df, buckets)
        layout.update(divide_by="bucket", divisions=buckets.numbers)
    write_text(df, output, FLOW_COLUMNS, folder_is_ours=True, **layout)
