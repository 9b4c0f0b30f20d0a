"""Reports on parsed traffic records.

Each report aggregates to one row per phone, or per phone and day, before applying a window
function. This avoids skew even when a single phone accounts for a third of all records.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    get,
    grouping,
    lit,
    nullif,
    row_number,
    size,
    trunc,
    try_divide,
    try_multiply,
    unix_date,
    when,
)

from linemill.functions.numbers import checked_add, checked_sum, floor_div
from linemill.functions.routing import PHONE_BUCKETS, PrefixBuckets
from linemill.functions.text import ascii_lower, field
from linemill.functions.times import DAYS_PER_WEEK
from linemill.operators.graph import connected_components
from linemill.operators.lookup import lookup_join
from linemill.operators.ordering import (
    RowNumber,
    RunningSum,
    with_window_columns,
    top_n_per_group,
)
from linemill.operators.traffic import (
    flow_sums,
    traffic_desc_order,
    sum_traffic_by_phone,
    with_bucket,
)
from linemill.storage.workspace import checkpoint_reliably

# Index of each optional middle field, and the minimum field count of a record that includes it.
ADDRESS_FIELD, FIELDS_WITH_ADDRESS = 3, 6
DOMAIN_FIELD, FIELDS_WITH_DOMAIN = 4, 7
STATUS_FIELD, STATUS_OK = -1, "200"


def rank_phones(totals: DataFrame) -> DataFrame:
    """Add each phone's rank by traffic and the cumulative traffic through that rank."""
    return with_window_columns(
        totals,
        traffic_desc_order(),
        pos=RowNumber(),
        running_flow=RunningSum("sum_flow"),
    )


def roll_up_prefixes(
    records: DataFrame, buckets: PrefixBuckets = PHONE_BUCKETS
) -> DataFrame:
    """Roll up phones, records and traffic at the ``prefix``, ``bucket`` and ``all`` grains."""
    prefix_length = max(map(len, buckets.prefixes), default=0)
    phone_totals = records.groupBy("phone").agg(
        count("*").alias("record_count"), *flow_sums()
    )
    grain = get(
        lit(["prefix", "bucket", "all"]), grouping("prefix") + grouping("bucket")
    )
    return (
        with_bucket(phone_totals, buckets)
        .withColumn("prefix", F.substring("phone", 1, prefix_length))
        .rollup("bucket", "prefix")
        .agg(
            grain.alias("grain"),
            coalesce("prefix", col("bucket").cast("string"), lit("")).alias(
                "group_name"
            ),
            count("*").alias("phone_count"),
            F.sum("record_count").alias("record_count"),
            *flow_sums(),
        )
        .drop("bucket", "prefix")
    )


def get_top_phones_per_day(
    records: DataFrame, n: int = 10, buckets: PrefixBuckets = PHONE_BUCKETS
) -> DataFrame:
    """Return the top ``n`` phones by traffic for each day and bucket."""
    daily_totals = with_bucket(sum_traffic_by_phone(records, "log_date"), buckets)
    top_phones = top_n_per_group(
        daily_totals, ["log_date", "bucket"], [desc("sum_flow"), "phone"], n
    )
    return top_phones.select("log_date", "bucket", "pos", "phone", "sum_flow")


def get_top_records_per_phone(records: DataFrame, n: int = 3) -> DataFrame:
    """Return each phone's top ``n`` records by traffic with its total, to explain high totals."""
    records = checkpoint_reliably(records.select("phone", "line_id", "sum_flow"))
    top_records = top_n_per_group(records, ["phone"], [desc("sum_flow"), "line_id"], n)
    totals = records.groupBy("phone").agg(checked_sum("sum_flow").alias("phone_flow"))
    return top_records.join(totals, "phone").select(
        "phone", "pos", "line_id", "sum_flow", "phone_flow"
    )


def compute_running_totals(records: DataFrame) -> DataFrame:
    """Compute each phone's daily, trailing seven-day and month-to-date traffic."""
    date_window = Window.partitionBy("phone").orderBy(unix_date("log_date"))
    week_window = date_window.rangeBetween(1 - DAYS_PER_WEEK, 0)
    month_window = Window.partitionBy("phone", trunc("log_date", "month")).orderBy(
        "log_date"
    )
    return _sum_daily_traffic(records).withColumns(
        {
            "week_flow": checked_sum("day_flow", over=week_window),
            "month_flow": checked_sum("day_flow", over=month_window),
        }
    )


def find_anomalous_days(
    records: DataFrame, factor: int = 10, min_active_days: int = 7
) -> DataFrame:
    """Find days when a phone's traffic exceeds ``factor`` times its daily (lower) median."""
    rank_window = (
        Window.partitionBy("phone")
        .orderBy("day_flow")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_median_row = col("place") == floor_div(col("active_days") + 1, 2)
    median = col("median_flow")
    return (
        _sum_daily_traffic(records)
        .withColumns(
            {
                "place": row_number().over(rank_window),
                "active_days": count("*").over(full_window),
            }
        )
        .withColumn(
            "median_flow", F.max(when(is_median_row, col("day_flow"))).over(full_window)
        )
        .filter(col("active_days") >= min_active_days)
        .filter((median > 0) & (col("day_flow") > try_multiply(median, lit(factor))))
        .select("phone", "log_date", "day_flow", median, col("active_days").cast("int"))
    )


def sum_traffic_by_domain(records: DataFrame) -> DataFrame:
    """Aggregate records, distinct phones, failed requests and traffic by visited domain.

    Records without a domain are grouped under the empty string.
    """
    has_domain = size("fields") >= FIELDS_WITH_DOMAIN
    domain = when(has_domain, ascii_lower(field(DOMAIN_FIELD))).otherwise("")
    return (
        records.groupBy(domain.alias("domain"), "phone")
        .agg(
            count("*").alias("record_count"),
            count_if(field(STATUS_FIELD) != STATUS_OK).alias("failed_count"),
            *flow_sums(),
        )
        .groupBy("domain")
        .agg(
            F.sum("record_count").alias("record_count"),
            count("*").alias("phone_count"),
            F.sum("failed_count").alias("failed_count"),
            *flow_sums(),
        )
    )


def split_by_target(records: DataFrame, substring: str) -> DataFrame:
    """Split each phone's traffic by whether the record's line contains ``substring``."""
    is_target = col("line").contains(substring)
    totals = records.groupBy("phone").agg(
        checked_sum(when(is_target, col("sum_flow"))).alias("target_flow"),
        checked_sum(when(~is_target, col("sum_flow"))).alias("other_flow"),
    )
    target_share = try_divide("target_flow", checked_add("target_flow", "other_flow"))
    return totals.withColumn("target_share", target_share)


def group_by_shared_address(records: DataFrame) -> DataFrame:
    """Group phones into connected components by shared address, labelled by their minimum phone.

    Each phone gets an edge only to the minimum phone of each of its addresses. This yields the
    same components as connecting all pairs, but needs just one edge per phone and address, even
    if millions of phones share an address.
    """
    is_linkable = (size("fields") >= FIELDS_WITH_ADDRESS) & (col("phone") != "")
    address = when(is_linkable, nullif(field(ADDRESS_FIELD), lit("")))
    subtotals = checkpoint_reliably(
        records.groupBy("phone", address.alias("address")).agg(
            checked_sum("sum_flow").alias("sum_flow")
        )
    )
    phone_addresses = subtotals.filter(col("address").isNotNull())
    shared_addresses = (
        phone_addresses.groupBy("address")
        .agg(F.min("phone").alias("dst"), count("*").alias("phones"))
        .filter(col("phones") > 1)
    )
    edges = lookup_join(phone_addresses, shared_addresses, "address", "inner").select(
        col("phone").alias("src"), "dst"
    )
    components = connected_components(edges).withColumnRenamed("node", "phone")
    phone_totals = checkpoint_reliably(
        subtotals.groupBy("phone")
        .agg(checked_sum("sum_flow").alias("sum_flow"))
        .join(components, "phone", "left")
        .withColumn("component", coalesce("component", "phone"))
    )
    group_totals = phone_totals.groupBy("component").agg(
        F.min("phone").alias("group_phone"),
        count("*").alias("group_size"),
        checked_sum("sum_flow").alias("group_flow"),
    )
    phone_groups = lookup_join(phone_totals, group_totals, "component")
    return phone_groups.select("phone", "group_phone", "group_size", "group_flow")


def _sum_daily_traffic(records: DataFrame) -> DataFrame:
    return records.groupBy("phone", "log_date").agg(
        checked_sum("sum_flow").alias("day_flow")
    )
