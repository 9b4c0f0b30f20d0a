"""Parsing, aggregation and sort order for the phone traffic log.

Lines are tab-separated: record id, phone, address, domain, bytes up, bytes down, status. The
middle fields are optional, so the two byte counts are indexed from the end of the line. Phone
numbers are treated as strings and are not normalized.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, desc, isnull, when

from linemill.functions.columns import cached_expression, with_pushdown_barrier
from linemill.functions.numbers import checked_add, checked_sum, parse_strict_integer
from linemill.functions.routing import PHONE_BUCKETS, PrefixBuckets
from linemill.functions.text import TAB, field, line_fields

FLOW_COLUMNS = ["phone", "up_flow", "down_flow", "sum_flow"]
FLOW_SCHEMA = "phone string, up_flow bigint, down_flow bigint, sum_flow bigint"

# Field indexes are 1-based; negative indexes count from the end. Output lines (phone, up, down,
# sum) use the same byte count indexes as log lines; only the phone index differs.
LOG_PHONE_FIELD = 2
OUTPUT_PHONE_FIELD = 1
UP_FIELD = -3
DOWN_FIELD = -2


def parse_flow_lines(lines: DataFrame, phone_field: int = LOG_PHONE_FIELD) -> DataFrame:
    """Parse each line, adding ``fields``, the flow columns and a rejection ``reason``.

    Valid records have a null ``reason``. Invalid lines have null flow columns and a reason of
    ``null_line``, ``too_few_fields``, ``bad_up`` or ``bad_down``.
    """
    extracted_cols, validated_cols = _build_parse_expressions(phone_field)
    split_df = lines.withColumn("fields", line_fields(TAB))
    return split_df.select(*lines.columns, extracted_cols).withColumns(validated_cols)


def flow_records(lines: DataFrame, phone_field: int = LOG_PHONE_FIELD) -> DataFrame:
    """Return only the valid records, with ``fields`` and the flow columns added."""
    return parse_flow_lines(lines, phone_field).filter("reason IS NULL").drop("reason")


@cached_expression
def flow_sums() -> tuple[Column, ...]:
    """Return the ``up_flow``, ``down_flow`` and ``sum_flow`` aggregates for records or subtotals."""
    up = checked_sum("up_flow")
    down = checked_sum("down_flow")
    return (
        up.alias("up_flow"),
        down.alias("down_flow"),
        checked_add(up, down).alias("sum_flow"),
    )


def sum_traffic_by_phone(records: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Sum traffic by phone and any additional grouping columns."""
    return records.groupBy("phone", *extra_group_cols).agg(*flow_sums())


def with_bucket(df: DataFrame, buckets: PrefixBuckets = PHONE_BUCKETS) -> DataFrame:
    """Add a ``bucket`` column based on the phone prefix."""
    return df.withColumn("bucket", buckets.of("phone"))


def traffic_desc_order() -> list[Column]:
    """Return sort keys for descending total traffic, with deterministic tie-breakers."""
    return [desc("sum_flow"), asc("phone"), asc("up_flow")]


@cached_expression
def _build_parse_expressions(phone_field: int) -> tuple[Column, dict[str, Column]]:
    extracted_cols = with_pushdown_barrier(
        fields="fields",
        phone=field(phone_field),
        up_flow=parse_strict_integer(field(UP_FIELD)),
        down_flow=parse_strict_integer(field(DOWN_FIELD)),
    )
    up, down = col("up_flow"), col("down_flow")
    is_valid = up.isNotNull() & down.isNotNull()
    reason = (
        when(isnull("line"), "null_line")
        .when(field(UP_FIELD).isNull(), "too_few_fields")
        .when(up.isNull(), "bad_up")
        .otherwise("bad_down")
    )
    flow_exprs = zip(FLOW_COLUMNS, [col("phone"), up, down, checked_add(up, down)])
    validated_cols = {name: when(is_valid, expr) for name, expr in flow_exprs}
    return extracted_cols, {**validated_cols, "reason": when(~is_valid, reason)}
