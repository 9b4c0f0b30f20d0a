"""Parse order and product lines, and enrich order lines with product names.

Lines are tab-separated. An order line starts with id, pid and amount, a product line with pid and
name; extra fields are ignored. Ids are compared as strings, so ``01`` does not match ``1``. Joins
never duplicate or drop order lines: the last product line for a pid provides the name, and an
order with no matching product gets a null name.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, size, struct, when

from linemill.functions.columns import cached_expression, with_pushdown_barrier
from linemill.functions.numbers import parse_strict_integer
from linemill.functions.text import TAB, field, line_fields
from linemill.operators.lookup import lookup_join, salted_join

# Flags that identify the two record types in a mixed folder.
ORDER_FLAG = "order"
PRODUCT_FLAG = "pd"

ENRICHED_ORDER_COLUMNS = ["id", "pname", "amount"]


def parse_order_lines(lines: DataFrame, *, check_amount: bool = True) -> DataFrame:
    """Add ``id``, ``pid``, ``amount`` and a rejection ``reason``, which is null for valid lines.

    The amount must be a 32-bit integer; if ``check_amount`` is false, it is kept as a string.
    """
    reason = coalesce("reason", when(isnull("amount"), "bad_amount"))
    return _parse_lines(lines, _order_struct(check_amount)).withColumn("reason", reason)


def parse_product_lines(lines: DataFrame) -> DataFrame:
    """Add ``pid``, ``pname`` and a rejection ``reason``, which is null for valid lines."""
    return _parse_lines(lines, _product_struct())


def parse_order_records(lines: DataFrame, *, check_amount: bool = True) -> DataFrame:
    """Parse order lines and keep only the valid records."""
    parsed = parse_order_lines(lines, check_amount=check_amount)
    return parsed.filter("reason IS NULL").drop("reason", "line")


def parse_product_records(lines: DataFrame) -> DataFrame:
    """Parse product lines and keep only the valid records."""
    return parse_product_lines(lines).filter("reason IS NULL").drop("reason", "line")


def product_version_struct() -> Column:
    """Return a struct that orders product lines by precedence: file path, then line id."""
    return struct("file_path", "line_id", "pname")


def winning_lines(products: DataFrame) -> DataFrame:
    """Deduplicate products, keeping the last line per pid: (pid, file_path, line_id, pname)."""
    return (
        products.groupBy("pid")
        .agg(F.max(product_version_struct()).alias("last"))
        .select("pid", "last.*")
    )


def get_latest_product_names(products: DataFrame) -> DataFrame:
    """Return the latest (pid, pname) for each product."""
    return winning_lines(products).select("pid", "pname")


def enrich_orders(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``pname`` to each order line, using a broadcast join if the names are small enough."""
    return lookup_join(orders, get_latest_product_names(products), "pid")


def enrich_orders_with_salted_join(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Like `enrich_orders`, for a catalog known to be large; hot pids are salted to reduce skew."""
    return salted_join(orders, get_latest_product_names(products), ["pid"])


def union_records(
    orders: DataFrame, products: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Union orders and products, tagged by ``flag``; missing columns are set to empty or 0."""
    orders = orders.withColumns({"flag": lit(ORDER_FLAG), "pname": lit("")})
    products = products.withColumns(
        {"flag": lit(PRODUCT_FLAG), "id": lit(""), "amount": lit(0)}
    )
    columns = [*passthrough_columns, "flag", "id", "pid", "amount", "pname"]
    return orders.select(columns).union(products.select(columns))


def get_product_names_as_of(as_of_df: DataFrame, products: DataFrame) -> DataFrame:
    """Return point-in-time product names for each distinct (pid, modified_at) in ``as_of_df``.

    Adds ``pname_then``, from the lines that had arrived by that time; ``pname_now``, from all
    lines; and ``first_landed_at`` and ``first_pname``, from when the product first appeared.

    This as-of join unions each pid's updates and lookup times and orders them in one window. Both
    sides are first reduced to one row per timestamp, so the window size is bounded by the number
    of file deliveries, regardless of how many lines the product has.
    """
    lookup_keys = (
        as_of_df.select("pid", "modified_at").distinct().withColumn("asked", lit(True))
    )
    product_updates = products.groupBy("pid", "modified_at").agg(
        F.max(product_version_struct()).alias("best")
    )
    as_of_window = Window.partitionBy("pid").orderBy("modified_at")
    full_window = as_of_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    update_struct = when(col("best").isNotNull(), struct("modified_at", "best.pname"))
    return (
        lookup_keys.unionByName(product_updates, allowMissingColumns=True)
        .withColumns(
            {
                "then": F.max("best").over(as_of_window),
                "now": F.max("best").over(full_window),
                "first": F.min(update_struct).over(full_window),
            }
        )
        .filter("asked")
        .select(
            "pid",
            "modified_at",
            col("then.pname").alias("pname_then"),
            col("now.pname").alias("pname_now"),
            col("first.modified_at").alias("first_landed_at"),
            col("first.pname").alias("first_pname"),
        )
    )


def _parse_lines(lines: DataFrame, record_expr: Column) -> DataFrame:
    return lines.withColumn("fields", line_fields(TAB)).select(
        *lines.columns, record_expr
    )


@cached_expression
def _order_struct(check_amount: bool) -> Column:
    amount = parse_strict_integer(field(3), "int") if check_amount else field(3)
    return with_pushdown_barrier(
        id=field(1), pid=field(2), amount=amount, reason=_malformed_line_reason(3)
    )


@cached_expression
def _product_struct() -> Column:
    return with_pushdown_barrier(
        pid=field(1), pname=field(2), reason=_malformed_line_reason(2)
    )


def _malformed_line_reason(min_fields: int) -> Column:
    return (
        when(col("line").isNull(), "null_line")
        .when(col("line") == "", "empty_line")
        .when(size("fields") < min_fields, "too_few_fields")
    )
