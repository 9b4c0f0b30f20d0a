"""Reports and audits on parsed orders and products."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    ltrim,
    sort_array,
    when,
)

from linemill.functions.numbers import parse_strict_integer
from linemill.functions.text import SPACE, remove_substring
from linemill.operators.lookup import lookup_join
from linemill.operators.ordering import (
    Lead,
    RowNumber,
    with_window_columns,
    with_row_number,
)
from linemill.operators.orders import (
    get_latest_product_names,
    enrich_orders,
    get_product_names_as_of,
)
from linemill.storage.workspace import checkpoint_reliably


def rank_products(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Rank the ordered pids by total amount. Orders are aggregated first, so the join is 1:1."""
    totals = orders.groupBy("pid").agg(
        count("*").alias("line_count"),
        count_distinct("id").alias("order_count"),
        F.sum("amount").alias("total_amount"),
    )
    enriched = totals.join(get_latest_product_names(products), "pid", "left")
    enriched = enriched.select(
        "pid", "pname", "line_count", "order_count", "total_amount"
    )
    return with_row_number(enriched, [desc("total_amount"), "pid"])


def summarize_orders(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per order id, with its totals and sorted distinct product names.

    Lines are partially aggregated in each task, so even a very large order shuffles only its
    totals and distinct names.
    """
    return (
        enrich_orders(orders.select("id", "pid", "amount"), products)
        .groupBy("id")
        .agg(
            count("*").alias("line_count"),
            F.sum("amount").alias("total_amount"),
            count_if(col("pname").isNull()).alias("unmatched_count"),
            sort_array(collect_set("pname")).alias("pnames"),
        )
    )


def audit_coverage(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return the unmatched pids on either side, labelled ``no_product`` or ``never_ordered``.

    For ``no_product``, ``near_pid`` is the smallest product pid that differs only in spaces and
    leading zeros, a mismatch typical of ids reformatted by a spreadsheet.
    """
    order_counts = orders.groupBy("pid").agg(count("*").alias("ordered"))
    product_counts = products.groupBy("pid").agg(count("*").alias("listed"))
    pids = checkpoint_reliably(
        order_counts.join(product_counts, "pid", "full").withColumn(
            "loose_pid", _normalize_pid("pid")
        )
    )
    no_product = col("listed").isNull()
    near_matches = (
        pids.filter(~no_product)
        .groupBy("loose_pid")
        .agg(F.min("pid").alias("near_pid"))
    )
    return lookup_join(
        pids.filter(no_product | col("ordered").isNull()), near_matches, "loose_pid"
    ).select(
        "pid",
        when(no_product, "no_product").otherwise("never_ordered").alias("problem"),
        coalesce("ordered", "listed").alias("line_count"),
        when(no_product, col("near_pid")).alias("near_pid"),
    )


def reconcile_join_modes(
    orders: DataFrame, file_products: DataFrame, folder_products: DataFrame
) -> DataFrame:
    """Return the order lines whose output differs between the lookup join and the folder join.

    ``orders`` must have string amounts. The lookup join passes them through and uses only
    ``file_products``; the folder join parses them and uses ``folder_products``.
    """
    folder_pnames = get_latest_product_names(folder_products).withColumnRenamed(
        "pname", "folder_pname"
    )
    lookup_pnames = get_latest_product_names(file_products).withColumnRenamed(
        "pname", "lookup_pname"
    )
    product_names = folder_pnames.join(lookup_pnames, "pid", "full")
    enriched = lookup_join(
        orders.select("line_id", "pid", "amount"), product_names, "pid"
    )
    parsed_amount = parse_strict_integer("amount", "int")
    difference = (
        when(parsed_amount.isNull(), "bad_amount")
        .when(~col("lookup_pname").eqNullSafe(col("folder_pname")), "name")
        .when(parsed_amount.cast("string") != col("amount"), "amount_text")
    )
    return enriched.select(
        "line_id",
        difference.alias("difference"),
        "lookup_pname",
        "folder_pname",
        col("amount").alias("amount_text"),
    ).filter(col("difference").isNotNull())


def build_name_history(products: DataFrame) -> DataFrame:
    """Return one row per run of a pid's lines with the same name, numbered by ``version_no``."""
    newest_first = with_window_columns(
        products.select("pid", "file_path", "line_id", "pname"),
        [desc("file_path"), desc("line_id")],
        ["pid"],
        lines_to_end=RowNumber(),
        older_name=Lead("pname"),
    )
    version_starts = newest_first.filter(
        ~col("pname").eqNullSafe(col("older_name"))
    ).select("pid", "pname", "file_path", "lines_to_end")
    versions = with_window_columns(
        version_starts,
        [desc("lines_to_end")],
        ["pid"],
        version_no=RowNumber(),
        until_file=Lead("file_path"),
        lines_after=Lead("lines_to_end"),
    )
    return versions.select(
        "pid",
        col("version_no").cast("int"),
        "pname",
        (col("lines_to_end") - coalesce("lines_after", lit(0))).alias("line_count"),
        col("file_path").alias("from_file"),
        "until_file",
    )


def compare_names_at_arrival(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return each order line's product name as of its file's arrival, and the current name."""
    orders = checkpoint_reliably(orders.select("line_id", "pid", "modified_at"))
    product_names = get_product_names_as_of(orders, products).drop(
        "first_landed_at", "first_pname"
    )
    enriched = lookup_join(orders, product_names, ["pid", "modified_at"])
    return enriched.select("line_id", "pid", "pname_then", "pname_now")


def _normalize_pid(pid: str) -> Column:
    return ltrim(remove_substring(pid, SPACE), lit("0"))
