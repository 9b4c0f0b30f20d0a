"""Join order and product files and write ``id<TAB>name<TAB>amount`` lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from linemill.functions.text import join_with_tabs
from linemill.operators.orders import (
    ENRICHED_ORDER_COLUMNS,
    ORDER_FLAG,
    enrich_orders,
    parse_order_records,
    parse_order_lines,
    parse_product_lines,
    parse_product_records,
    union_records,
)
from linemill.sinks import quarantine
from linemill.sinks.quarantine import REJECTED_COLUMN, mark_rejects, screened
from linemill.sinks.text import write_text_by_kind, write_text
from linemill.sources.text import (
    read_lines,
    read_output,
    read_tagged_lines,
    with_line_id,
)
from linemill.storage.filesystem import raise_if_exists
from linemill.storage.workspace import checkpoint_reliably

_NAMED, _UNMATCHED = "named", "unmatched"


def join_orders(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    lookup: bool = False,
    product_file: str | None = None,
    order_name: str = "order",
    strict: bool = False,
) -> DataFrame:
    """Join orders to products, replacing each product id with the product name.

    By default, ``source`` is a directory in which files named ``order_name`` contain orders and
    all other files contain products. Amounts must be numeric, and the output is sorted by pid.

    With ``lookup``, ``source`` contains only orders and ``product_file`` contains the products.
    Amounts are passed through unvalidated and the output is unsorted, so the orders are processed
    in one pass without a shuffle as long as the product names fit in memory. Unmatched orders are
    written to ``part-unmatched-*`` files.

    Returns the written rows without recomputing the join. A missing name is null in the returned
    DataFrame, whereas in the text output it is indistinguishable from a product named ``null``.
    """
    check_join_mode(lookup, product_file)
    raise_if_exists(spark, output)
    if lookup:
        order_lines = read_lines(spark, source)
        product_lines = read_lines(spark, product_file)
    else:
        order_lines, product_lines = _read_mixed_folder(spark, source, order_name)
    parsed_orders = parse_order_lines(order_lines, check_amount=not lookup)
    parsed_products = parse_product_lines(with_line_id(product_lines))
    orders = mark_rejects(parsed_orders, "id", "pid", "amount")
    flagged_products = mark_rejects(
        parsed_products, "file_path", "line_id", "pid", "pname"
    )
    if strict:
        quarantine.raise_on_rejects(orders)
    with screened(flagged_products, output, "products", strict) as products:
        enriched_df = enrich_orders(orders, products)
    return (
        _write_unsorted(enriched_df, output)
        if lookup
        else _write_by_pid(enriched_df, output)
    )


def check_join_mode(lookup: bool, product_file: str | None) -> None:
    """Raise ``ValueError`` unless ``lookup`` and ``product_file`` are both set or both unset."""
    if lookup != (product_file is not None):
        raise ValueError("the lookup switch and a product file go together")


def read_order_folder(
    spark: SparkSession, source: str, order_name: str = "order"
) -> DataFrame:
    """Read a directory of order and product files into one DataFrame with file name and flag."""
    order_lines, product_lines = _read_mixed_folder(spark, source, order_name)
    return union_records(
        parse_order_records(order_lines),
        parse_product_records(product_lines),
        "file_name",
    )


def _read_mixed_folder(
    spark: SparkSession, source: str, order_name: str
) -> tuple[DataFrame, DataFrame]:
    lines = read_tagged_lines(spark, source, order_name)
    is_order = col("flag") == ORDER_FLAG
    return lines.filter(is_order), lines.filter(~is_order)


def _write_by_pid(enriched_df: DataFrame, output: str) -> DataFrame:
    enriched_df = checkpoint_reliably(enriched_df)
    quarantine.write_rejects(enriched_df, output, "orders")
    valid_df = enriched_df.filter(col(REJECTED_COLUMN).isNull())
    sort_options = {"order_by": ["pid"], "many_ties": True}
    write_text(
        valid_df, output, ENRICHED_ORDER_COLUMNS, folder_is_ours=True, **sort_options
    )
    return valid_df.select(ENRICHED_ORDER_COLUMNS)


def _write_unsorted(enriched_df: DataFrame, output: str) -> DataFrame:
    is_rejected = col(REJECTED_COLUMN).isNotNull()
    kind = (
        when(is_rejected, REJECTED_COLUMN)
        .when(isnull("pname"), _UNMATCHED)
        .otherwise(_NAMED)
    )
    line = when(is_rejected, quarantine.rejected_line_struct()).otherwise(
        join_with_tabs(*ENRICHED_ORDER_COLUMNS)
    )
    output_dirs = {
        _NAMED: output,
        _UNMATCHED: output,
        REJECTED_COLUMN: quarantine.folder(output, "orders"),
    }
    write_text_by_kind(
        enriched_df.select(kind.alias("kind"), line.alias("line")), output, output_dirs
    )

    schema = "id string, pname string, amount string"
    written_df = read_output(enriched_df.sparkSession, output, schema, with_path=True)
    is_matched = ~col("file_path").startswith(f"part-{_UNMATCHED}-")
    return written_df.select(
        "id", when(is_matched, col("pname")).alias("pname"), "amount"
    )
