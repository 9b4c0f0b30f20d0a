"""Joins, audits and models for the archived order and product data."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from linemill.incremental.catalog import ProductCatalog
from linemill.jobs.orders import join_orders, read_order_folder
from linemill.learning import baskets
from linemill.operators import order_reports, orders
from linemill.operators.orders import ENRICHED_ORDER_COLUMNS
from linemill.sinks.restore import restore_lines, restore_named_lines
from linemill.sinks.tables import write_table
from linemill.sinks.text import write_text
from linemill.sources.replay import split_into_arrival_batches
from linemill.sources.tables import read_table
from linemill.sources.text import read_output, read_tagged_lines
from linemill.storage.workspace import new_temp_path
from linemill.streaming.backfill import backfill
from linemill.streaming.orders import AwaitProductsStream, OrderLookupStream

PRODUCT_FILE_TABLES = ("product_lines",)
ALL_PRODUCT_TABLES = ("product_lines", "product_feeds")


def _read_orders(
    spark: SparkSession, data_dir: str, check_amount: bool = True
) -> DataFrame:
    lines = read_table(spark, data_dir, "order_lines")
    return orders.parse_order_records(lines, check_amount=check_amount)


def _read_products(
    spark: SparkSession, data_dir: str, tables=ALL_PRODUCT_TABLES
) -> DataFrame:
    return orders.parse_product_records(read_table(spark, data_dir, *tables))


def _restore_mixed_folder(spark: SparkSession, data_dir: str) -> str:
    lines = read_table(spark, data_dir, "order_lines", *ALL_PRODUCT_TABLES)
    return restore_named_lines(lines, new_temp_path(spark, "orders-and-products"))


def lookup_last_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest name for each product, taken from its last line."""
    return orders.get_latest_product_names(_read_products(spark, data_dir))


def join_shuffle_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich order lines with names from all product files using a shuffle join."""
    enriched = orders.enrich_orders_with_salted_join(
        _read_orders(spark, data_dir), _read_products(spark, data_dir)
    )
    return enriched.select(ENRICHED_ORDER_COLUMNS)


def join_broadcast_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich order lines with names from the product lookup file, keeping amounts as strings."""
    order_records = _read_orders(spark, data_dir, check_amount=False)
    enriched = orders.enrich_orders(
        order_records, _read_products(spark, data_dir, PRODUCT_FILE_TABLES)
    )
    return enriched.select(ENRICHED_ORDER_COLUMNS)


def sink_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export enriched orders as TSV and return the lines. Missing names are written as ``null``."""
    output = new_temp_path(spark, "named-orders")
    write_text(join_broadcast_lookup(spark, data_dir), output, ENRICHED_ORDER_COLUMNS)
    return read_output(spark, output, "line string")


def union_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union orders and products, tagging each row with its record type."""
    return orders.union_records(
        _read_orders(spark, data_dir), _read_products(spark, data_dir)
    )


def scan_source_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every line in the mixed folder, tagged as an order or a product by file name."""
    lines = read_tagged_lines(spark, _restore_mixed_folder(spark, data_dir))
    return lines.select("file_name", "flag", "line")


def join_folder_tagged_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the mixed folder's records into one DataFrame, with file name and record type flag."""
    return read_order_folder(spark, _restore_mixed_folder(spark, data_dir))


def order_join_folder_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the join job on the mixed folder and return its output."""
    return join_orders(
        spark,
        _restore_mixed_folder(spark, data_dir),
        new_temp_path(spark, "named-orders"),
    )


def order_join_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the join job on the order files and the product lookup file and return its output."""
    source = restore_lines(
        read_table(spark, data_dir, "order_lines"), new_temp_path(spark, "orders")
    )
    products = read_table(spark, data_dir, *PRODUCT_FILE_TABLES)
    product_file = restore_named_lines(products, new_temp_path(spark, "products"))
    output = new_temp_path(spark, "named-orders")
    return join_orders(spark, source, output, lookup=True, product_file=product_file)


def join_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write malformed order and product lines to a quarantine table and return it."""
    parsers = {
        "order_lines": orders.parse_order_lines,
        **dict.fromkeys(ALL_PRODUCT_TABLES, orders.parse_product_lines),
    }
    rejects = (
        parse(read_table(spark, data_dir, table))
        .filter(col("reason").isNotNull())
        .select(
            lit(table).alias("source_table"), "line_id", "file_path", "reason", "line"
        )
        for table, parse in parsers.items()
    )
    return write_table(
        reduce(DataFrame.union, rejects), new_temp_path(spark, "join-quarantine")
    )


def product_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert feeds into the catalog in arrival order and return each product with its change type."""
    catalog = ProductCatalog(spark, new_temp_path(spark, "catalog"))
    catalog.merge(read_table(spark, data_dir, *PRODUCT_FILE_TABLES), "start")
    for label, feed in split_into_arrival_batches(
        read_table(spark, data_dir, "product_feeds")
    ).items():
        catalog.merge(feed, label)
    return catalog.changes_since("start")


def product_amount_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by total amount ordered, including their names."""
    return order_reports.rank_products(
        _read_orders(spark, data_dir), _read_products(spark, data_dir)
    )


def order_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order with its totals and product names."""
    return order_reports.summarize_orders(
        _read_orders(spark, data_dir), _read_products(spark, data_dir)
    )


def join_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmatched order pids with their likely matches, and products never ordered."""
    return order_reports.audit_coverage(
        _read_orders(spark, data_dir), _read_products(spark, data_dir)
    )


def join_modes_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines whose lookup join and folder join results differ."""
    return order_reports.reconcile_join_modes(
        _read_orders(spark, data_dir, check_amount=False),
        _read_products(spark, data_dir, PRODUCT_FILE_TABLES),
        _read_products(spark, data_dir),
    )


def product_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versioned name history of each product."""
    return order_reports.build_name_history(_read_products(spark, data_dir))


def order_names_at_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each order line's product name as of file arrival with the current name."""
    return order_reports.compare_names_at_arrival(
        _read_orders(spark, data_dir), _read_products(spark, data_dir)
    )


def stream_order_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich a stream of order lines with names from the product lookup file."""
    products = read_table(spark, data_dir, *PRODUCT_FILE_TABLES)
    job = OrderLookupStream(spark, new_temp_path(spark, "named-orders"), products)
    return backfill(job, read_table(spark, data_dir, "order_lines"))


def stream_orders_await_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffer streamed orders until their product arrives; return product names and release times."""
    job = AwaitProductsStream(spark, new_temp_path(spark, "released-orders"))
    order_lines = read_table(spark, data_dir, "order_lines")
    released = backfill(
        job, order_lines, read_table(spark, data_dir, *ALL_PRODUCT_TABLES)
    )
    return released.select("line_id", "pid", "pname", "released_at")


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four products ordered together."""
    return baskets.find_frequent_itemsets(
        baskets.get_basket_items(_read_orders(spark, data_dir))
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five recommendations per product, holding out the last ten days for evaluation."""
    train_df, _ = baskets.split_train_test_by_time(
        read_table(spark, data_dir, "order_lines")
    )
    return baskets.recommend_products(train_df)
