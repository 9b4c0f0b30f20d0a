"""Streaming jobs that enrich order lines with product names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest

from linemill.incremental import loads
from linemill.incremental.catalog import CATALOG_SCHEMA
from linemill.operators.lookup import LookupTable, lookup_join
from linemill.operators.orders import (
    ENRICHED_ORDER_COLUMNS,
    ORDER_FLAG,
    get_latest_product_names,
    get_product_names_as_of,
    parse_order_records,
    parse_order_lines,
    product_version_struct,
    parse_product_records,
    union_records,
)
from linemill.storage.versioned import MAX_DELTAS, KeyedTable, VersionedTable
from linemill.storage.workspace import checkpoint_reliably
from linemill.streaming.base import StreamJob, batch_label, create_foreach_batch_writer


class OrderLookupStream(StreamJob):
    """Enriches order lines with names from a static product table, which is read once per start."""

    def __init__(self, spark: SparkSession, store: str, product_lines: DataFrame):
        super().__init__(spark, store)
        names_df = get_latest_product_names(parse_product_records(product_lines))
        self.names = LookupTable(names_df, "pid")
        schema_ddl = f"line_id bigint, id string, pname string, amount int, {loads.REJECT_SCHEMA}"
        self.orders = VersionedTable(spark, f"{store}/orders", schema_ddl, ["kind"])

    def writers(self, lines_df: DataFrame):
        return {
            "orders": parse_order_lines(lines_df).writeStream.foreachBatch(
                self._process
            )
        }

    def read(self) -> DataFrame:
        return loads.select_valid_records(self.orders).select(
            "line_id", *ENRICHED_ORDER_COLUMNS
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected order lines with their rejection reason."""
        return loads.select_quarantined_lines(self.orders)

    def _process(self, parsed_df: DataFrame, batch_id: int) -> None:
        self.orders.append(
            self.names.join(loads.with_record_kind(parsed_df)), batch_label(batch_id)
        )


class AwaitProductsStream(StreamJob):
    """Joins orders to a stream of product updates, buffering each order until its product arrives.

    Input must arrive in ``modified_at`` order across both streams. An order is released once both
    it and its product have arrived, with the product name as of that time; later renames do not
    affect it.

    Pending orders are stored in a table rather than in per-key state, so any number can wait for
    one product. An order is pending exactly as long as its pid is missing from the catalog.
    Compaction removes released orders from that table every ``max_deltas`` batches, so it does not
    grow with history. The catalog is committed last, so a replayed batch sees its original state.
    """

    _ORDER = ["line_id", "id", "pid", "amount", "modified_at"]
    _PRODUCT = ["pid", "modified_at", "file_path", "line_id", "pname"]

    def __init__(self, spark: SparkSession, store: str, max_deltas: int = MAX_DELTAS):
        super().__init__(spark, store)
        order_ddl = "line_id bigint, id string, pid string, amount int"
        product_ddl = f"{CATALOG_SCHEMA}, modified_at timestamp"
        self.held = VersionedTable(
            spark, f"{store}/held", f"{order_ddl}, modified_at timestamp"
        )
        self.released = VersionedTable(
            spark,
            f"{store}/released",
            f"{order_ddl}, pname string, released_at timestamp",
        )
        self.catalog = KeyedTable(
            spark, f"{store}/catalog", product_ddl, ["pid"], max_deltas=max_deltas
        )

    def writers(self, order_lines: DataFrame, product_lines: DataFrame):
        records_df = union_records(
            parse_order_records(order_lines),
            parse_product_records(product_lines),
            "file_path",
            "line_id",
            "modified_at",
        )
        return {"orders": create_foreach_batch_writer(records_df, self._process)}

    def waiting(self) -> DataFrame:
        """Return the pending orders, whose product has not arrived yet."""
        buffered_df = self.held.read_in_step_with(self.catalog)
        return lookup_join(
            buffered_df, self.catalog.read().select("pid"), "pid", "left_anti"
        )

    def read(self) -> DataFrame:
        """Return all orders. Pending orders have a null product name and release time."""
        released_df = self.released.read_in_step_with(self.catalog)
        return released_df.unionByName(
            self.waiting().drop("modified_at"), allowMissingColumns=True
        )

    def _process(self, records_df: DataFrame, label: str) -> None:
        if self.catalog.has(label):
            return
        is_order = col("flag") == ORDER_FLAG
        product_updates_df = records_df.filter(~is_order).select(self._PRODUCT)
        catalog_df = self.catalog.read().select(self._PRODUCT)
        batch_pids_df = product_updates_df.select("pid").distinct()
        new_pid_lookup = LookupTable(
            batch_pids_df.join(catalog_df, "pid", "left_anti"), "pid"
        )
        orders_df = records_df.filter(is_order).select(self._ORDER)
        if new_pid_lookup.row_count:
            unblocked_df = new_pid_lookup.join(self.held.read(), "left_semi").select(
                self._ORDER
            )
            orders_df = checkpoint_reliably(orders_df.union(unblocked_df))

        enriched_df = lookup_join(
            orders_df,
            _compute_order_releases(orders_df, catalog_df.union(product_updates_df)),
            ["pid", "modified_at"],
        )
        self.released.append(enriched_df.filter(col("released_at").isNotNull()), label)
        self.held.append(enriched_df.filter(col("released_at").isNull()), label)

        product_versions_df = catalog_df.join(batch_pids_df, "pid", "left_semi").union(
            product_updates_df
        )
        latest_products_df = product_versions_df.groupBy("pid").agg(
            F.min("modified_at").alias("modified_at"),
            F.max(product_version_struct()).alias("last"),
        )
        self.catalog.upsert(
            latest_products_df.select("pid", "modified_at", "last.*"), label
        )
        self.held.fold(self.catalog.max_deltas, self.waiting)


def _compute_order_releases(orders_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Return the release time and product name for each pid and order arrival time."""
    names_df = get_product_names_as_of(orders_df, products_df)
    return names_df.filter(col("first_landed_at").isNotNull()).select(
        "pid",
        "modified_at",
        coalesce("pname_then", "first_pname").alias("pname"),
        greatest("modified_at", "first_landed_at").alias("released_at"),
    )
