"""A persistent product catalog, updated from feeds that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from linemill.operators.orders import parse_product_records, winning_lines
from linemill.storage.versioned import KeyedTable

CATALOG_SCHEMA = "pid string, file_path string, line_id bigint, pname string"


class ProductCatalog:
    """One name per pid, stored with its source position so a late, older feed cannot replace it."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, CATALOG_SCHEMA, ["pid"])

    def merge(self, lines: DataFrame, label: str) -> bool:
        """Upsert a batch of product lines. Return False if the label was already committed.

        The merge is idempotent even if the same lines are replayed under a new label.
        """
        return self.table.merge(parse_product_records(lines), winning_lines, label)

    def read(self) -> DataFrame:
        """Return the catalog as of the last committed merge."""
        return self.table.read()

    def changes_since(self, label: str) -> DataFrame:
        """Classify each product as ``inserted``, ``updated`` or ``unchanged`` since a merge."""
        previous = self.table.read(as_of=label).select(
            "pid", col("pname").alias("old_pname")
        )
        change_kind = (
            when(col("old_pname").isNull(), "inserted")
            .when(col("old_pname") != col("pname"), "updated")
            .otherwise("unchanged")
        )
        joined = self.read().join(previous, "pid", "left")
        return joined.select(
            "pid", "pname", "file_path", change_kind.alias("change_kind")
        )
