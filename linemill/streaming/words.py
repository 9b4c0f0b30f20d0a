"""Streaming word counts, updated incrementally as text arrives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from linemill.operators.words import tokenize
from linemill.storage.versioned import KeyedTable
from linemill.streaming.base import StreamJob, create_update_writer


class WordCountStream(StreamJob):
    """Counts words in a (modified_at, line) stream. Each batch upserts only the changed counts."""

    def __init__(self, spark: SparkSession, store: str):
        super().__init__(spark, store)
        schema_ddl = "word string, cnt bigint, last_seen_at timestamp"
        self.counts = KeyedTable(spark, f"{store}/counts", schema_ddl, ["word"])

    def writers(self, lines_df: DataFrame):
        counts_df = (
            tokenize(lines_df)
            .groupBy("word")
            .agg(count("*").alias("cnt"), F.max("modified_at").alias("last_seen_at"))
        )
        return {"counts": create_update_writer(counts_df, self.counts.upsert)}

    def read(self) -> DataFrame:
        return self.counts.read()
