"""Incremental word counts over a landing directory of small files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from linemill.functions.paths import is_hidden
from linemill.operators.lookup import lookup_join
from linemill.operators.words import tokenize
from linemill.sources.small_files import explode_file_lines
from linemill.storage.versioned import KeyedTable, VersionedTable
from linemill.storage.workspace import checkpoint_reliably


class WordCounts:
    """Word counts that process each file path exactly once.

    A run first records its input paths in a write-ahead log, then merges their word counts under
    the same label. If it fails in between, the next run completes the pending batch.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.files = VersionedTable(
            spark, f"{path}/files", "file_path string, modified_at timestamp"
        )
        self.counts = KeyedTable(
            spark,
            f"{path}/counts",
            "word string, cnt bigint, first_seen_at timestamp",
            ["word"],
        )

    def update(self, files: DataFrame) -> bool:
        """Count the words in unprocessed ``files`` (file_path, modified_at, file_bytes).

        Pass all files that have arrived so far, e.g. from `read_files` on the directory. Return
        True if there were new files.
        """
        last_batch = self.files.last_batch()
        if last_batch and not self.counts.has(last_batch.label):
            self._count(files, last_batch.label)
        candidates = files.filter(~is_hidden("file_path")).select(
            "file_path", "modified_at"
        )
        new_files = checkpoint_reliably(
            candidates.join(self.files.read(), "file_path", "left_anti")
        )
        if new_files.isEmpty():
            return False
        label = f"run-{self.files.commit_count() + 1}"
        self.files.append(new_files, label)
        self._count(files, label)
        self.files.fold()
        return True

    def read(self) -> DataFrame:
        """Return the counts as of the last completed run."""
        return self.counts.read()

    def _count(self, files: DataFrame, label: str) -> None:
        manifest = self.files.read_commit(label)
        # The timestamp filter is pushed down to the scan, so older files are never opened.
        (oldest_micros,) = manifest.agg(unix_micros(F.min("modified_at"))).first()
        recent = files.filter(
            col("modified_at") >= timestamp_micros(lit(oldest_micros))
        )
        batch_files = lookup_join(
            recent, manifest.select("file_path"), "file_path", "left_semi"
        )
        words = tokenize(explode_file_lines(batch_files)).select(
            "word", lit(1).alias("cnt"), col("modified_at").alias("first_seen_at")
        )
        self.counts.merge(words, _aggregate_word_counts, label)


def _aggregate_word_counts(words: DataFrame) -> DataFrame:
    first_seen = F.min("first_seen_at").alias("first_seen_at")
    return words.groupBy("word").agg(F.sum("cnt").alias("cnt"), first_seen)
