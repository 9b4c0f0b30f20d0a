"""Count words in a directory of text files and write sorted ``word<TAB>count`` lines."""

from pyspark.sql import DataFrame, SparkSession

from linemill.operators.words import count_words
from linemill.session import get_shuffle_partitions
from linemill.sinks.text import write_text
from linemill.sources.small_files import SMALL_FILE_GROUP_BYTES, read_small_files
from linemill.sources.text import read_lines

WORD_COUNT_SCHEMA = "word string, cnt bigint"


def count_words_in_files(
    spark: SparkSession, source: str, output: str, *, combine: bool = True
) -> None:
    """Count the words in text files and write the counts sorted by word.

    With ``combine``, words are pre-aggregated map-side by the task that reads them. Otherwise the
    lines are repartitioned first, which improves parallelism for a few large non-splittable files,
    such as gzip. Both modes produce the same counts.
    """
    lines = read_lines(spark, source).select("line")
    if not combine:
        lines = lines.repartition(get_shuffle_partitions(spark))
    _write_counts(count_words(lines), output)


def count_words_in_small_files(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    group_bytes: int = SMALL_FILE_GROUP_BYTES,
    decompress: bool = True,
) -> None:
    """Count the words in a large number of small files, read in groups of ``group_bytes``.

    Valid .gz, .bz2 and .deflate files are decompressed; plain text files are counted regardless of
    their extension.
    """
    lines = read_small_files(spark, source, group_bytes, decompress=decompress)
    _write_counts(count_words(lines), output)


def _write_counts(counts: DataFrame, output: str) -> None:
    write_text(counts, output, ["word", "cnt"], order_by=["word"])
