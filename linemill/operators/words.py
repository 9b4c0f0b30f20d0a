"""Word counts. Words are split on single spaces and compared without normalization.

All counts use map-side partial aggregation, so even a word that makes up a third of the text is
shuffled only once per task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    flatten,
    posexplode,
    size,
    split,
    transform,
    try_divide,
)

from linemill.functions.paths import parent_folder
from linemill.functions.text import SPACE, fields, line_fields, split_lines
from linemill.operators.lookup import lookup_join
from linemill.operators.ordering import (
    GroupSum,
    RowNumber,
    RunningSum,
    with_window_columns,
    top_n_per_group,
)
from linemill.storage.workspace import checkpoint_reliably


def tokenize(lines: DataFrame, *, keep_empty: bool = True) -> DataFrame:
    """Explode ``line`` into one row per ``word``, dropping the ``line`` column.

    Leading spaces, consecutive spaces and empty lines produce empty words; trailing spaces don't.
    """
    words = lines.select("*", explode(line_fields(SPACE)).alias("word")).drop("line")
    return words if keep_empty else words.filter(col("word") != "")


def count_words(
    lines: DataFrame, *group_cols: str, keep_empty: bool = True
) -> DataFrame:
    """Count the occurrences (``cnt``) of each word, overall or within groups."""
    words = tokenize(lines, keep_empty=keep_empty)
    return words.groupBy(*group_cols, "word").agg(count("*").alias("cnt"))


def merge_shard_counts(shard_counts: DataFrame) -> DataFrame:
    """Merge per-shard word counts into totals. Expects one row per shard and word."""
    return shard_counts.groupBy("word").agg(
        F.sum("cnt").alias("cnt"),
        count("*").alias("shard_count"),
        F.max("cnt").alias("max_shard_cnt"),
    )


def count_document_words(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Compute each word's total count and document frequency from a multi-line text column."""
    words = flatten(transform(split_lines(text_col), lambda line: fields(line, SPACE)))
    return (
        _explode_with_document_markers(documents, words)
        .groupBy("word")
        .agg(
            count_if(~col("holder")).alias("cnt"), count_if("holder").alias("doc_count")
        )
    )


def rank_vocabulary(word_counts: DataFrame) -> DataFrame:
    """Rank words by frequency; ``coverage`` is the cumulative share of all occurrences."""
    ranked = with_window_columns(
        word_counts,
        [desc("cnt"), "word"],
        pos=RowNumber(),
        covered=RunningSum("cnt"),
        total=GroupSum("cnt"),
    )
    return ranked.select(
        "word", "cnt", "pos", try_divide("covered", "total").alias("coverage")
    )


def get_top_words_per_folder(lines: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` non-empty words per folder, with their counts across all folders."""
    folder_lines = lines.select(parent_folder("file_path").alias("folder"), "line")
    folder_counts = checkpoint_reliably(
        count_words(folder_lines, "folder", keep_empty=False)
    )
    top_words = top_n_per_group(folder_counts, ["folder"], [desc("cnt"), "word"], n)
    overall_counts = folder_counts.groupBy("word").agg(
        F.sum("cnt").alias("overall_cnt")
    )
    return top_words.join(overall_counts, "word").select(
        "folder", "pos", "word", "cnt", "overall_cnt"
    )


def build_inverted_index(lines: DataFrame) -> DataFrame:
    """Build an inverted index with one row per non-empty word and file containing it."""
    words = array_remove(split("line", SPACE), "")
    postings = checkpoint_reliably(
        _explode_with_document_markers(lines, words, "file_path", "line_id")
        .groupBy("word", "file_path")
        .agg(
            count_if(~col("holder")).alias("cnt"),
            count_if("holder").alias("line_count"),
            F.min("line_id").alias("first_line_id"),
        )
    )
    file_counts = postings.groupBy("word").agg(count("*").alias("file_count"))
    return lookup_join(postings, file_counts, "word")


def _explode_with_document_markers(
    df: DataFrame, words: Column, *passthrough_cols: str
) -> DataFrame:
    """Emit one row per word occurrence, plus a marker row per distinct word in each input row.

    Marker rows have ``holder`` set to true. Counting them gives the document frequency in the
    same aggregation as the occurrence count; a distinct count would shuffle every (word, row) pair.
    """
    exploded_words = posexplode(concat("distinct_words", "words")).alias(
        "index", "word"
    )
    return (
        df.select(*passthrough_cols, words.alias("words"))
        .withColumn("distinct_words", array_distinct("words"))
        .withColumn("holders", size("distinct_words"))
        .select(*passthrough_cols, "holders", exploded_words)
        .select(
            *passthrough_cols, "word", (col("index") < col("holders")).alias("holder")
        )
    )
