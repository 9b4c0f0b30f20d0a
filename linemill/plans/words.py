"""Word counts over the archived text corpus, small files and documents."""

import operator
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession

from linemill.incremental.words import WordCounts
from linemill.jobs.words import (
    WORD_COUNT_SCHEMA,
    count_words_in_files,
    count_words_in_small_files,
)
from linemill.operators import sketches, words
from linemill.operators.ordering import sort_globally
from linemill.plans.rerun import run_on_restored_files
from linemill.sinks.restore import restore_contents
from linemill.sinks.tables import write_table
from linemill.sources.replay import build_arrival_period_filters
from linemill.sources.small_files import decompress_files, explode_file_lines
from linemill.sources.tables import read_table
from linemill.sources.text import read_output
from linemill.storage.workspace import new_temp_path
from linemill.streaming.backfill import backfill
from linemill.streaming.words import WordCountStream


def tokenize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the corpus into one row per word with its source line ID."""
    return words.tokenize(read_table(spark, data_dir, "text_lines")).select(
        "line_id", "word"
    )


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in the corpus."""
    return words.count_words(read_table(spark, data_dir, "text_lines"))


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the word count job on the corpus files and return sorted output with line numbers."""
    output = run_on_restored_files(
        count_words_in_files, read_table(spark, data_dir, "text_lines")
    )
    return read_output(spark, output, WORD_COUNT_SCHEMA, numbered=True)


def word_count_small_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in the small files, reading directly from their archive table."""
    files = decompress_files(read_table(spark, data_dir, "small_files"))
    return words.count_words(explode_file_lines(files))


def small_files_word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the word count job on the small files and return sorted output with line numbers."""
    files = read_table(spark, data_dir, "small_files")
    output = run_on_restored_files(count_words_in_small_files, files, restore_contents)
    return read_output(spark, output, WORD_COUNT_SCHEMA, numbered=True)


def word_count_partial_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute partial word counts for each arrival batch of files, then merge them."""
    lines = read_table(spark, data_dir, "text_lines")
    return words.merge_shard_counts(words.count_words(lines, "modified_at")).select(
        "word", "cnt"
    )


def word_count_shard_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-file word counts, then merge them into totals without rescanning the text."""
    per_file_counts = words.count_words(
        read_table(spark, data_dir, "text_lines"), "file_path"
    )
    return words.merge_shard_counts(
        write_table(per_file_counts, new_temp_path(spark, "shard-counts"))
    )


def word_count_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update stored word counts after each period, passing in all small files received so far."""
    files = read_table(spark, data_dir, "small_files")
    counts = WordCounts(spark, new_temp_path(spark, "word-counts"))
    for arrival_filter in accumulate(
        build_arrival_period_filters([files]), operator.or_
    ):
        counts.update(files.filter(arrival_filter))
    return counts.read()


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word counts and last-seen timestamps with a streaming aggregation over the corpus."""
    job = WordCountStream(spark, new_temp_path(spark, "word-stream"))
    return backfill(job, read_table(spark, data_dir, "text_lines"))


def document_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's total count and document frequency."""
    return words.count_document_words(read_table(spark, data_dir, "documents"))


def word_frequency_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the full vocabulary by frequency, with cumulative coverage of the corpus."""
    lines = read_table(spark, data_dir, "text_lines")
    return words.rank_vocabulary(words.count_words(lines, keep_empty=False))


def top_words_per_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most frequent words per folder, along with their overall counts."""
    return words.get_top_words_per_folder(read_table(spark, data_dir, "text_lines"))


def word_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an inverted index from words to files, sorted by word to enable data skipping."""
    index = words.build_inverted_index(read_table(spark, data_dir, "text_lines"))
    return write_table(
        sort_globally(index, "word", "file_path"), new_temp_path(spark, "word-index")
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct words per folder and overall."""
    return sketches.estimate_vocabulary(read_table(spark, data_dir, "text_lines"))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words that make up at least 0.1% of the corpus, with estimated counts."""
    return sketches.estimate_frequent_words(read_table(spark, data_dir, "text_lines"))
