"""Quality rules based on repetition within a document and boilerplate lines within a host."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count_distinct,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from linemill.llm.arrays import (
    to_binary_array,
    to_byte_buffers,
    to_list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
    split_text_batches,
)
from linemill.llm.corpus import (
    with_row_key,
    let,
    sanitize_text,
    row_key,
    build_output_schema,
    write_down,
)
from linemill.llm.shared_lines import (
    LINE_KEY,
    NEAR_DUPLICATE_SIMILARITY,
    find_boilerplate_lines,
)
from linemill.llm.words import (
    find_words,
    hash_sequences,
    hash_windows,
    hash_words,
    hash_normalised_words,
    window_starts,
)
from linemill.operators.lookup import lookup_join

REPEAT_WINDOW = 5
QUALITY_METRICS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    The base rules require at least ``min_words`` words, with at most ``max_repeat_percent`` percent
    of them in repeated n-grams. A line is *boilerplate* for a ``host`` if it appears in more than
    ``max_line_documents`` of that host's documents, regardless of host size. A document is
    *depleted* if removing boilerplate leaves fewer than ``min_words`` words, or less than
    ``min_left_percent`` percent of its original words.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    host: str = "source"
    max_line_documents: int = 5
    min_left_percent: int = 20


def assess_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return one row per document with its quality metrics and a ``kept`` flag.

    Words are delimited by ASCII whitespace. ``word_chars`` counts their characters, ``n_symbols``
    the characters in ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier
    line, and ``n_repeat_words`` the words covered by 5-grams that occur more than once.
    ``removed_lines`` holds the zero-based indices of the boilerplate lines, and ``n_words_left`` is
    the word count without them. A document is kept unless ``base_failed`` or ``depleted`` is true.

    Line matching across documents ignores case, punctuation, spacing and digit values. Exact
    duplicates and near-duplicates (80% of word bigrams in common) count as one document, so
    duplicating a text does not make it boilerplate. Null hosts are treated as a single host. A null
    or empty text has no words and fails the base rules. Duplicate rows and ids each produce an
    output row. Texts are shuffled only to verify near-duplicates.
    """
    results = _evaluate_rules(documents, rules)
    return results.select("row_key.doc_id", *results.drop("row_key").columns)


def apply_quality_rules(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `assess_quality`, with boilerplate lines removed from ``text``."""
    results = _evaluate_rules(documents, rules).select(
        "row_key", "kept", "removed_lines"
    )
    changes = results.filter(~col("kept") | (size("removed_lines") > 0)).distinct()
    text = col("document.text")
    is_unchanged = col("kept").isNull()
    cleaned_text = let(
        split(text, "\n"), lambda lines: _remove_lines(lines, col("removed_lines"))
    )
    cleaned_document = col("document").withField(
        "text", when(is_unchanged, text).otherwise(cleaned_text)
    )
    return (
        with_row_key(documents, rules.host)
        .join(write_down(changes), "row_key", "left")
        .filter(is_unchanged | col("kept"))
        .select(cleaned_document.alias("document"))
        .select("document.*")
    )


def _remove_lines(lines: Column, removed_indices: Column) -> Column:
    kept_indices = array_except(sequence(lit(0), size(lines) - 1), removed_indices)
    return array_join(transform(kept_indices, lambda index: lines[index]), "\n")


def _evaluate_rules(documents: DataFrame, rules: QualityRules) -> DataFrame:
    host_hash = xxhash64(rules.host).alias("host")
    texts = documents.select(
        struct(row_key(rules.host), host_hash).alias("keys"), sanitize_text()
    )
    fields = [f"{name} bigint" for name in QUALITY_METRICS]
    fields.append(
        "lines array<struct<number: int, line: bigint, words: int>>, sketch binary"
    )
    metrics = texts.mapInArrow(
        _compute_metrics, build_output_schema(texts, "keys", ", ".join(fields))
    )
    metrics = write_down(metrics.select("keys.*", *QUALITY_METRICS, "lines", "sketch"))

    candidates = write_down(
        _find_boilerplate_occurrences(metrics, rules.max_line_documents)
    )
    keyed_texts = documents.select(row_key(rules.host), sanitize_text())
    boilerplate = find_boilerplate_lines(
        candidates, keyed_texts, rules.max_line_documents
    )
    removals = write_down(
        lookup_join(candidates, boilerplate, LINE_KEY, "left_semi")
        .groupBy("row_key")
        .agg(sort_array(collect_set(struct("number", "words"))).alias("removed"))
    )
    n_words = col("n_words")
    empty_array = array().cast("array<int>")
    n_words_left = aggregate(
        coalesce("removed.words", empty_array), n_words, lambda acc, n: acc - n
    )
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    too_few_words_left = (n_words_left < rules.min_words) | (
        100 * n_words_left < rules.min_left_percent * n_words
    )
    depleted = col("removed").isNotNull() & too_few_words_left
    return metrics.join(removals, "row_key", "left").select(
        "row_key",
        *QUALITY_METRICS,
        base_failed.alias("base_failed"),
        (~base_failed & ~depleted).alias("kept"),
        depleted.alias("depleted"),
        n_words_left.alias("n_words_left"),
        coalesce("removed.number", empty_array).alias("removed_lines"),
    )


def _find_boilerplate_occurrences(metrics: DataFrame, limit: int) -> DataFrame:
    """Return every occurrence of lines found in more than ``limit`` distinct texts of a host."""
    lines = metrics.select("row_key", "host", "n_words", "sketch", inline("lines"))
    counts = lines.groupBy(*LINE_KEY).agg(
        count_distinct("row_key.content").alias("documents")
    )
    frequent_lines = write_down(
        counts.filter(col("documents") > limit).select(*LINE_KEY)
    )
    return lookup_join(lines, frequent_lines, LINE_KEY, "left_semi")


def _compute_metrics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        line_lists = pc.split_pattern(batch["text"], "\n")
        lines = line_lists.flatten()
        text_line_offsets = lengths_to_offsets(line_lists.value_lengths().to_numpy())
        data, line_byte_offsets = to_byte_buffers(lines)
        words = find_words(data, line_byte_offsets)
        text_word_offsets = words.offsets[text_line_offsets]
        text_byte_offsets = line_byte_offsets[text_line_offsets]
        nonblank_indices = np.flatnonzero(np.diff(words.offsets))
        row_indices = offsets_to_segment_ids(text_line_offsets)[nonblank_indices]
        continuation_bytes = _count_flagged(data & 0xC0 == 0x80, text_byte_offsets)
        line_hashes = hash_sequences(
            *hash_normalised_words(lines, digits_alike=True)
        ).view(np.int64)
        line_fields = {
            "number": (nonblank_indices - text_line_offsets[row_indices]).astype(
                np.int32
            ),
            "line": line_hashes[nonblank_indices],
            "words": np.diff(words.offsets)[nonblank_indices].astype(np.int32),
        }
        signatures = NEAR_DUPLICATE_SIMILARITY.signatures(
            *NEAR_DUPLICATE_SIMILARITY.shingle_sets(batch["text"])
        )
        yield pa.record_batch(
            {
                "keys": batch["keys"],
                "n_words": np.diff(text_word_offsets),
                "word_chars": segment_sums(words.sizes, text_word_offsets)
                - continuation_bytes,
                "n_symbols": _count_flagged(_IS_SYMBOL.take(data), text_byte_offsets),
                "n_dup_lines": _count_duplicate_lines(
                    lines.take(nonblank_indices), row_indices, len(batch)
                ),
                "n_repeat_words": _count_repeated_words(
                    hash_words(data, words), text_word_offsets
                ),
                "lines": to_list_array(
                    pa.record_batch(line_fields).to_struct_array(),
                    np.searchsorted(nonblank_indices, text_line_offsets),
                ),
                "sketch": to_binary_array(
                    mix64(signatures.ravel()).astype(np.uint8),
                    np.arange(len(batch) + 1) * NEAR_DUPLICATE_SIMILARITY.coordinates,
                ),
            }
        )


def _count_flagged(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))


def _count_duplicate_lines(
    lines: pa.Array, row_indices: np.ndarray, row_count: int
) -> np.ndarray:
    codes = lines.dictionary_encode().indices.to_numpy()
    first_seen = np.unique(row_indices * len(lines) + codes, return_index=True)[1]
    return np.bincount(np.delete(row_indices, first_seen), minlength=row_count)


def _count_repeated_words(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    starts, window_offsets = window_starts(offsets, REPEAT_WINDOW)
    text_salts = mix64(offsets_to_segment_ids(window_offsets).astype(np.uint64))
    window_hashes = pa.array(hash_windows(hashes, REPEAT_WINDOW)[starts] + text_salts)
    codes = window_hashes.dictionary_encode().indices.to_numpy()
    repeated_starts = starts[np.bincount(codes)[codes] > 1]
    is_covered = np.zeros(len(hashes), bool)
    is_covered[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return segment_sums(is_covered, offsets)
