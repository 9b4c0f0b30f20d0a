"""Language identification with hyperdimensional vectors (Joshi, Halseth and Kanerva, 2016).

Every letter has a random vector of +1 and -1. An n-gram's vector is the product of its letters'
vectors, each permuted once more than the next (*binding*), and a text's vector is the sum over its
n-grams (*bundling*). A language's *prototype* is the sum over its texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, struct

from linemill.llm.arrays import (
    to_byte_buffers,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    random_uint64,
    split_text_batches,
)
from linemill.llm.corpus import sanitize_text, build_output_schema
from linemill.llm.words import hash_windows, window_starts

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

# Maximum number of texts and distinct n-grams to bundle per batch.
_TEXTS_PER_BATCH = 256
_NGRAMS_PER_BATCH = 2048


@dataclass(frozen=True)
class CharNgramVectorizer:
    """Encodes texts as vectors, ignoring case and treating each run of non-letters as one space."""

    dimensions: int = 2048
    gram_letters: int = 3

    def __post_init__(self):
        if self.dimensions % 64 or not 0 < self.gram_letters <= self.dimensions // 64:
            raise ValueError(
                "dimensions must be a multiple of 64, and 64 or more for each letter"
            )

    def bundle(self, texts: pa.Array, target_rows: np.ndarray) -> np.ndarray:
        """Sum the text vectors, adding each to the output row given by ``target_rows``."""
        letters, offsets = self._letters(texts)
        starts, ngram_offsets = window_starts(offsets, self.gram_letters)
        ngrams = pa.array(
            hash_windows(letters, self.gram_letters)[starts]
        ).dictionary_encode()
        codes = ngrams.indices.to_numpy()
        rows = target_rows[offsets_to_segment_ids(ngram_offsets)]
        distinct_starts = np.zeros(len(ngrams.dictionary), np.int64)
        distinct_starts[codes] = starts

        # Compute each distinct n-gram's vector once, then weight it by its counts.
        bundles = np.zeros((target_rows.max() + 1, self.dimensions))
        for batch_offset in range(0, len(distinct_starts), _NGRAMS_PER_BATCH):
            vectors = self._bind(
                letters,
                distinct_starts[batch_offset : batch_offset + _NGRAMS_PER_BATCH],
            )
            batch_indices = np.flatnonzero(
                (codes >= batch_offset) & (codes < batch_offset + len(vectors))
            )
            flat_indices = rows[batch_indices] * len(vectors) + (
                codes[batch_indices] - batch_offset
            )
            counts = np.bincount(flat_indices, minlength=len(bundles) * len(vectors))
            bundles += counts.reshape(len(bundles), -1).astype(np.float32) @ vectors
        return bundles

    def _letters(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return letter code points and offsets, with 0 around words; letterless texts are empty."""
        texts = pc.utf8_lower(texts)
        code_points = np.frombuffer(
            to_byte_buffers(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
        is_letter = np.zeros(code_points.max(initial=0) + 1, bool)
        is_letter[code_points] = True
        is_letter[is_letter.copy()] = [
            chr(code_point).isalpha() for code_point in np.flatnonzero(is_letter)
        ]
        in_word = is_letter.take(code_points)
        after_letter = np.append(False, in_word)
        after_letter[offsets] = False
        keep_indices = np.flatnonzero(in_word | after_letter[:-1])
        letters = (code_points * in_word)[keep_indices]
        offsets = np.searchsorted(keep_indices, offsets)

        # Pad each non-empty text with a leading space and enough trailing spaces for one n-gram.
        lengths = np.diff(offsets)
        non_empty = np.flatnonzero(lengths)
        trailing_spaces = np.zeros(len(lengths), np.int64)
        ends_in_word = letters[offsets[non_empty + 1] - 1] > 0
        trailing_spaces[non_empty] = np.maximum(
            ends_in_word, self.gram_letters - 1 - lengths[non_empty]
        )
        space_positions = np.concatenate(
            [offsets[non_empty], np.repeat(offsets[1:], trailing_spaces)]
        )
        padded = np.insert(letters, space_positions, 0).astype(np.uint64)
        return padded, lengths_to_offsets(lengths + (lengths > 0) + trailing_spaces)

    def _bind(self, letters: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the n-gram vectors. A set bit encodes -1, and permuting rotates by 64 positions."""
        seeds = random_uint64(self.dimensions // 64, 0)
        bits = np.zeros((len(starts), len(seeds)), "<u8")
        for position in range(self.gram_letters):
            bits[:] = np.roll(bits, 1, axis=1) ^ mix64(
                mix64(letters[starts + position, None]) + seeds
            )
        return (
            1 - 2 * np.unpackbits(bits.view(np.uint8), axis=1).view(np.int8)
        ).astype(np.float32)


@dataclass(frozen=True)
class LanguageProfiles:
    """The fitted ``languages``, sorted by name, and a unit-length prototype vector for each."""

    space: CharNgramVectorizer
    languages: tuple[str, ...]
    prototypes: np.ndarray


def fit_language_profiles(
    documents: DataFrame, vectorizer: CharNgramVectorizer = CharNgramVectorizer()
) -> LanguageProfiles:
    """Fit one prototype per ``lang`` by summing the vectors of each row's full ``text``.

    Rows with a null language or no letters are ignored, and duplicate rows are each counted.
    Each task emits one partial sum per language. More than `MAX_LANGUAGES` labels raise an error.
    """

    def sum_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in _limit_batch_rows(batches):
            labels = batch["lang"].dictionary_encode()
            bundles = vectorizer.bundle(batch["text"], labels.indices.to_numpy())
            for language, bundle in zip(labels.dictionary.to_pylist(), bundles):
                totals[language] = totals.get(language, 0) + bundle.astype(np.int64)
            _check_language_count(len(totals))
        for language, total in totals.items():
            if total.any():
                columns = [language] * len(total), np.arange(len(total)), total
                yield pa.record_batch(list(columns), ["lang", "dimension", "total"])

    labelled_df = documents.filter(col("lang").isNotNull())
    dimension_totals = (
        labelled_df.select(col("lang").cast("string"), sanitize_text())
        .mapInArrow(sum_by_language, "lang string, dimension bigint, total bigint")
        .groupBy("lang", "dimension")
        .agg(F.sum("total").alias("total"))
    )
    ordered_totals = sort_array(collect_list(struct("dimension", "total")))["total"]
    language_vectors = dict(
        sorted(
            dimension_totals.groupBy("lang").agg(ordered_totals).take(MAX_LANGUAGES + 1)
        )
    )
    _check_language_count(len(language_vectors))
    prototypes = np.array(list(language_vectors.values()), float).reshape(
        -1, vectorizer.dimensions
    )
    return LanguageProfiles(
        vectorizer, tuple(language_vectors), _normalize_rows(prototypes)
    )


def identify_languages(documents: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return each document's ``doc_id``, predicted language ``lang_pred`` and ``score``.

    The prediction depends only on the text. The score is the cosine similarity to the closest
    prototype, floored at 0, and ties are broken by language name. Null or letterless texts get
    `UNDETERMINED` and a score of 0, as do all texts if no language was fitted. Duplicate rows and
    ids each produce a row. No shuffle is needed.
    """
    vectorizer = profiles.space
    labels = [*profiles.languages, UNDETERMINED]
    broadcast_prototypes = documents.sparkSession.sparkContext.broadcast(
        profiles.prototypes
    )

    def predict_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _limit_batch_rows(batches):
            vectors = vectorizer.bundle(batch["text"], np.arange(len(batch)))
            similarities = _normalize_rows(vectors) @ broadcast_prototypes.value.T
            undetermined_scores = np.where(vectors.any(axis=1), -np.inf, np.inf)
            best_indices = np.column_stack([similarities, undetermined_scores]).argmax(
                axis=1
            )
            scores = similarities.max(axis=1, initial=0).round(9).clip(max=1)
            columns = batch["doc_id"], pa.array(labels).take(best_indices), scores
            yield pa.record_batch(list(columns), ["doc_id", "lang_pred", "score"])

    schema = build_output_schema(documents, "doc_id", "lang_pred string, score double")
    return documents.select("doc_id", sanitize_text()).mapInArrow(
        predict_partition, schema
    )


def _limit_batch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        num_slices = -(-len(batch) // _TEXTS_PER_BATCH)
        slice_size = -(-len(batch) // num_slices)
        yield from (
            batch.slice(start, slice_size) for start in range(0, len(batch), slice_size)
        )


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale integer-valued vectors to unit length, leaving zero vectors unchanged."""
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def _check_language_count(count: int) -> None:
    if count > MAX_LANGUAGES:
        raise ValueError(f"the lang column has more than {MAX_LANGUAGES} values")
