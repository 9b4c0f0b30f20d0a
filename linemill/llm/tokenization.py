"""Memory-bounded batch encoding with a public tokenizer inside Spark tasks."""

import json
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from linemill.llm.arrays import (
    chunk_by_size,
    to_binary_array,
    to_byte_buffers,
    lengths_to_offsets,
    concat_ranges,
)
from linemill.llm.segments import TOKEN_ID_DTYPE, ByteLevelBoundaries, SegmentCache

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ENCODING_BATCH_BYTES = 1 << 19

# The tokenizers library is fastest on lists of about this many segments.
_SEGMENTS_PER_INPUT = 1024

# Such a segment is a single match of the split pattern, so it can go directly to the BPE model.
_LATIN_WORD_PATTERN = r"\A ?[A-Za-zÀ-ÖØ-öø-ž]+\z"

# Byte-level vocabularies map printable bytes to themselves, and the rest to consecutive code points
# starting at U+0100.
_IS_PRINTABLE = np.array(
    [chr(byte).isprintable() and byte != 32 for byte in range(256)]
)
_BYTE_TO_UNICODE = np.where(
    _IS_PRINTABLE, range(256), 255 + np.cumsum(~_IS_PRINTABLE)
).astype("<u2")

IdsAndOffsets = tuple[np.ndarray, np.ndarray]


class Vocabulary:
    """A tokenizer file that is read once and broadcast, so workers do not need a local copy.

    Accepts a tokenizers ``.json`` file or a SentencePiece ``.model`` file, and defaults to
    `DEFAULT_TOKENIZER` in ``TOKENIZER_DIR``. Encoding adds no special tokens and does not truncate
    or pad. Special tokens already in the text are handled by the underlying library.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
        if file.suffix not in (".json", ".model"):
            raise ValueError(f"not a .json or .model tokenizer: {file}")
        self._shared = spark.sparkContext.broadcast(
            {"file": (file.suffix, file.read_bytes())}
        )

    def encoder(self) -> "Encoder":
        """Return this worker's encoder, cached on the broadcast value for reuse across tasks."""
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            suffix, content = worker_state["file"]
            worker_state["encoder"] = (
                _load_json_tokenizer if suffix == ".json" else _load_sentencepiece
            )(content)
        return worker_state["encoder"]


class Encoder:
    """Encodes Arrow arrays of non-null texts as token ids, in batches of about ``batch_bytes``.

    This base class has no known safe split points, so it passes each text to the tokenizer whole.
    """

    batch_bytes = ENCODING_BATCH_BYTES

    def __init__(self, encode_batch: Callable[[list], list[list[int]]]):
        self._encode_batch = encode_batch

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        counts = [self._count_run(*batch) for batch in self._runs(texts)]
        return np.concatenate([np.zeros(0, np.int64), *counts])

    def encode(self, texts: pa.Array, eos_id: int) -> Iterator[IdsAndOffsets]:
        """Yield token ids and offsets for each batch of texts, appending ``eos_id`` to each text."""
        for batch in self._runs(texts):
            ids, offsets = self._encode_run(*batch)
            yield np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))

    def _runs(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        data, offsets = to_byte_buffers(texts)
        for start, end in chunk_by_size(offsets, self.batch_bytes):
            yield data[offsets[start] : offsets[end]], offsets[
                start : end + 1
            ] - offsets[start]

    def _count_run(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.diff(self._encode_run(data, offsets)[1])

    def _encode_run(self, data: np.ndarray, offsets: np.ndarray) -> IdsAndOffsets:
        return self._flat_ids(
            to_binary_array(data, offsets).cast(pa.string()).to_pylist()
        )

    def _flat_ids(self, inputs: list) -> IdsAndOffsets:
        id_lists = pa.array(self._encode_batch(inputs), pa.large_list(pa.uint32()))
        return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()


class SegmentEncoder(Encoder):
    """Splits texts at every safe boundary, so long texts can span batches and words can be cached.

    The token ids are identical to those produced by tokenizing the whole text.
    """

    def __init__(
        self,
        encode_batch,
        model,
        boundaries: ByteLevelBoundaries,
        token_byte_lengths: np.ndarray,
    ):
        super().__init__(encode_batch)
        self._model = model
        self._boundaries = boundaries
        self._token_bytes = token_byte_lengths
        self._cache = SegmentCache()

    def _count_run(self, data, offsets):
        segment_offsets = self._boundaries.cuts(data, offsets)
        counts = [counts for _, _, counts in self._look_up(data, segment_offsets)]
        return np.diff(
            lengths_to_offsets(np.concatenate(counts))[
                np.searchsorted(segment_offsets, offsets)
            ]
        )

    def _encode_run(self, data, offsets):
        segment_offsets = self._boundaries.cuts(data, offsets)
        lookups = self._look_up(data, segment_offsets)
        ids, counts = zip(
            *((pool[concat_ranges(starts, n)], n) for pool, starts, n in lookups)
        )
        text_offsets = lengths_to_offsets(np.concatenate(counts))[
            np.searchsorted(segment_offsets, offsets)
        ]
        return np.concatenate(ids), text_offsets

    def _look_up(
        self, data: np.ndarray, segment_offsets: np.ndarray
    ) -> Iterator[tuple]:
        for start, end in list(chunk_by_size(segment_offsets, self.batch_bytes)) or [
            (0, 0)
        ]:
            batch = (
                data[segment_offsets[start] : segment_offsets[end]],
                segment_offsets[start : end + 1] - segment_offsets[start],
            )
            yield self._cache.look_up(*batch, self._encode_segments)

    def _encode_segments(
        self, segments: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        texts = segments.cast(pa.string())
        is_word = pc.match_substring_regex(texts, _LATIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        non_words = texts.filter(~is_word).to_pylist()
        chunk_starts = range(0, len(non_words), _SEGMENTS_PER_INPUT)
        non_word_ids, _ = self._flat_ids(
            [non_words[start : start + _SEGMENTS_PER_INPUT] for start in chunk_starts]
        )
        ids = np.concatenate([non_word_ids, self._word_ids(texts.filter(is_word))])

        # Byte-level tokens cover the text exactly, so their byte lengths give each segment's offsets.
        order = np.argsort(is_word, kind="stable")
        byte_offsets = lengths_to_offsets(np.diff(to_byte_buffers(segments)[1])[order])
        offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), byte_offsets
        )
        inverse_order = np.argsort(order)
        return ids, offsets[inverse_order], np.diff(offsets)[inverse_order]

    def _word_ids(self, words: pa.Array) -> np.ndarray:
        data, offsets = to_byte_buffers(words)
        byte_level_text = (
            np.insert(_BYTE_TO_UNICODE[data], offsets, ord(" "))
            .tobytes()
            .decode("utf-16-le")
        )
        tokenized_words = map(self._model.tokenize, byte_level_text.split())
        return np.array(
            [token.id for word in tokenized_words for token in word], TOKEN_ID_DTYPE
        )


def _load_json_tokenizer(content: bytes) -> Encoder:
    # Spark already runs one worker per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    config = json.loads(content)
    use_segments = _has_safe_boundaries(config)

    def encode_batch(inputs: list) -> list[list[int]]:
        options = {"is_pretokenized": use_segments, "add_special_tokens": False}
        return [
            encoding.ids for encoding in tokenizer.encode_batch_fast(inputs, **options)
        ]

    if not use_segments:
        return Encoder(encode_batch)
    special_tokens = {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    id_to_token = {
        token_id: token for token, token_id in config["model"]["vocab"].items()
    }
    id_to_token |= special_tokens
    token_byte_lengths = np.zeros(max(id_to_token) + 1, TOKEN_ID_DTYPE)
    token_byte_lengths[list(id_to_token)] = [
        len(token) for token in id_to_token.values()
    ]
    boundaries = ByteLevelBoundaries(list(special_tokens.values()))
    return SegmentEncoder(encode_batch, tokenizer.model, boundaries, token_byte_lengths)


def _has_safe_boundaries(config: dict) -> bool:
    """Return whether this is plain byte-level BPE with a token for every byte and no normalisation."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or config.get("normalizer"))
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(map(_is_simple_special_token, config["added_tokens"]))
    )


def _is_simple_special_token(token: dict) -> bool:
    is_context_sensitive = token["lstrip"] or token["rstrip"] or token["single_word"]
    return not is_context_sensitive and token["content"].split() == [token["content"]]


def _load_sentencepiece(content: bytes) -> Encoder:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=content)
    return Encoder(lambda texts: processor.encode(texts, num_threads=1))
