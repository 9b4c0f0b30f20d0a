"""The words of a batch of texts as 64-bit hashes, found inside a task without a Python loop."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linemill.llm.arrays import (
    GOLDEN_GAMMA,
    to_byte_buffers,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)

_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# The punctuation of Latin-1, the general block and the CJK block in UTF-8: first byte, second
# bytes and size.
_MULTIBYTE_PUNCTUATION = (
    (0xC2, range(0x80, 0xC0), 2),
    (0xE2, (0x80, 0x81), 3),
    (0xE3, (0x80,), 3),
)


class WordSpans(NamedTuple):
    """Where each word starts, its size in bytes, and the offsets of each text's words."""

    starts: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes are a space or one of the controls from tab to carriage return."""
    return (data == 32) | ((data >= 9) & (data <= 13))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A to Z in lower case."""
    return data + ((data >= 65) & (data <= 90)) * np.uint8(32)


def find_words(data: np.ndarray, offsets: np.ndarray) -> WordSpans:
    """The runs of bytes between white space; none crosses from one text into the next."""
    inside = ~is_space(data)
    joined = np.zeros(len(data) + 1, bool)
    joined[1:-1] = inside[1:] & inside[:-1]
    joined[offsets] = False
    starts = np.flatnonzero(inside & ~joined[:-1])
    ends = np.flatnonzero(inside & ~joined[1:]) + 1
    return WordSpans(starts, ends - starts, np.searchsorted(starts, offsets))


def read_uint64_le(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Up to eight of the ``sizes`` bytes from each start, as a little-endian integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    from_each_byte = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    return from_each_byte[np.minimum(starts, len(data))] & _BYTE_MASKS.take(
        sizes, mode="clip"
    )


def hash_words(data: np.ndarray, words: WordSpans) -> np.ndarray:
    """A hash of all the bytes of each word, taken eight at a time."""
    heads = read_uint64_le(data, words.starts, words.sizes)
    hashes = mix64(heads) + words.sizes.astype(np.uint64) * GOLDEN_GAMMA
    long = np.flatnonzero(words.sizes > 8)
    parts = (words.sizes[long] - 1) // 8
    word = np.repeat(long, parts)
    skipped = 8 * concat_ranges(1, parts)
    tails = read_uint64_le(
        data, words.starts[word] + skipped, words.sizes[word] - skipped
    )
    hashes[long] += segment_sums(
        mix64(mix64(tails) + skipped.astype(np.uint64)),
        lengths_to_offsets(parts),
        np.uint64,
    )
    return mix64(hashes)


def hash_normalised_words(
    texts: pa.Array, digits_alike: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """The hashes and offsets of each text's words in lower case, with punctuation as spacing."""
    data, offsets = to_byte_buffers(pc.utf8_lower(texts))
    table = np.array(
        [b if b > 127 or chr(b).isalnum() else 32 for b in range(256)], np.uint8
    )
    if digits_alike:
        table[48:58] = 48
    data = table.take(data)
    leads = np.flatnonzero(data >= 0xC2)
    for lead, second_bytes, size in _MULTIBYTE_PUNCTUATION:
        marks = leads[(data[leads] == lead) & np.isin(data[leads + 1], second_bytes)]
        data[marks[:, None] + np.arange(size)] = 32
    words = find_words(data, offsets)
    return hash_words(data, words), words.offsets


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` words from each word on; the last few windows are incomplete."""
    windows = hashes.copy()
    for step in range(1, width):
        windows *= GOLDEN_GAMMA
        windows[:-step] += hashes[step:]
    return windows


def hash_sequences(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One hash for each sequence of words, which depends on their order."""
    places = concat_ranges(1, np.diff(offsets)).astype(np.uint64)
    return segment_sums(mix64(hashes + places * GOLDEN_GAMMA), offsets, np.uint64)


def window_starts(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The first words of the windows that lie within one text, and each text's offsets in them."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return concat_ranges(offsets[:-1], counts), lengths_to_offsets(counts)
