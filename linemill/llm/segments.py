"""Splitting and caching of segments: word-sized spans that tokenize the same in any context."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from linemill.llm.arrays import GOLDEN_GAMMA, to_binary_array
from linemill.llm.words import read_uint64_le

TOKEN_ID_DTYPE = np.dtype("<u4")

_ASCII_SPACES = list(b" \t\n\v\f\r")
_ASCII_LETTERS = [*range(65, 91), *range(97, 123)]
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = {0xC2, 0xE1, 0xE2, 0xE3}

# Bit flags for the safe split positions relative to a byte pair.
_BEFORE_PAIR, _WITHIN_PAIR = 1, 2

# A cache key is three 64-bit words: up to 23 bytes of text, followed by a length byte.
_KEY_BYTES = 23


class ByteLevelBoundaries:
    """Finds guaranteed token boundaries for byte-level BPE with the standard split pattern.

    A match of that pattern never continues from a letter into punctuation or a digit. The last
    whitespace character before a visible one always starts a match, which includes the visible
    character only if that whitespace is a space. Boundaries that could touch a special token are
    excluded, because the tokenizer matches special tokens first.
    """

    def __init__(self, special_tokens: list[bytes]):
        visible_bytes = {
            *range(33, 127),
            *range(0xC2, 0xF5),
        } - _UNICODE_SPACE_LEAD_BYTES
        non_letter_bytes = {*range(33, 127)} - {*_ASCII_LETTERS}
        visible_bytes -= {token[0] for token in special_tokens}
        non_letter_bytes -= {*b"".join(special_tokens)}
        split_flags = np.zeros((256, 256), np.uint8)
        split_flags[np.ix_(_ASCII_SPACES, [*visible_bytes])] = (
            _BEFORE_PAIR | _WITHIN_PAIR
        )
        split_flags[ord(" "), [*visible_bytes]] = _BEFORE_PAIR
        split_flags[np.ix_(_ASCII_LETTERS, [*non_letter_bytes])] = _WITHIN_PAIR
        self._cuts_by_pair = split_flags.ravel()

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the sorted byte offsets where it is safe to split, including text boundaries."""
        split_flags = self._cuts_by_pair.take(
            (data[:-1].astype(np.uint16) << 8) | data[1:]
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = split_flags & _BEFORE_PAIR
        is_boundary[1:-1] |= split_flags >= _WITHIN_PAIR
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)


class SegmentCache:
    """Fixed-size cache of token ids for recently seen short segments (about 100 MB by default).

    The cache is direct-mapped and each slot stores the segment's exact bytes, so a hash collision
    cannot cause a false hit.
    """

    def __init__(self, slot_bits: int = 21, pool_size: int = 1 << 23):
        self._shift = np.uint64(64 - slot_bits)
        # Each slot holds a key, plus the start offset and count of the segment's ids in the pool.
        self._slots = np.zeros((1 << slot_bits, 4), np.uint64)
        self._pool_size = pool_size
        self._pool = np.empty(pool_size, TOKEN_ID_DTYPE)
        self._used = 0

    def look_up(
        self,
        data: np.ndarray,
        segment_offsets: np.ndarray,
        encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token id pool, and each segment's start offset and token count within it.

        The result is only valid until the next call. ``encode`` is called on the deduplicated cache
        misses and must return the same ``(ids, starts, counts)`` structure.
        """
        if self._used >= self._pool_size:
            self._slots[:] = self._used = 0
        sizes = np.diff(segment_offsets)
        keys = [
            read_uint64_le(data, segment_offsets[:-1] + offset, sizes - offset)
            for offset in (0, 8, 16)
        ]
        keys[2] |= np.where(sizes > _KEY_BYTES, 255, sizes).astype(
            np.uint64
        ) << np.uint64(56)
        hashes = (
            (keys[0] * GOLDEN_GAMMA + keys[1]) * GOLDEN_GAMMA + keys[2]
        ) * GOLDEN_GAMMA
        slot_indices = (hashes >> self._shift).view(np.int64)
        slots = self._slots.take(slot_indices, axis=0)
        spans = slots[:, 3].copy()
        misses = (
            (slots[:, 0] != keys[0])
            | (slots[:, 1] != keys[1])
            | (slots[:, 2] != keys[2])
        )
        misses = np.flatnonzero(misses)

        distinct_misses = (
            to_binary_array(data, segment_offsets).take(misses).dictionary_encode()
        )
        spans[misses] = self._store(*encode(distinct_misses.dictionary))[
            distinct_misses.indices.to_numpy()
        ]
        cacheable = misses[sizes[misses] <= _KEY_BYTES]
        cacheable = cacheable[np.unique(slot_indices[cacheable], return_index=True)[1]]
        self._slots[slot_indices[cacheable]] = np.column_stack(
            [column[cacheable] for column in (*keys, spans)]
        )
        spans = spans.view(np.int64)
        return self._pool, spans >> 32, spans & 0xFFFFFFFF

    def _store(
        self, ids: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        if self._used + len(ids) > len(self._pool):
            self._pool = np.concatenate([self._pool[: self._used], ids])
        self._pool[self._used : self._used + len(ids)] = ids
        starts = self._used + starts
        self._used += len(ids)
        return (starts << 32 | counts).view(np.uint64)
