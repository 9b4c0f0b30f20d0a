"""Shingle sets, their MinHash signatures, and the two tests of a pair, for use inside a task."""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa

from linemill.llm.arrays import (
    GOLDEN_GAMMA,
    to_byte_buffers,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    random_uint64,
    concat_ranges,
    segment_sums,
)
from linemill.llm.words import (
    find_words,
    hash_sequences,
    hash_windows,
    hash_words,
    lower_ascii,
    window_starts,
)

# A pair's count of collisions is looked at after every so many coordinates.
_COORDINATES_PER_BATCH = 64


@dataclass(frozen=True)
class MinHashSimilarity:
    """When two texts are near duplicates, and how surely such a pair is to be found.

    They are if their sets of ``shingle_words``-word shingles share at least ``percent`` percent of
    their union. A pair at exactly that limit is missed with at most ``miss_chance``.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 128
    miss_chance: float = 1e-6

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or self.min_matches < 1
        ):
            raise ValueError("no signature of this size can find such pairs so surely")

    @property
    def min_matches(self) -> int:
        """The match threshold: in how many coordinates a pair must collide to be retained."""
        n, p = self.coordinates, self.percent / 100
        chances = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(at_most <= self.miss_chance for at_most in accumulate(chances))

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The distinct shingle hashes of each text, and their offsets.

        A to Z count as lower case. A text with too few words for a shingle is a single one.
        """
        data, byte_offsets = to_byte_buffers(texts)
        words = find_words(data, byte_offsets)
        hashes = hash_words(lower_ascii(data), words)
        starts, offsets = window_starts(words.offsets, self.shingle_words)
        shingles = hash_windows(hashes, self.shingle_words)[starts]
        is_short = (np.diff(words.offsets) > 0) & (np.diff(offsets) == 0)
        if is_short.any():
            whole = hash_sequences(hashes, words.offsets)[is_short]
            shingles = np.insert(shingles, offsets[:-1][is_short], whole)
            offsets[1:] += np.cumsum(is_short)

        shingles = mix64(shingles)
        for start, end in zip(offsets, offsets[1:]):
            shingles[start:end].sort()
        is_new = np.ones(len(shingles) + 1, bool)
        is_new[1:-1] = shingles[1:] != shingles[:-1]
        is_new[offsets] = True
        kept = np.flatnonzero(is_new)
        return shingles[kept[:-1]], np.searchsorted(kept, offsets)

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """A row per set: its least hash under each coordinate's permutation, or zeros if empty."""
        filled = np.flatnonzero(np.diff(offsets))
        least = np.zeros((len(offsets) - 1, self.coordinates), np.uint64)
        permuted = np.empty_like(shingles)
        for coordinate, factor in enumerate(
            random_uint64(self.coordinates, 0) | np.uint64(1)
        ):
            np.multiply(shingles, factor, out=permuted)
            least[filled, coordinate] = np.minimum.reduceat(permuted, offsets[filled])
        return least

    def collision_test(self, payloads: pa.StructArray, tiles: np.ndarray):
        """Whether pairs reach the match threshold, going by a ``sketch`` of one byte a coordinate.

        Equal coordinates have equal bytes, so no pair that reaches the threshold fails. The rest of
        a pair's coordinates are skipped as soon as it cannot reach it any more.
        """
        sketches = to_byte_buffers(payloads.field("sketch"))[0].reshape(
            len(tiles), self.coordinates
        )
        most_misses = self.coordinates - self.min_matches

        def collide(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            misses = np.zeros(len(left), np.int64)
            for start in range(0, self.coordinates, _COORDINATES_PER_BATCH):
                part = sketches[:, start : start + _COORDINATES_PER_BATCH]
                alive = np.flatnonzero(misses <= most_misses)
                misses[alive] += (part[left[alive]] != part[right[alive]]).sum(
                    1, np.uint8
                )
            return misses <= most_misses

        return collide

    def exact_test(self, payloads: pa.StructArray, tiles: np.ndarray):
        """Whether pairs pass `collision_test` and are near duplicates by their whole ``text``."""
        collide = self.collision_test(payloads, tiles)
        shingles, offsets = self.shingle_sets(payloads.field("text"))
        in_tile = (
            shingles
            + tiles[offsets_to_segment_ids(offsets)].astype(np.uint64) * GOLDEN_GAMMA
        )
        codes = pa.array(in_tile).dictionary_encode().indices.to_numpy()
        sizes = np.diff(offsets)

        def are_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            verdicts = collide(left, right)
            left, right = left[verdicts], right[verdicts]
            probes = np.unique(left)
            in_probe = np.zeros(len(codes), bool)
            in_probe[codes[concat_ranges(offsets[probes], sizes[probes])]] = True
            is_shared = in_probe[codes[concat_ranges(offsets[right], sizes[right])]]
            shared = segment_sums(is_shared, lengths_to_offsets(sizes[right]))
            union = sizes[left] + sizes[right] - shared
            verdicts[np.flatnonzero(verdicts)] = 100 * shared >= self.percent * union
            return verdicts

        return are_similar
