"""Task-local search for passages within a small word-level edit distance of an item.

Uses the CGK embedding (Chakraborty, Goldenberg and Koucky, 2016): a random walk emits the current
word, then advances or stays according to a random bit for that step and word. Two walks misaligned
by an edit soon realign, so a small edit distance becomes a small Hamming distance. Sampling a few
positions of the walk gives a locality-sensitive hash (LSH), repeated to reach a target recall.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import starmap

import numpy as np

from linemill.llm.arrays import (
    GOLDEN_GAMMA,
    chunk_by_size,
    lengths_to_offsets,
    random_uint64,
    concat_ranges,
)
from linemill.llm.words import hash_windows, window_starts

# On average, a walk advances one word every two steps.
STEPS_PER_WORD = 2
# Items share a window size if the longest exceeds the shortest by at most this fraction.
WINDOW_SIZE_TOLERANCE = 1 / 8

_NUM_TRIALS = 1000
_WALKS_PER_TRIAL_STEP = 4
_MAX_SYMBOLS_IN_MEMORY = 1 << 21
_WINDOWS_PER_BATCH = 1024
_FILTER_BITS = 22


@dataclass(frozen=True)
class EditSearchConfig:
    """Match threshold and target recall for the edit distance search.

    A passage matches if it can be produced by inserting, deleting or replacing at most
    ``max_edit_percent`` percent of an item's words. ``recall`` is the fraction found among passages
    with that many randomly placed edits. Recall is higher with fewer edits, and exact matches are
    always found.
    """

    max_edit_percent: int = 15
    recall: float = 0.99
    samples_per_walk: int = 8
    places_per_sample: int = 3

    def __post_init__(self):
        if not (0 <= self.max_edit_percent <= 30 and 0 < self.recall < 1):
            raise ValueError(
                "edits must be from 0 to 30 percent, and recall between 0 and 1"
            )

    def max_edits(self, num_words: int) -> int:
        """Return the maximum number of edits allowed for an item of ``num_words`` words."""
        return num_words * self.max_edit_percent // 100

    def hashes(self, words, starts, ends, window_size: int, walks: range) -> np.ndarray:
        """Return one hash per sample for each ``window_size``-word window, truncated at ``ends``."""
        num_steps = STEPS_PER_WORD * window_size
        step_seeds = np.array(
            [random_uint64(num_steps, 2 * walk_idx) for walk_idx in walks]
        ) | np.uint64(1)
        shape = len(walks), self.samples_per_walk, self.places_per_sample
        draws = np.reshape(
            [random_uint64(shape[1] * shape[2], 2 * w + 1) for w in walks], shape
        )
        # Stratify positions over equal segments of the walk, so a sample never covers only one word.
        stratified_draws = np.arange(shape[2]) + (draws >> np.uint64(32)) / 2**32
        positions = (stratified_draws * num_steps / shape[2]).astype(int)
        walk_idx = np.arange(len(walks))[:, None]

        hashes = []
        ends = np.minimum(ends, starts + window_size)
        batch_size = max(_MAX_SYMBOLS_IN_MEMORY // step_seeds.size, 1)
        for batch_offset in range(0, len(starts), batch_size):
            batch = slice(batch_offset, batch_offset + batch_size)
            embedded = embed_windows(words, starts[batch], ends[batch], step_seeds)
            sample_hashes = draws[:, :, :1]
            for stratum in range(shape[2]):
                sample_hashes = (
                    sample_hashes * GOLDEN_GAMMA
                    + embedded[positions[:, :, stratum], walk_idx]
                )
            hashes.append(sample_hashes.reshape(shape[0] * shape[1], -1).T)
        return np.concatenate(hashes)

    def walks_needed(self, window_size: int, num_edits: int) -> int:
        """Estimate the walks needed for the target recall by simulating randomly edited windows."""
        if not num_edits:
            return 1
        rng = np.random.default_rng(window_size)
        length = window_size + num_edits
        originals = rng.integers(1, 2**63, (_NUM_TRIALS, length), np.uint64)
        words = np.append(
            originals, _apply_random_edits(originals, window_size, num_edits, rng)
        )
        missed_starts = np.arange(_NUM_TRIALS) * length
        num_walks = 0
        # Target half the allowed miss rate to leave a margin for sampling error.
        while len(missed_starts) > _NUM_TRIALS * (1 - self.recall) / 2:
            starts = np.concatenate([missed_starts, missed_starts + originals.size])
            new_walks = range(num_walks, num_walks := num_walks + _WALKS_PER_TRIAL_STEP)
            original_hashes, edited_hashes = np.split(
                self.hashes(
                    words, starts, starts + window_size, window_size, new_walks
                ),
                2,
            )
            missed_starts = missed_starts[
                (original_hashes != edited_hashes).all(axis=1)
            ]
        return num_walks


def embed_windows(
    words: np.ndarray, starts: np.ndarray, ends: np.ndarray, step_seeds: np.ndarray
) -> np.ndarray:
    """Return the word emitted at each (step, walk, window), or 0 past the end of the window."""
    positions = np.tile(starts, (len(step_seeds), 1))
    embedded = np.empty((step_seeds.shape[1], *positions.shape), np.uint64)
    for step, symbols in enumerate(embedded):
        np.multiply(words.take(positions, mode="clip"), positions < ends, out=symbols)
        positions += (symbols * step_seeds[:, step, None]).view(np.int64) < 0
    return embedded


def find_closest_passage(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Return the minimum edit distance from the item to any passage, and the first such span."""
    # Each dynamic programming cell is packed as ``distance * edit_cost + passage start``.
    edit_cost = len(text) + 1
    row = np.arange(edit_cost)
    insertion_costs = np.arange(edit_cost) * edit_cost
    for word in item:
        diagonal = row[:-1] + edit_cost * (text != word)
        row = row + edit_cost
        np.minimum(row[1:], diagonal, out=row[1:])
        row = np.minimum.accumulate(row - insertion_costs) + insertion_costs
    end = int(row.argmin())
    return *divmod(int(row[end]), edit_cost), end


def build_item_index(
    config: EditSearchConfig, words: np.ndarray, offsets: np.ndarray
) -> dict:
    """Build the LSH tables for the items, as plain arrays that can be broadcast.

    There is one table per window ``size``. It holds the sorted ``hashes`` of its ``items`` under
    its ``walks``, and ``grams``, the hashed n-grams of ``width`` words from those items.
    """
    lengths, tables = np.diff(offsets), []
    ngram_filter = np.zeros(1 << _FILTER_BITS, bool)
    remaining = np.flatnonzero(lengths)
    while len(remaining):
        window_size = int(lengths[remaining].min())
        in_bucket = lengths[remaining] <= window_size * (1 + WINDOW_SIZE_TOLERANCE)
        items = remaining[in_bucket]
        remaining = remaining[~in_bucket]
        max_edits = config.max_edits(int(lengths[items].max()))
        walks = range(config.walks_needed(window_size, max_edits))
        hashes = config.hashes(
            words, offsets[items], offsets[items + 1], window_size, walks
        )
        order = np.argsort(hashes, axis=None)
        ngram_size = next(
            n for n in (3, 2, 1) if _min_shared_ngrams(window_size, n, max_edits) > 0
        )
        ngram_starts = concat_ranges(
            offsets[items], np.full(len(items), window_size - ngram_size + 1)
        )
        ngrams = np.unique(hash_windows(words, ngram_size)[ngram_starts])
        ngram_filter[_filter_slots(ngrams)] = True
        table = {
            "hashes": hashes.ravel()[order],
            "items": items[order // hashes.shape[1]],
        }
        tables.append(
            table
            | dict(
                size=window_size,
                edits=max_edits,
                walks=walks,
                width=ngram_size,
                grams=ngrams,
            )
        )
    return {
        "words": words,
        "offsets": offsets,
        "tables": tables,
        "may_occur": ngram_filter,
    }


def find_matching_items(
    config: EditSearchConfig, index: dict, words: np.ndarray, offsets: np.ndarray
) -> dict[tuple[int, int], tuple[int, int, int]]:
    """Map each matching (text, item) pair to the distance and word span of its closest passage."""
    candidate_ngrams = {}
    for ngram_size in {table["width"] for table in index["tables"]}:
        starts = window_starts(offsets, ngram_size)[0]
        ngrams = hash_windows(words, ngram_size)[starts]
        filter_hits = np.flatnonzero(index["may_occur"][_filter_slots(ngrams)])
        candidate_ngrams[ngram_size] = starts[filter_hits], ngrams[filter_hits]

    matches = {}
    for table in index["tables"]:
        starts = _prefilter_windows(table, *candidate_ngrams[table["width"]], offsets)
        for text_idx, item_idx, hit_starts in _find_hash_collisions(
            config, table, words, offsets, starts
        ):
            item_words = index["words"][
                index["offsets"][item_idx] : index["offsets"][item_idx + 1]
            ]
            text_words = words[offsets[text_idx] : offsets[text_idx + 1]]
            max_edits = config.max_edits(len(item_words))
            best = min(
                _find_candidate_passages(
                    item_words, text_words, hit_starts - offsets[text_idx], max_edits
                )
            )
            if best[0] <= max_edits:
                matches[text_idx, item_idx] = best
    return matches


def _apply_random_edits(
    rows: np.ndarray, window_size: int, num_edits: int, rng
) -> np.ndarray:
    columns = np.arange(rows.shape[1])
    for _ in range(num_edits):
        positions = rng.integers(window_size, size=(len(rows), 1))
        # The rest of the row shifts right for an insertion and left for a deletion.
        shifts = rng.integers(-1, 2, (len(rows), 1))
        source_columns = np.clip(
            columns + shifts * (columns >= positions), 0, columns[-1]
        )
        new_words = rng.integers(1, 2**63, (len(rows), 1), np.uint64)
        shifted = np.take_along_axis(rows, source_columns, axis=1)
        rows = np.where((columns == positions) & (shifts < 1), new_words, shifted)
    return rows


def _min_shared_ngrams(window_size: int, ngram_size: int, max_edits: int) -> int:
    """Return the minimum n-grams a match shares, as each edit changes at most ``ngram_size``."""
    return window_size - ngram_size + 1 - ngram_size * max_edits


def _filter_slots(ngrams: np.ndarray) -> np.ndarray:
    return (ngrams >> np.uint64(64 - _FILTER_BITS)).view(np.int64)


def _prefilter_windows(
    table: dict, positions, ngrams, offsets: np.ndarray
) -> np.ndarray:
    """Return the starts of windows that share enough n-grams with the table to possibly match."""
    window_size = table["size"]
    ngram_size = table["width"]
    max_edits = table["edits"]
    positions = positions[
        table["grams"].take(table["grams"].searchsorted(ngrams), mode="clip") == ngrams
    ]
    last_hit = positions[_min_shared_ngrams(window_size, ngram_size, max_edits) - 1 :]
    first_hit = positions[: len(last_hit)]
    text_start = offsets[np.searchsorted(offsets, last_hit, "right") - 1]
    min_start = np.maximum(last_hit + ngram_size - window_size - max_edits, text_start)
    first_hit, min_start = (
        first_hit[min_start <= first_hit],
        min_start[min_start <= first_hit],
    )
    min_start[1:] = np.maximum(min_start[1:], first_hit[:-1] + 1)
    return concat_ranges(min_start, first_hit - min_start + 1)


def _find_hash_collisions(
    config, table, words, offsets, starts
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield each text and item that share a hash, with the starts of the colliding windows."""
    collisions: dict[tuple[int, int], list[int]] = {}
    for batch_offset in range(0, len(starts), _WINDOWS_PER_BATCH):
        batch_starts = starts[batch_offset : batch_offset + _WINDOWS_PER_BATCH]
        text_indices = np.searchsorted(offsets, batch_starts, "right") - 1
        hashes = config.hashes(
            words,
            batch_starts,
            offsets[text_indices + 1],
            table["size"],
            table["walks"],
        )
        bucket_starts = table["hashes"].searchsorted(hashes)
        window_idx, sample_idx = np.nonzero(
            table["hashes"].take(bucket_starts, mode="clip") == hashes
        )
        bucket_starts = bucket_starts[window_idx, sample_idx]
        bucket_sizes = (
            table["hashes"].searchsorted(hashes[window_idx, sample_idx], "right")
            - bucket_starts
        )
        for chunk in starmap(
            slice,
            chunk_by_size(lengths_to_offsets(bucket_sizes), _MAX_SYMBOLS_IN_MEMORY),
        ):
            items = table["items"][
                concat_ranges(bucket_starts[chunk], bucket_sizes[chunk])
            ]
            pairs = np.unique(
                items * len(batch_starts)
                + np.repeat(window_idx[chunk], bucket_sizes[chunk])
            )
            for item_idx, hit_idx in zip(*np.divmod(pairs, len(batch_starts))):
                collisions.setdefault(
                    (int(text_indices[hit_idx]), int(item_idx)), []
                ).append(batch_starts[hit_idx])
    return (
        (text_idx, item_idx, np.array(hit_starts))
        for (text_idx, item_idx), hit_starts in collisions.items()
    )


def _find_candidate_passages(
    item, text, starts: np.ndarray, max_edits: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the closest passage around each cluster of windows that collided with the item."""
    max_length = len(item) + max_edits
    for cluster in np.split(
        starts, np.flatnonzero(np.diff(starts) > 3 * max_length) + 1
    ):
        search_start = max(int(cluster[0]) - max_length, 0)
        distance, start, end = find_closest_passage(
            item, text[search_start : cluster[-1] + 2 * max_length]
        )
        yield distance, search_start + start, search_start + end
