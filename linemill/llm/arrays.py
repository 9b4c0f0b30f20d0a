"""NumPy helpers for the inside of a task.

Many short sequences are held as one flat array and *offsets*: sequence ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# A task works on this much text at a time; its arrays are then some twenty times as large.
BATCH_BYTES = 1 << 20

# The constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers, one to one."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def random_uint64(count: int, seed: int) -> np.ndarray:
    """64-bit values that look random and are the same on every machine."""
    return mix64(
        np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA + np.uint64(seed)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The offsets of sequences with these lengths."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each value, the number of its sequence."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``start .. start + length - 1``, one after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray, dtype=np.int64) -> np.ndarray:
    """The sum of each sequence; 0 for an empty one."""
    totals = np.zeros(len(offsets) - 1, dtype)
    filled = np.flatnonzero(np.diff(offsets))
    totals[filled] = np.add.reduceat(values, offsets[filled], dtype=dtype)
    return totals


def chunk_by_size(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Runs ``(first, end)`` of sequences that hold at most ``limit`` values, or one sequence."""
    first = 0
    while first < len(offsets) - 1:
        end = max(
            int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1,
            first + 1,
        )
        yield first, end
        first = end


def to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of a string or binary array without nulls; the bytes are not copied."""
    _, offsets, data = (values := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Each sequence as one binary value."""
    positions = pa.array(offsets * values.itemsize).cast(pa.int32())
    buffers = [None, positions.buffers()[1], pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Each sequence as one list."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each has at most ``limit`` bytes of ``text``, or a single row."""
    for batch in batches:
        for first, end in chunk_by_size(to_byte_buffers(batch["text"])[1], limit):
            yield batch.slice(first, end - first)
