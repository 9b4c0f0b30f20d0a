"""Patched frame-of-reference (PFOR) encoding of token ids (Zukowski, Heman, Nes and Boncz, 2006).

A block stores `IDS_PER_BLOCK` ids as deltas from the block's minimum, in four sections:

1. a header: the minimum, the bit width, the number of exceptions and the bytes per exception;
2. the low ``width`` bits of every delta, as consecutive bit planes;
3. the positions of the exceptions, which are the deltas that need more bits;
4. the remaining high bits of each exception.

All numbers are little-endian.
"""

import math

import numpy as np

from linemill.llm.arrays import lengths_to_offsets
from linemill.llm.segments import TOKEN_ID_DTYPE

IDS_PER_BLOCK = 128

_HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high", "u1")]
)
_PLANE_BYTES = IDS_PER_BLOCK // 8


def encode_blocks(ids: np.ndarray, percentile: float) -> tuple[np.ndarray, np.ndarray]:
    """Encode ids and return the bytes and block offsets, padding a partial block with the last id.

    Each block uses the smallest bit width that fits ``percentile`` percent of its deltas.
    """
    padding = np.repeat(ids[-1:], -len(ids) % IDS_PER_BLOCK)
    blocks = (
        np.concatenate([ids, padding]).astype(TOKEN_ID_DTYPE).reshape(-1, IDS_PER_BLOCK)
    )
    sorted_blocks = np.sort(blocks, axis=1)
    deltas = blocks - sorted_blocks[:, :1]
    cutoffs = sorted_blocks[:, max(math.ceil(IDS_PER_BLOCK * percentile / 100), 1) - 1]
    widths = _bit_length(cutoffs - sorted_blocks[:, 0])
    exception_blocks, exception_positions = np.nonzero(
        deltas > ((1 << widths) - 1).astype(TOKEN_ID_DTYPE)[:, None]
    )

    headers = np.zeros(len(blocks), _HEADER_DTYPE)
    headers["minimum"], headers["width"] = sorted_blocks[:, 0], widths
    headers["exceptions"] = np.bincount(exception_blocks, minlength=len(blocks))
    headers["high"] = (
        _bit_length(sorted_blocks[:, -1] - sorted_blocks[:, 0]) - widths + 7
    ) // 8
    planes = np.zeros((len(blocks), widths.max(initial=0), _PLANE_BYTES), np.uint8)
    for bit in range(planes.shape[1]):
        is_set = (deltas & TOKEN_ID_DTYPE.type(1 << bit)) != 0
        planes[:, bit] = np.packbits(is_set, bitorder="little").reshape(
            -1, _PLANE_BYTES
        )
    high_bits = (
        (deltas[exception_blocks, exception_positions] >> widths[exception_blocks])
        .astype(TOKEN_ID_DTYPE)[:, None]
        .view(np.uint8)
    )

    sections, offsets = _compute_block_layout(headers)
    data = np.empty(len(sections), np.uint8)
    data[sections == 0] = headers.view(np.uint8)
    data[sections == 1] = planes[_prefix_mask(widths, planes.shape[1])].ravel()
    data[sections == 2] = exception_positions
    data[sections == 3] = high_bits[
        _prefix_mask(headers["high"][exception_blocks], TOKEN_ID_DTYPE.itemsize)
    ]
    return data, offsets


def decode_blocks(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the ids from the contiguous blocks that fill ``data``, given their start offsets."""
    headers = (
        data[starts[:, None] + np.arange(_HEADER_DTYPE.itemsize)]
        .view(_HEADER_DTYPE)
        .ravel()
    )
    sections, _ = _compute_block_layout(headers)
    widths = headers["width"]
    planes = np.zeros((len(headers), widths.max(initial=0), _PLANE_BYTES), np.uint8)
    planes[_prefix_mask(widths, planes.shape[1])] = data[sections == 1].reshape(
        -1, _PLANE_BYTES
    )
    deltas = np.zeros(len(headers) * IDS_PER_BLOCK, TOKEN_ID_DTYPE)
    for bit in reversed(range(planes.shape[1])):
        deltas += deltas
        deltas += np.unpackbits(planes[:, bit], bitorder="little")

    deltas = deltas.reshape(-1, IDS_PER_BLOCK)
    exception_blocks = np.repeat(np.arange(len(headers)), headers["exceptions"])
    high_bits = np.zeros((len(exception_blocks), TOKEN_ID_DTYPE.itemsize), np.uint8)
    high_bits[
        _prefix_mask(headers["high"][exception_blocks], TOKEN_ID_DTYPE.itemsize)
    ] = data[sections == 3]
    deltas[exception_blocks, data[sections == 2]] |= (
        high_bits.view(TOKEN_ID_DTYPE).ravel() << widths[exception_blocks]
    )
    return (deltas + headers["minimum"][:, None]).ravel()


def _compute_block_layout(headers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the 0-based section index of each encoded byte, and the block offsets."""
    widths, num_exceptions, bytes_per_exception = (
        headers[name].astype(np.int64) for name in _HEADER_DTYPE.names[1:]
    )
    header_sizes = np.full(len(headers), _HEADER_DTYPE.itemsize)
    section_sizes = np.column_stack(
        [
            header_sizes,
            widths * _PLANE_BYTES,
            num_exceptions,
            num_exceptions * bytes_per_exception,
        ]
    )
    sections = np.tile(np.arange(section_sizes.shape[1], dtype=np.uint8), len(headers))
    return np.repeat(sections, section_sizes.ravel()), lengths_to_offsets(
        section_sizes.sum(axis=1)
    )


def _prefix_mask(counts: np.ndarray, size: int) -> np.ndarray:
    return np.arange(size) < counts[:, None]


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1].astype(np.int64)
