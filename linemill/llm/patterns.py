"""Plan sequence packing from a histogram of chunk lengths.

Implements non-negative least squares histogram packing (Krell, Kosec, Perez and Fitzgibbon, 2021).
The cost is roughly cubic in the sequence capacity and independent of the number of chunks.
"""

from collections import defaultdict

import numpy as np

# The layout of one sequence, as ordered (chunk length, chunk count) pairs.
PackingPattern = tuple[tuple[int, int], ...]

# The solver stops when the best candidate pattern gains less than the minimum, in weighted chunks,
# or is within the tolerance of being a linear combination of the active patterns.
_MIN_GAIN = 0.05
_LINEAR_DEPENDENCE_TOLERANCE = 1e-9

# Subtracted from repeat counts before rounding down, leaving a remainder that best-fit packs well.
_ROUNDING_MARGIN = 0.25


def plan_packing_patterns(histogram: np.ndarray) -> list[tuple[PackingPattern, int]]:
    """Return patterns and repeat counts that cover every chunk exactly once.

    ``histogram[n]`` is the number of chunks of length ``n``, from 0 to the capacity. The plan has
    at most ``5 * capacity`` patterns.
    """
    capacity = len(histogram) - 1
    patterns = enumerate_full_patterns(capacity)
    selected, repeats = fit_repeat_counts(patterns, histogram)
    remaining = histogram.astype(object)
    plan = []
    for index in np.argsort(-repeats, kind="stable"):
        lengths = patterns[selected[index]].tolist()
        pattern = tuple(
            (n, lengths.count(n)) for n in sorted(set(lengths) - {0}, reverse=True)
        )
        rounded = max(int(repeats[index] - _ROUNDING_MARGIN), 0)
        count = min(rounded, *(remaining[n] // num_chunks for n, num_chunks in pattern))
        for length, num_chunks in pattern:
            remaining[length] -= count * num_chunks
        if count:
            plan.append((pattern, count))
    return plan + best_fit_decreasing(remaining)


def enumerate_full_patterns(capacity: int) -> np.ndarray:
    """Enumerate all ways to fill a sequence exactly with up to three chunks; 0 means no chunk."""
    short, middle = np.mgrid[: capacity // 3 + 1, : capacity // 2 + 1].reshape(2, -1)
    patterns = np.column_stack([short, middle, capacity - short - middle])
    return patterns[(short <= middle) & (middle <= patterns[:, 2])]


def fit_repeat_counts(
    patterns: np.ndarray, histogram: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select the patterns and non-negative repeat counts that best approximate the histogram.

    Each length's squared error is weighted by that length, since short leftover chunks are easy to
    pack. Uses the Lawson-Hanson active-set method, which selects at most one pattern per length,
    so the rounding error is small.
    """
    size = len(histogram)
    weights = np.arange(size) / size
    short, middle, long = np.ascontiguousarray(patterns.T)
    # Each active-set slot holds a pattern index, or -1 with zero repeats if it is unused.
    active_set = np.full(size, -1)
    repeats = np.zeros(size)
    inverse = _GramInverse(size)
    while True:
        active_patterns = patterns[active_set]
        residual = weights * (
            histogram
            - np.bincount(active_patterns.ravel(), np.repeat(repeats, 3), size)
        )
        gains = residual[short] + residual[middle] + residual[long]
        best = int(gains.argmax())
        is_active = active_set >= 0
        column = np.bincount(patterns[best], minlength=size)
        gram_column = (weights * column)[active_patterns].sum(axis=1) * is_active
        direction = -inverse.times(gram_column)
        schur_complement = weights @ column**2 + gram_column @ direction
        # Gains of active patterns are only floating-point error; a new pattern must clearly exceed it.
        noise = np.abs(gains[active_set[is_active]]).max(initial=0)
        if (
            gains[best] < _MIN_GAIN + size * noise
            or schur_complement < _LINEAR_DEPENDENCE_TOLERANCE
        ):
            return active_set[is_active], repeats[is_active]

        slot = int(is_active.argmin())
        direction *= is_active
        active_set[slot], direction[slot] = best, 1
        inverse.add_square(direction, 1 / schur_complement)
        optimum = repeats + direction * gains[best] / schur_complement
        # Step towards the unconstrained optimum, deactivating each pattern that reaches zero.
        while (
            negative := np.flatnonzero(optimum < -_LINEAR_DEPENDENCE_TOLERANCE)
        ).size:
            step_sizes = repeats[negative] / (repeats[negative] - optimum[negative])
            slot = negative[step_sizes.argmin()]
            repeats += step_sizes.min() * (optimum - repeats)
            row = inverse.times(np.arange(size) == slot)
            inverse.add_square(row, -1 / row[slot])
            active_set[slot] = -1
            optimum = (optimum - row * optimum[slot] / row[slot]) * (active_set >= 0)
        repeats = np.maximum(optimum, 0)


class _GramInverse:
    """A symmetric inverse Gram matrix maintained through batched rank-one updates."""

    _BATCH = 32

    def __init__(self, size: int):
        self._matrix = np.zeros((size, size))
        self._vectors = np.zeros((0, size))
        self._factors = np.zeros(0)

    def add_square(self, vector: np.ndarray, factor: float) -> None:
        if len(self._factors) == self._BATCH:
            self._matrix += (self._vectors.T * self._factors) @ self._vectors
            self._vectors, self._factors = self._vectors[:0], self._factors[:0]
        self._vectors = np.vstack([self._vectors, vector])
        self._factors = np.append(self._factors, factor)

    def times(self, sparse_vector: np.ndarray) -> np.ndarray:
        nonzero = np.flatnonzero(sparse_vector)
        pending_coefficients = self._factors * (
            self._vectors[:, nonzero] @ sparse_vector[nonzero]
        )
        return (
            sparse_vector[nonzero] @ self._matrix[nonzero]
            + pending_coefficients @ self._vectors
        )


def best_fit_decreasing(histogram: np.ndarray) -> list[tuple[PackingPattern, int]]:
    """Pack chunks longest first, placing each in the sequence where it leaves the least free space.

    Sequences with the same pattern are filled in bulk, so the cost does not grow with the counts.
    """
    capacity = len(histogram) - 1
    by_free_space: dict[int, list[tuple[PackingPattern, int]]] = defaultdict(list)
    for length in range(capacity, 0, -1):
        remaining = int(histogram[length])
        while remaining:
            free_space = next(
                (n for n in range(length, capacity) if by_free_space.get(n)), capacity
            )
            pattern, available = (
                by_free_space[free_space].pop()
                if free_space < capacity
                else ((), remaining)
            )
            per_sequence = min(free_space // length, remaining)
            count = min(available, remaining // per_sequence)
            by_free_space[free_space - per_sequence * length].append(
                ((*pattern, (length, per_sequence)), count)
            )
            if pattern and count < available:
                by_free_space[free_space].append((pattern, available - count))
            remaining -= per_sequence * count
    return [
        entry
        for free_space in sorted(by_free_space)
        for entry in by_free_space[free_space]
    ]
