"""Split an archived table into backfill batches by file arrival time."""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
)

DEFAULT_BATCHES = 3


def build_arrival_period_filters(
    tables: Sequence[DataFrame], num_batches: int = DEFAULT_BATCHES
) -> list[Column]:
    """Return ``modified_at`` filters for ``num_batches`` consecutive periods covering all tables.

    Each period contains roughly the same number of distinct arrival times. Rows with the same
    arrival time fall in the same period, so a file is never split across batches.
    """
    if num_batches < 2:
        raise ValueError("a backfill has at least two batches")
    arrival_time = col("modified_at")
    arrival_times_df = reduce(
        DataFrame.union, (df.select(arrival_time) for df in tables)
    ).distinct()
    quantiles = [i / num_batches for i in range(1, num_batches)]
    (boundary_micros,) = arrival_times_df.agg(
        percentile_approx(unix_micros(arrival_time), quantiles)
    ).first()
    boundaries = [
        timestamp_micros(lit(micros))
        for micros in boundary_micros or [0] * len(quantiles)
    ]
    middle_filters = [
        (arrival_time > start) & (arrival_time <= end)
        for start, end in pairwise(boundaries)
    ]
    return [
        arrival_time <= boundaries[0],
        *middle_filters,
        arrival_time > boundaries[-1],
    ]


def split_into_arrival_batches(
    df: DataFrame, num_batches: int = DEFAULT_BATCHES
) -> dict[str, DataFrame]:
    """Split ``df`` into consecutive batches by arrival time, keyed by batch label."""
    period_filters = build_arrival_period_filters([df], num_batches)
    return {
        f"landing-{i}": df.filter(condition)
        for i, condition in enumerate(period_filters, 1)
    }
