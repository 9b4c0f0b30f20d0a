"""Sorting, row numbering and running totals that avoid moving a table or group into one task."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from linemill.functions.columns import ColumnOrName
from linemill.functions.numbers import checked_add, checked_sum
from linemill.session import get_shuffle_partitions
from linemill.storage.workspace import checkpoint_reliably

# Spark numbers part files with five digits; beyond that, file name order differs from sort order.
MAX_SORTED_FILES = 100_000

# monotonically_increasing_id() stores the row's index within its partition in the low 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def index_in_partition() -> Column:
    """Return the 0-based index of the row within its partition."""
    return monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)


def sort_globally(
    df: DataFrame, *order_by: ColumnOrName, many_ties: bool = False
) -> DataFrame:
    """Sort rows across all partitions.

    A plain sort sends equal keys to one task. With ``many_ties``, the source partition ID is used
    as a tiebreaker; unlike a random salt, it is stable across task retries. The partition count
    is then fixed too, since identical rows compress so well that Spark would treat their
    partitions as small and coalesce them again.
    """
    shuffle_partitions = get_shuffle_partitions(df.sparkSession)
    use_fixed_partitions = many_ties or shuffle_partitions > MAX_SORTED_FILES
    partition_args = (
        [min(shuffle_partitions, MAX_SORTED_FILES)] if use_fixed_partitions else []
    )
    if many_ties:
        df = df.withColumn("_origin", spark_partition_id())
        partitioned = df.repartitionByRange(*partition_args, *order_by, "_origin").drop(
            "_origin"
        )
    else:
        partitioned = df.repartitionByRange(*partition_args, *order_by)
    return partitioned.sortWithinPartitions(*order_by)


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Keep the first ``limit`` rows of each group, with their 1-based row number in ``pos``.

    Spark also applies rank limits of up to 1,000 before the shuffle, so each task emits at most
    ``limit`` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("pos", row_number).filter(col("pos") <= limit)


class WindowMeasure(Protocol):
    """A window function that can be computed per range partition; see `with_window_columns`."""

    def summary(self) -> Column:
        """Return the partial aggregate of a group's rows within one partition."""

    def carry(self, partial_agg: Column, group_window: WindowSpec) -> Column:
        """Return the value carried into a partition, from its group's partial aggregates."""

    def value(
        self, carry_in: Column, local_row_number: Column, local_window: WindowSpec
    ) -> Column:
        """Return a row's result from the nullable carry and its local row number and window."""


class RowNumber:
    """The 1-based row number within the group, without gaps."""

    def summary(self):
        return count("*")

    def carry(self, partial_agg, group_window):
        return F.sum(partial_agg).over(group_window) - partial_agg

    def value(self, carry_in, local_row_number, local_window):
        return coalesce(carry_in, lit(0)) + local_row_number


@dataclass(frozen=True)
class RunningSum:
    """The cumulative sum of an integer column within the group, including the current row."""

    column: str

    def summary(self):
        return checked_sum(self.column)

    def carry(self, partial_agg, group_window):
        return checked_sum(partial_agg, over=group_window) - partial_agg

    def value(self, carry_in, local_row_number, local_window):
        running_window = local_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return checked_add(
            coalesce(carry_in, lit(0)), checked_sum(self.column, over=running_window)
        )


@dataclass(frozen=True)
class GroupSum:
    """The sum of an integer column over the entire group."""

    column: str

    def summary(self):
        return checked_sum(self.column)

    def carry(self, partial_agg, group_window):
        return checked_sum(partial_agg, over=_with_unbounded_frame(group_window))

    def value(self, carry_in, local_row_number, local_window):
        return coalesce(
            carry_in, checked_sum(self.column, over=_with_unbounded_frame(local_window))
        )


@dataclass(frozen=True)
class Lag:
    """A column's value in the previous row of the group; null for the first row."""

    column: str

    def summary(self):
        return max_by(self.column, "_index")

    def carry(self, partial_agg, group_window):
        return lag(partial_agg).over(group_window)

    def value(self, carry_in, local_row_number, local_window):
        return when(local_row_number == 1, carry_in).otherwise(
            lag(self.column).over(local_window)
        )


@dataclass(frozen=True)
class Lead:
    """A column's value in the next row of the group; null for the last row."""

    column: str

    def summary(self):
        return min_by(self.column, "_index")

    def carry(self, partial_agg, group_window):
        return lead(partial_agg).over(group_window)

    def value(self, carry_in, local_row_number, local_window):
        is_last = lead("_index").over(local_window).isNull()
        return when(is_last, carry_in).otherwise(lead(self.column).over(local_window))


def with_window_columns(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    group_by: Sequence[str] = (),
    *,
    many_ties: bool = False,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add window columns, such as ``pos=RowNumber()``, over groups of any size or the whole table.

    Rows are sorted into evenly sized range partitions (``_slice``) and checkpointed so that the
    boundaries cannot change. Windows are evaluated within each partition. For a group that spans
    a boundary, the results are combined using one partial aggregate per partition. Only a
    partition's first and last group can span a boundary, so the broadcast holds at most two rows
    per partition.
    """
    partitioned = checkpoint_reliably(
        sort_globally(df, *group_by, *order_by, many_ties=many_ties).withColumns(
            {
                "_group": struct(*group_by) if group_by else lit(0),
                "_slice": spark_partition_id(),
                "_index": index_in_partition(),
            }
        )
    )
    group_window = Window.partitionBy("_group").orderBy("_slice")
    carry_df = (
        partitioned.groupBy("_group", "_slice")
        .agg(*(measure.summary().alias(name) for name, measure in measures.items()))
        .select(
            "_group",
            "_slice",
            count("*").over(_with_unbounded_frame(group_window)).alias("_slice_count"),
            *(
                m.carry(col(name), group_window).alias(f"_carry_{name}")
                for name, m in measures.items()
            ),
        )
        .filter(col("_slice_count") > 1)
    )
    local_window = Window.partitionBy("_group", "_slice").orderBy("_index")
    local_row_number = (
        F.row_number().over(local_window) if group_by else col("_index") + 1
    )
    if group_by or not all(
        isinstance(measure, RowNumber) for measure in measures.values()
    ):
        # Otherwise the window's shuffle would hash several range partitions into the same task.
        partitioned = partitioned.repartitionById(
            get_shuffle_partitions(df.sparkSession), "_slice"
        )
    return partitioned.join(broadcast(carry_df), ["_group", "_slice"], "left").select(
        *df.columns,
        *(
            m.value(col(f"_carry_{n}"), local_row_number, local_window).alias(n)
            for n, m in measures.items()
        ),
    )


def with_row_number(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    group_by: Sequence[str] = (),
    *,
    many_ties: bool = False,
) -> DataFrame:
    """Add ``pos``, the 1-based row number within each group or across the whole table."""
    return with_window_columns(
        df, order_by, group_by, many_ties=many_ties, pos=RowNumber()
    )


def _with_unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
