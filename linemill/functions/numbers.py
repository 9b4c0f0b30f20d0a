"""Strict number parsing and overflow-checked arithmetic."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql.functions import (
    call_function,
    coalesce,
    greatest,
    lit,
    log1p,
    pmod,
    raise_error,
    try_add,
    try_multiply,
    try_sum,
    when,
)

from linemill.functions.columns import ColumnOrName, as_column

OVERFLOW_MESSAGE = "a total does not fit in 64 bits"


def parse_integer_matching(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    """Cast ``text`` to ``data_type``; null unless it fully matches ``pattern`` and is in range."""
    text = as_column(text)
    return when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type))


def parse_strict_integer(text: ColumnOrName, data_type: str = "bigint") -> Column:
    """Parse an optional sign and ASCII digits. Unlike a cast, this rejects whitespace padding."""
    return parse_integer_matching(text, "[+-]?[0-9]+", data_type)


def checked_add(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Add two non-null integers; overflow fails the job even with ANSI mode disabled."""
    return coalesce(try_add(left, right), raise_error(OVERFLOW_MESSAGE))


def checked_multiply(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Multiply two non-null integers; overflow always fails the job."""
    return coalesce(try_multiply(left, right), raise_error(OVERFLOW_MESSAGE))


def checked_sum(value: ColumnOrName, over: WindowSpec | None = None) -> Column:
    """Sum a non-empty group or window frame, treating nulls as 0; overflow always fails the job.

    Only the final total must fit in 64 bits, so the result does not depend on row order.
    """
    total = try_sum(coalesce(value, lit(0)).cast("decimal(20)"))
    if over is not None:
        total = total.over(over)
    return coalesce(total.try_cast("bigint"), raise_error(OVERFLOW_MESSAGE))


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Compute exact integer floor division by a positive divisor."""
    value = as_column(value)
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def ceil_div(value: ColumnOrName, divisor: int) -> Column:
    """Compute exact integer ceiling division by a positive divisor."""
    return -floor_div(-as_column(value), divisor)


def log_scale(value: ColumnOrName) -> Column:
    """Return ln(1 + value), clamping negatives to 0. Traffic spans many orders of magnitude."""
    return log1p(greatest(as_column(value).cast("double"), lit(0.0)))
