"""Helpers for converting, caching and projecting column expressions."""

from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def cached_expression(build: Callable) -> Callable:
    """Memoise an expression builder by its hashable arguments and the active SparkContext.

    Building a parser's expressions takes hundreds of calls to the JVM.
    """
    cached_build = lru_cache(lambda _context, *args: build(*args))

    @wraps(build)
    def wrapper(*args):
        return cached_build(SparkContext._active_spark_context, *args)

    return wrapper


def with_pushdown_barrier(**columns: ColumnOrName) -> Column:
    """Project these columns so that later filters reuse their values instead of recomputing them.

    Catalyst pushes a filter below a projection by inlining each column's whole expression, so
    filtering on two parsed fields would split the line four more times. A single-row generator
    blocks that, while predicate pushdown and pruning on the other columns still reach the scan.
    """
    struct = F.struct(
        *(as_column(value).alias(name) for name, value in columns.items())
    )
    return inline(array(struct))
