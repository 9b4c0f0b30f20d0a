"""Routing rules that assign each row to an output partition."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from linemill.functions.columns import ColumnOrName, as_column

TARGET_ROUTE = "target"
OTHER_ROUTE = "other"


@dataclass(frozen=True)
class PrefixBuckets:
    """Maps keys to numbered buckets by longest prefix match."""

    prefixes: Mapping[str, int]
    default: int

    @property
    def numbers(self) -> list[int]:
        """All bucket numbers in ascending order, including the default."""
        return sorted({*self.prefixes.values(), self.default})

    def of(self, key: ColumnOrName) -> Column:
        """Return the bucket for ``key``, or the default if no prefix matches."""
        key = as_column(key)
        longest_first = sorted(self.prefixes, key=len, reverse=True)
        matches = (when(key.startswith(p), self.prefixes[p]) for p in longest_first)
        return coalesce(*matches, lit(self.default))


# Each listed phone prefix gets its own output partition; all other phones share the default.
PHONE_BUCKETS = PrefixBuckets({"136": 0, "137": 1, "138": 2, "139": 3}, default=4)


def route_by_rules(
    line: ColumnOrName, rules: Sequence[tuple[str, str]], default: str = OTHER_ROUTE
) -> Column:
    """Return the route of the first ``(substring, route)`` rule that matches the line literally."""
    line = as_column(line)
    matches = (when(line.contains(substring), route) for substring, route in rules)
    return coalesce(*matches, lit(default))


def route_by_substring(line: ColumnOrName, substring: str) -> Column:
    """Return ``target`` if the line has the literal, case-sensitive substring, else ``other``."""
    return route_by_rules(line, [(substring, TARGET_ROUTE)])
