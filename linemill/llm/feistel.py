"""A keyed permutation of tuples of bounded integers, as a Spark expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    lit,
    pmod,
    sequence,
    sha2,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from linemill.llm.corpus import let

FEISTEL_ROUNDS = 10


def field(value: Column, min_value: Column | int, radix: Column | int) -> Column:
    """Build one tuple element: an integer in the range ``[min_value, min_value + radix)``."""
    parts = {"value": value, "least": min_value, "count": radix}
    return struct(*(lit(part).cast("int").alias(name) for name, part in parts.items()))


def permute(fields: Column, key: Column) -> Column:
    """Return permuted values for an array of `field`s, bijectively for tuples of the same shape.

    This is a mixed-radix Feistel network. Rounds alternate between the tuple's halves: each value
    in the active half is shifted, modulo its radix, by an offset derived from the SHA-256 of the
    key, the tuple's shape, the round number and the other half. Subtracting the offsets in reverse
    order would invert the permutation.
    """
    radices = fields["count"]

    def apply_round(digits: Column, round_number: Column) -> Column:
        def is_active(position: Column) -> Column:
            return (2 * position < size(fields)) == (round_number % 2 == 0)

        def shift_active_half(digest: Column) -> Column:
            def shift_digit(digit: Column, position: Column) -> Column:
                radix = fields[position]["count"]
                shifted = (digit + pmod(xxhash64(digest, position), radix)) % radix
                return when(is_active(position), shifted.cast("int")).otherwise(digit)

            return transform(digits, shift_digit)

        inactive_half = F.filter(digits, lambda _, position: ~is_active(position))
        message = concat_ws(
            "|",
            key,
            *(x.cast("string") for x in (radices, round_number, inactive_half))
        )
        return let(sha2(message, 256), shift_active_half)

    digits = transform(fields, lambda element: element["value"] - element["least"])
    digits = aggregate(sequence(lit(1), lit(FEISTEL_ROUNDS)), digits, apply_round)
    return zip_with(digits, fields, lambda digit, element: digit + element["least"])
