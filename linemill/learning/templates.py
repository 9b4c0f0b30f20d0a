"""Log template mining based on token frequency at each position."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_if,
    map_from_entries,
    posexplode,
    regexp_replace,
    rpad,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from linemill.functions.text import SPACE, fields
from linemill.operators.access import is_valid_request
from linemill.operators.logs import MIN_FIELDS
from linemill.operators.lookup import lookup_join
from linemill.storage.workspace import checkpoint_reliably

NUMBER_PLACEHOLDER = "<n>"
WILDCARD = "<*>"

# Matches a run of digits, including its sign only if the sign is at the start of a field.
_NUMBER_PATTERN = "(?:(?<![^ ])[+-])?[0-9]+"


def learn_templates(
    lines: DataFrame, min_lines: int = 3, fixed_share: float = 2 / 3
) -> DataFrame:
    """Assign each line to one template and report how log cleaning treats each template.

    Numbers are masked, and lines with the same sequence of token classes form a family. A token is
    constant if at least ``min_lines`` and more than ``fixed_share`` of the family's lines have it
    at that position; any other token becomes a wildcard. ``kept`` indicates whether the template's
    lines pass cleaning, and ``foreign_count`` counts those that pass but are not valid requests.
    """
    if not 0.5 <= fixed_share < 1:
        raise ValueError(
            "fixed_share must be a majority, so that a place has one fixed text"
        )
    patterns = checkpoint_reliably(
        lines.filter(col("line").isNotNull())
        .groupBy(
            regexp_replace("line", _NUMBER_PATTERN, NUMBER_PLACEHOLDER).alias("masked")
        )
        .agg(
            count("*").alias("line_count"),
            count_if(is_valid_request()).alias("request_count"),
            F.min("line").alias("example"),
        )
        .withColumn("words", fields("masked", SPACE))
        .withColumn("family", array_join(transform("words", _token_class), ""))
        .drop("masked")
    )

    def mask_variable_token(word: Column, position: Column) -> Column:
        return when(try_element_at("fixed", position) == word, word).otherwise(WILDCARD)

    passes_cleaning = col("field_count") >= MIN_FIELDS
    return (
        lookup_join(
            patterns, _find_constant_tokens(patterns, min_lines, fixed_share), "family"
        )
        .groupBy(
            array_join(transform("words", mask_variable_token), SPACE).alias(
                "template"
            ),
            size("words").alias("field_count"),
        )
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("request_count").alias("request_count"),
            F.min("example").alias("example"),
        )
        .select(
            "template",
            "field_count",
            passes_cleaning.alias("kept"),
            "line_count",
            when(passes_cleaning, col("line_count") - col("request_count"))
            .otherwise(0)
            .alias("foreign_count"),
            "example",
        )
    )


def _token_class(word: Column) -> Column:
    """Return the token's first character, mapping any letter to ``a`` and empty to a space."""
    first_char = rpad(word, 1, SPACE)
    return when(first_char.rlike(r"\p{L}"), "a").otherwise(first_char)


def _find_constant_tokens(
    patterns: DataFrame, min_lines: int, fixed_share: float
) -> DataFrame:
    """Build a map from position to majority token for each family."""
    top_token_count = col("commonest.lines")
    return (
        patterns.select(
            "family", "line_count", posexplode("words").alias("place", "word")
        )
        .groupBy("family", "place", "word")
        .agg(F.sum("line_count").alias("lines"))
        .groupBy("family", "place")
        .agg(
            F.max(struct("lines", "word")).alias("commonest"),
            F.sum("lines").alias("all_lines"),
        )
        .filter(
            (top_token_count >= min_lines)
            & (top_token_count > fixed_share * col("all_lines"))
        )
        .groupBy("family")
        .agg(
            map_from_entries(collect_list(struct("place", "commonest.word"))).alias(
                "fixed"
            )
        )
    )
