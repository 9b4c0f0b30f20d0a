"""Format-preserving pseudonymisation of PII using only built-in Spark functions.

A keyed permutation replaces each value with another valid value of the same format. Equal values
therefore stay equal across documents and runs without a lookup table, and distinct values stay
distinct. Anyone with the secret key can reverse the mapping. Derived key material appears in the
query plan, so event logs must be protected like the key itself.
"""

import hashlib
import warnings
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
)

from linemill.functions.columns import cached_expression
from linemill.llm.corpus import let
from linemill.llm.feistel import permute
from linemill.llm.personal_formats import PII_FORMATS, PiiFormat, interleave

SECRET_CONF_KEY = "spark.linemill.pseudonyms.secret"
DEMO_SECRET = "not a secret"

# A match must not start inside a word or a decimal fraction, or end inside a number.
_PATTERNS = dict.fromkeys(fmt.pattern for fmt in PII_FORMATS)
_PII_PATTERN = rf"(?<![A-Za-z\d])(?<!\d\.)(?:{'|'.join(_PATTERNS)})(?!\d)"
_PREFILTER_PATTERN = "[0-9@]"


def session_secret(spark: SparkSession) -> str:
    """Return the secret set in `SECRET_CONF_KEY`, or warn and fall back to the public demo secret."""
    secret = spark.conf.get(SECRET_CONF_KEY, None)
    if not secret:
        warnings.warn(
            f"{SECRET_CONF_KEY} is not set, so anyone can reverse the pseudonyms"
        )
    return secret or DEMO_SECRET


def pseudonymise(documents: DataFrame, secret: str) -> DataFrame:
    """Replace every valid `PII_FORMATS` match in ``text`` with a pseudonym, keeping rows and columns.

    Covers payment cards, IBANs, phone and social security numbers, IPv4 addresses, dates, and the
    local part of email addresses. Matches that fail checksum or date validation are left unchanged,
    as is all other text. Null and empty texts are preserved, and duplicate rows remain identical.
    No shuffle is required.
    """
    return documents.withColumn("text", _replace_pii(secret)["text"])


def report_pseudonyms(documents: DataFrame, secret: str) -> DataFrame:
    """Return each row's ``doc_id``, pseudonymised ``text``, ``n_replaced`` and replaced ``kinds``."""
    return documents.select("doc_id", _replace_pii(secret).alias("result")).select(
        "doc_id",
        "result.text",
        size("result.kinds").alias("n_replaced"),
        "result.kinds",
    )


@cached_expression
def _replace_pii(secret: str) -> Column:
    if not secret:
        raise ValueError("the secret must not be empty")
    key = hashlib.sha256(secret.encode()).hexdigest()
    text = col("text")

    def build_result(new_text: Column, kinds: Column) -> Column:
        return struct(new_text.alias("text"), kinds.alias("kinds"))

    def apply_replacements(replacements: Column) -> Column:
        kinds = F.filter(replacements["kind"], lambda kind: kind.isNotNull())
        new_text = interleave(split(text, _PII_PATTERN), replacements["pseudonym"])
        return build_result(when(size(kinds) > 0, new_text).otherwise(text), kinds)

    matches = regexp_extract_all(text, lit(_PII_PATTERN), 0)
    rewritten = let(
        transform(matches, lambda value: _pseudonymise_value(value, key)),
        apply_replacements,
    )
    unchanged = build_result(text, array().cast("array<string>"))
    return when(text.rlike(_PREFILTER_PATTERN), rewritten).otherwise(unchanged)


def _pseudonymise_value(value: Column, key: str) -> Column:
    """Return a value's ``kind`` and ``pseudonym``, or null and the original value if it is invalid."""

    def build_replacement(format_index: Column) -> Column:
        def dispatch_by_format(build_expr: Callable[[PiiFormat], Column]) -> Column:
            return _build_case_when(
                [
                    (format_index == i, build_expr(fmt))
                    for i, fmt in enumerate(PII_FORMATS)
                ]
            )

        kind = lit([fmt.kind for fmt in PII_FORMATS])[format_index]
        fields = dispatch_by_format(lambda fmt: fmt.read(value))
        permuted = let(fields, lambda parsed: permute(parsed, concat(lit(key), kind)))
        formatted = let(
            permuted,
            lambda numbers: dispatch_by_format(lambda fmt: fmt.write(value, numbers)),
        )
        pseudonym = when(format_index.isNull(), value).otherwise(formatted)
        return struct(kind.alias("kind"), pseudonym.alias("pseudonym"))

    conditions = (
        when(value.rlike(f"^(?:{fmt.pattern})$"), fmt.is_valid(value))
        for fmt in PII_FORMATS
    )
    return let(
        _build_case_when([(cond, lit(i)) for i, cond in enumerate(conditions)]),
        build_replacement,
    )


def _build_case_when(cases: list[tuple[Column, Column]]) -> Column:
    return reduce(lambda acc, case: acc.when(*case), cases[1:], when(*cases[0]))
