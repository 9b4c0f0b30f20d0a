"""Per-document token counts."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, octet_length

from linemill.functions.columns import ColumnOrName
from linemill.llm.corpus import sanitize_text
from linemill.llm.tokenization import Vocabulary


def token_count(text: ColumnOrName, vocabulary: Vocabulary) -> Column:
    """Count the tokens in a text column, using an Arrow UDF that returns only the counts.

    Texts are encoded in batches of equal byte size. A long text spans several batches and is split
    only where that cannot change its tokenization. A null text has zero tokens.
    """

    def count_batch_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(vocabulary.encoder().count(texts))

    return arrow_udf(count_batch_tokens, "bigint")(sanitize_text(text))


def count_tokens(
    documents: DataFrame, vocabulary: Vocabulary, limit: int = 512
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` for each document.

    A null or empty text has zero bytes and tokens. ``over_limit`` is false at exactly ``limit``
    tokens. Duplicate rows and null ids are counted like any other row. No shuffle is required.
    """
    return documents.select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes"),
        token_count("text", vocabulary).alias("n_tokens"),
    ).withColumn("over_limit", col("n_tokens") > limit)
