"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of input tables. Its
result is written as Parquet to the cluster's shared storage and read back for the next stage. Set
``spark.linemill.pseudonyms.secret`` before running this on real personal data.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from linemill.llm.corpus import write_down
from linemill.llm.decontamination import drop_contaminated
from linemill.llm.near_duplicates import drop_near_duplicates
from linemill.llm.packing import tokenize_and_chunk, pack_chunks
from linemill.llm.plans import SEQUENCE_END_ID, read_benchmark, read_documents
from linemill.llm.pseudonyms import pseudonymise, session_secret
from linemill.llm.quality import apply_quality_rules
from linemill.llm.tokenization import Vocabulary
from linemill.session import build_session
from linemill.sinks.tables import write_table
from linemill.storage.filesystem import raise_if_exists


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines, and drop null, short, repetitive and boilerplate-heavy texts."""
    return _refresh_n_chars(apply_quality_rules(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per group of exact or near duplicates (80% five-word shingle similarity)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII (personal numbers, addresses and dates) with pseudonyms."""
    return _refresh_n_chars(pseudonymise(docs, session_secret(spark)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and its position in a sequence."""
    chunks = tokenize_and_chunk(docs, Vocabulary(spark), SEQUENCE_END_ID)
    chunk_columns = "doc_id", "piece", "start", "length"
    checksum = crc32("ids").alias("ids_crc32")
    return pack_chunks(chunks).select(
        *chunk_columns, checksum, "sequence_id", "offset", "ids"
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("pii_pseudonyms", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``; an empty table produces no chunks.

    The final stage is written to ``output`` if given, and to shared storage otherwise.
    """
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    for _, stage in cleaning_stages:
        docs = write_down(stage(spark, docs, sf_dir))
    result = final_stage(spark, docs, sf_dir)
    return write_table(result, output) if output else write_down(result)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    raise_if_exists(spark, args.output)
    run(spark, args.data_dir, args.output)


def _refresh_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the current text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


if __name__ == "__main__":
    main()
