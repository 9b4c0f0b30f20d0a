"""Query plans that run the corpus operators with production settings on a ``documents`` table.

Each plan takes ``(spark, data_dir)``. Plans return checksums in place of large operator outputs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from linemill.llm.decontamination import find_contamination
from linemill.llm.language import identify_languages, fit_language_profiles
from linemill.llm.licenses import scan_licenses
from linemill.llm.minhash import MinHashSimilarity
from linemill.llm.near_duplicates import find_near_duplicates
from linemill.llm.notices import load_license_templates
from linemill.llm.packing import tokenize_and_chunk, pack_chunks
from linemill.llm.pseudonyms import report_pseudonyms, session_secret
from linemill.llm.quality import assess_quality
from linemill.llm.sharding import assign_shards, with_load_metrics
from linemill.llm.token_counts import count_tokens
from linemill.llm.token_files import read_token_files, write_token_files
from linemill.llm.tokenization import Vocabulary
from linemill.storage.workspace import new_temp_path

SEQUENCE_END_ID = 2
TOKEN_FILE_END_ID = 0
NUM_SHARDS = 16
HOLDOUT_FOLD = 2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all columns of the documents table in ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items in ``data_dir``, with columns ``item_id`` and ``text``."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, per-source boilerplate lines and filter decision."""
    return assess_quality(read_documents(spark, data_dir))


def duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, at 80% Jaccard similarity of word bigrams."""
    return find_near_duplicates(
        read_documents(spark, data_dir), MinHashSimilarity(shingle_words=2)
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents containing a benchmark item, with the passage and its edit distance."""
    return find_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that contain a notice or citation for a common license."""
    return scan_licenses(read_documents(spark, data_dir), load_license_templates(spark))


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with its PII pseudonymised using the session's secret."""
    return report_pseudonyms(read_documents(spark, data_dir), session_secret(spark))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on three of four folds and flagging ``held_out``."""
    documents = read_documents(spark, data_dir)
    # Rows with a null id belong to no fold, so they are excluded from training.
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == HOLDOUT_FOLD
    predictions = identify_languages(
        documents, fit_language_profiles(documents.filter(~is_held_out))
    )
    held_out_flag = coalesce(is_held_out, lit(False)).alias("held_out")
    return predictions.select("doc_id", held_out_flag, "lang_pred", "score")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk after packing into 1,024-token sequences."""
    chunks = tokenize_and_chunk(
        read_documents(spark, data_dir), Vocabulary(spark), SEQUENCE_END_ID
    )
    return pack_chunks(_replace_ids_with_checksum(chunks))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 512 tokens."""
    return count_tokens(read_documents(spark, data_dir), Vocabulary(spark))


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and read back each document's location in them."""
    output_dir = new_temp_path(spark, "tokens")
    write_token_files(
        read_documents(spark, data_dir),
        output_dir,
        Vocabulary(spark),
        TOKEN_FILE_END_ID,
    )
    return _replace_ids_with_checksum(read_token_files(spark, output_dir))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 16 shards and a slot within that shard.

    The ``law`` column names the sharding invariant: shards are nearly equal in bytes. Assignments
    are not guaranteed to be stable when a shard is added, so ``grown_shard`` is null.
    """
    load_metrics = with_load_metrics(read_documents(spark, data_dir), Vocabulary(spark))
    checksum = crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32")
    document_stats = load_metrics.select(
        "doc_id", "fingerprint", "size", "n_tokens", checksum
    )
    return assign_shards(document_stats, NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "n_tokens",
    )


def _replace_ids_with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", crc32("ids")).drop("ids")
