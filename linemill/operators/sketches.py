"""Approximate aggregations using bounded-size, mergeable sketches to avoid shuffling all values.

Each task builds one sketch per group. With a million tasks, merging them on a single reducer
would be a bottleneck, so the merge has two stages: within each merge group (the ``lane``
column), then across merge groups.
"""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
    unix_date,
    when,
    xxhash64,
)

from linemill.functions.paths import parent_folder
from linemill.functions.routing import PHONE_BUCKETS, PrefixBuckets
from linemill.functions.times import DAYS_PER_WEEK
from linemill.operators.traffic import with_bucket
from linemill.operators.words import tokenize

MERGE_GROUP_COUNT = 256

# 2^14 HyperLogLog registers have a standard error of 0.8% and take 8 KiB.
HLL_LG_CONFIG_K = 14

# A KLL sketch of this size has a rank error of about 0.03%.
QUANTILE_SKETCH_SIZE = 8192

# A frequent-items sketch tracking n items overcounts by at most FREQUENT_ITEMS_ERROR * total / n.
FREQUENT_ITEMS_ERROR = 3.5

DEFAULT_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_vocabulary(lines: DataFrame) -> DataFrame:
    """Return total and approximate distinct counts of non-empty words, per folder and overall."""
    words = tokenize(
        _with_merge_group(lines).select(
            "lane", parent_folder("file_path").alias("folder"), "line"
        ),
        keep_empty=False,
    )
    return (
        words.groupBy("folder", "lane")
        .agg(
            count("*").alias("words"),
            hll_sketch_agg("word", HLL_LG_CONFIG_K).alias("sketch"),
        )
        .rollup("folder")
        .agg(
            F.sum("words").alias("word_total"), hll_union_agg("sketch").alias("sketch")
        )
        .select(
            when(col("folder").isNull(), "all").otherwise("folder").alias("grain"),
            coalesce("folder", lit("")).alias("folder"),
            "word_total",
            hll_sketch_estimate("sketch").alias("distinct_estimate"),
        )
    )


def estimate_frequent_words(lines: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Estimate counts for non-empty words with a relative frequency of at least ``min_support``.

    The sketch is sized to keep the frequency error within ``min_support / 5``. Filtering at
    ``0.75 * min_support`` therefore gives no false negatives, and no false positives with a true
    frequency below ``min_support / 2``.
    """
    max_items_tracked = math.ceil(5 * FREQUENT_ITEMS_ERROR / min_support)
    top_k = math.ceil(2 / min_support)
    words = tokenize(_with_merge_group(lines).select("lane", "line"), keep_empty=False)
    return (
        words.groupBy("lane")
        .agg(
            count("*").alias("words"),
            expr(f"approx_top_k_accumulate(word, {max_items_tracked})").alias("sketch"),
        )
        # Group by a constant: a global aggregate would also try to merge zero sketches and fail.
        .groupBy(lit("all"))
        .agg(
            F.sum("words").alias("word_total"),
            expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        )
        .select("word_total", inline(expr(f"approx_top_k_estimate(sketch, {top_k})")))
        .filter(col("count") >= col("word_total") * (0.75 * min_support))
        .select(
            col("item").alias("word"), col("count").alias("cnt_estimate"), "word_total"
        )
    )


def estimate_flow_quantiles(
    records: DataFrame,
    quantiles: Mapping[str, float] = DEFAULT_QUANTILES,
    buckets: PrefixBuckets = PHONE_BUCKETS,
) -> DataFrame:
    """Estimate quantiles of ``sum_flow`` per bucket. Each estimate is an observed value."""
    quantile_cols = (
        kll_sketch_get_quantile_bigint("sketch", lit(rank)).alias(name)
        for name, rank in quantiles.items()
    )
    return (
        with_bucket(_with_merge_group(records), buckets)
        .groupBy("bucket", "lane")
        .agg(kll_sketch_agg_bigint("sum_flow", QUANTILE_SKETCH_SIZE).alias("sketch"))
        .groupBy("bucket")
        .agg(kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"))
        .select(
            "bucket",
            kll_sketch_get_n_bigint("sketch").alias("record_count"),
            *quantile_cols,
        )
    )


def sketch_daily_phones(
    records: DataFrame, buckets: PrefixBuckets = PHONE_BUCKETS
) -> DataFrame:
    """Compute ``record_count`` and a HyperLogLog ``sketch`` of phones per day and bucket."""
    # Hash first: the sketch ignores empty strings, but an empty phone must still be counted.
    sketch = hll_sketch_agg(xxhash64("phone"), HLL_LG_CONFIG_K)
    return (
        with_bucket(_with_merge_group(records), buckets)
        .groupBy("log_date", "bucket", "lane")
        .agg(count("*").alias("records"), sketch.alias("sketch"))
        .groupBy("log_date", "bucket")
        .agg(
            F.sum("records").alias("record_count"),
            hll_union_agg("sketch").alias("sketch"),
        )
    )


def estimate_active_phones(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct phones per day and trailing week from `sketch_daily_phones` output."""
    date_window = Window.partitionBy("bucket").orderBy(unix_date("log_date"))
    week_sketch = hll_union_agg("sketch").over(
        date_window.rangeBetween(1 - DAYS_PER_WEEK, 0)
    )
    return daily_sketches.select(
        "log_date",
        "bucket",
        "record_count",
        hll_sketch_estimate("sketch").alias("day_phones"),
        hll_sketch_estimate(week_sketch).alias("week_phones"),
    )


def _with_merge_group(df: DataFrame) -> DataFrame:
    return df.withColumn("lane", spark_partition_id() % MERGE_GROUP_COUNT)
