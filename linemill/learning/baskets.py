"""Market basket analysis: exact frequent itemset mining and product recommendations."""

import math
from collections.abc import Generator
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_join,
    bool_or,
    ceil,
    col,
    collect_list,
    desc,
    element_at,
    explode,
    least,
    lit,
    pmod,
    posexplode,
    reverse,
    sequence,
    size,
    sort_array,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from linemill.functions.numbers import ceil_div
from linemill.functions.text import TAB
from linemill.functions.times import SECONDS_PER_DAY
from linemill.operators.lookup import LookupTable, lookup_join
from linemill.operators.ordering import top_n_per_group
from linemill.operators.orders import parse_order_records
from linemill.session import get_shuffle_partitions
from linemill.storage.workspace import checkpoint_reliably

# Baskets with more products than this are split into blocks of roughly this size.
BULK_BASKET_SIZE = 256

# Fixed-point weight of a regular basket. Integer weights keep sums independent of row order.
_WEIGHT_SCALE = 10**6

# Yields the ``members`` and ``weight`` of each basket's candidate itemsets, one itemset size at a
# time, and receives the frequent itemsets of that size through ``send``.
_CandidateGenerator = Generator[DataFrame, DataFrame, None]


def get_basket_items(orders: DataFrame) -> DataFrame:
    """Return the distinct (id, pid) pairs of order lines where both are non-empty."""
    return orders.filter(_has_both_ids()).select("id", "pid").distinct()


def _has_both_ids() -> Column:
    return (col("id") != "") & (col("pid") != "")


def find_frequent_itemsets(
    items: DataFrame,
    min_baskets: int = 5,
    min_support: float = 0.001,
    max_size: int = 4,
) -> DataFrame:
    """Return itemsets of 2 to ``max_size`` pids that meet ``min_baskets`` and ``min_support``."""
    items = checkpoint_reliably(items)
    num_baskets = items.select("id").distinct().count()
    threshold = max(min_baskets, math.ceil(num_baskets * Fraction(str(min_support))))
    return count_frequent_itemsets(items, threshold, max_size).select(
        array_join("members", TAB).alias("pids"),
        size("members").alias("set_size"),
        "basket_count",
        (col("basket_count") / num_baskets).alias("support"),
    )


def count_frequent_itemsets(
    items: DataFrame, threshold: int, max_size: int, bulk_size: int = BULK_BASKET_SIZE
) -> DataFrame:
    """Return the sorted ``members`` and exact ``basket_count`` of itemsets meeting ``threshold``.

    Itemsets are extended level by level, Apriori-style, and only by products that form a frequent
    itemset with their prefix. Unlike FP-growth, the search stops at ``max_size``, so a few large
    identical baskets cannot produce an exponential number of itemsets.

    If ``items`` has a per-basket ``weight`` column, counts are weighted by it. Baskets of any size
    are counted exactly, but those with more than ``bulk_size`` products are processed in blocks
    and never collected or exploded whole.
    """
    if "weight" not in items.columns:
        items = items.withColumn("weight", lit(1))
    basket_count = F.sum("weight").alias("basket_count")
    is_frequent = col("basket_count") >= threshold
    frequent_pids = (
        items.groupBy("pid").agg(basket_count).filter(is_frequent).select("pid")
    )
    items = lookup_join(items, frequent_pids, "pid", "left_semi")
    block_counts = items.groupBy("id").agg(
        ceil_div(F.count("*"), bulk_size).alias("blocks")
    )
    bulk_baskets = LookupTable(block_counts.filter(col("blocks") > 1), "id")
    generators = [_generate_basket_candidates(bulk_baskets.join(items, "left_anti"))]
    if bulk_baskets.row_count:
        generators.append(
            _generate_block_candidates(
                checkpoint_reliably(bulk_baskets.join(items, "inner"))
            )
        )

    levels = []
    for _ in range(2, max_size + 1):
        candidates = (
            generator.send(levels[-1] if levels else None) for generator in generators
        )
        counts = (
            reduce(DataFrame.unionByName, candidates)
            .groupBy("members")
            .agg(basket_count)
        )
        levels.append(checkpoint_reliably(counts.filter(is_frequent)))
    return reduce(DataFrame.unionByName, levels)


def build_block_pairs(items: DataFrame) -> DataFrame:
    """Hash each basket into ``blocks`` and distribute the (left, right) block pairs over tasks."""
    block = pmod(xxhash64("pid"), "blocks").alias("block")
    blocks_df = items.groupBy("id", "weight", "blocks", block).agg(
        collect_list("pid").alias("pids")
    )
    other_block = explode(sequence(lit(0), col("blocks") - 1))
    replicated_df = blocks_df.select("id", "weight", "block", other_block, "pids")
    join_keys = ["id", "weight", "first", "second"]
    left = replicated_df.toDF(*join_keys, "left").filter("first <= second")
    right = replicated_df.toDF("id", "weight", "second", "first", "right").filter(
        "first <= second"
    )
    # Block pairs are small but explode into many rows, so Spark must not coalesce these partitions.
    num_partitions = get_shuffle_partitions(items.sparkSession)
    return left.repartition(num_partitions, *join_keys).join(
        right.repartition(num_partitions, *join_keys), join_keys
    )


def _generate_basket_candidates(items: DataFrame) -> _CandidateGenerator:
    baskets = checkpoint_reliably(
        items.groupBy("id", "weight")
        .agg(sort_array(collect_list("pid")).alias("rest"))
        .filter(size("rest") > 1)
        .groupBy("rest")
        .agg(F.sum("weight").alias("weight"))
    )
    prefixes = _extend_prefixes(
        baskets.withColumn("prefix", array().cast("array<string>"))
    )
    while True:
        candidates = prefixes.select("prefix", "weight", explode("rest").alias("pid"))
        frequent_itemsets = yield candidates.select(_append_pid("prefix"), "weight")
        pruned_df = lookup_join(
            prefixes, _group_extensions_by_prefix(frequent_itemsets), "prefix", "inner"
        )
        prefixes = _extend_prefixes(
            pruned_df.withColumn("rest", array_intersect("rest", "endings"))
        )


def _generate_block_candidates(items: DataFrame) -> _CandidateGenerator:
    candidates = (
        build_block_pairs(items)
        .withColumn("one", explode("left"))
        .withColumn("other", explode("right"))
        .filter("first < second OR one < other")
        .select("id", "weight", sort_array(array("one", "other")).alias("members"))
    )
    while True:
        frequent_itemsets = yield candidates.select("members", "weight")
        candidates = lookup_join(
            candidates, frequent_itemsets.select("members"), "members", "left_semi"
        )
        candidates = checkpoint_reliably(
            lookup_join(
                candidates.withColumn("prefix", _itemset_prefix()),
                _group_extensions_by_prefix(frequent_itemsets),
                "prefix",
                "inner",
            )
            .withColumn("pid", explode("endings"))
            .filter(col("pid") > element_at("members", -1))
            .join(items, ["id", "pid"], "left_semi")
            .select("id", "weight", _append_pid("members"))
        )


def _extend_prefixes(prefixes: DataFrame) -> DataFrame:
    """Extend ``prefix`` with each product in ``rest``, keeping the later ones as the new ``rest``."""
    return (
        prefixes.select("*", posexplode("rest").alias("index", "pid"))
        .filter(col("index") + 1 < size("rest"))
        .select(
            array_append("prefix", col("pid")).alias("prefix"),
            F.slice("rest", col("index") + 2, size("rest")).alias("rest"),
            "weight",
        )
    )


def _group_extensions_by_prefix(frequent_itemsets: DataFrame) -> DataFrame:
    """Group frequent itemsets by ``prefix`` and collect their last products into ``endings``."""
    last_pid = element_at("members", -1)
    return frequent_itemsets.groupBy(_itemset_prefix().alias("prefix")).agg(
        collect_list(last_pid).alias("endings")
    )


def _itemset_prefix() -> Column:
    return F.slice("members", 1, size("members") - 1)


def _append_pid(array_col: str) -> Column:
    return array_append(array_col, col("pid")).alias("members")


def split_train_test_by_time(
    order_lines: DataFrame, test_days: int = 10
) -> tuple[DataFrame, DataFrame]:
    """Return (train, test) basket items, holding out orders with a line in the last ``test_days``."""
    (latest_micros,) = order_lines.agg(unix_micros(F.max("modified_at"))).first()
    cutoff = timestamp_micros(
        lit((latest_micros or 0) - test_days * SECONDS_PER_DAY * 10**6)
    )
    items = checkpoint_reliably(
        parse_order_records(order_lines)
        .groupBy("id", "pid")
        .agg(bool_or(col("modified_at") >= cutoff).alias("is_recent"))
    )
    recent_ids = items.filter("is_recent").select("id", "is_recent").distinct()
    flagged_df = lookup_join(
        items.filter(_has_both_ids()).drop("is_recent"), recent_ids, "id"
    )
    train_df = flagged_df.filter("is_recent IS NULL")
    test_df = flagged_df.filter("is_recent")
    return train_df.drop("is_recent"), test_df.drop("is_recent")


def recommend_products(
    items: DataFrame,
    count: int = 5,
    prior_baskets: float = 15.0,
    min_baskets: int = 2,
    typical_basket_size: int = 32,
) -> DataFrame:
    """Rank the top ``count`` other products most likely to share a basket with each pid.

    The score is the pair's co-occurrence count, if at least ``min_baskets``, plus a popularity
    prior: the suggested product's expected count in ``prior_baskets`` average baskets. Best sellers
    therefore act as a fallback when data is sparse. Co-occurrence in a very large order is a weak
    signal, so a basket's total pair weight is capped at that of a basket with
    ``typical_basket_size`` products. Each basket's weight is independent of the other baskets.
    """
    weight = ceil(
        _WEIGHT_SCALE * least(F.pow(typical_basket_size / F.count("*"), 2), lit(1))
    )
    weights = LookupTable(items.groupBy("id").agg(weight.alias("weight")), "id")
    (total_weight,) = weights.table.agg(F.sum("weight")).first()
    items = checkpoint_reliably(weights.join(items))
    pairs = count_frequent_itemsets(items, min_baskets * _WEIGHT_SCALE, max_size=2)
    sales = LookupTable(
        items.groupBy(col("pid").alias("suggested_pid")).agg(
            F.sum("weight").alias("sold")
        ),
        "suggested_pid",
    )
    # Without a frequent pair the score depends only on sales, so only the top sellers can qualify.
    best_seller_rows = sales.table.orderBy(desc("sold"), "suggested_pid").take(
        count + 1
    )
    best_sellers = lit([row.suggested_pid for row in best_seller_rows]).cast(
        "array<string>"
    )
    fallback_candidates = sales.table.select(
        col("suggested_pid").alias("pid"),
        explode(best_sellers).alias("suggested_pid"),
        lit(0).alias("basket_count"),
    )
    symmetric_pairs = pairs.withColumn(
        "pair", explode(array("members", reverse("members")))
    )
    pair_candidates = symmetric_pairs.select(
        col("pair")[0], col("pair")[1], "basket_count"
    )
    candidates = (
        fallback_candidates.union(pair_candidates)
        .filter(col("pid") != col("suggested_pid"))
        .groupBy("pid", "suggested_pid")
        .agg(F.max("basket_count").alias("together"))
    )
    score = col("together") / _WEIGHT_SCALE + prior_baskets * col("sold") / total_weight
    ranked_df = top_n_per_group(
        sales.join(candidates), ["pid"], [score.desc(), "suggested_pid"], count
    )
    return ranked_df.select("pid", "pos", "suggested_pid")


def count_hits(recommendations: DataFrame, items: DataFrame) -> int:
    """Count how often a product and one of its recommendations share a basket in ``items``."""
    recommendations_by_pid = recommendations.groupBy("pid").agg(
        collect_list("suggested_pid").alias("suggested")
    )
    recommended_items = lookup_join(
        items, recommendations_by_pid, "pid", "inner"
    ).select("id", explode("suggested").alias("pid"))
    hits = recommended_items.groupBy("id", "pid").count().join(items, ["id", "pid"])
    return hits.agg(F.sum("count")).first()[0] or 0
