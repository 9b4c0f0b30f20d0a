"""Shard assignment that balances bytes, tokens and rows while co-locating identical texts.

Uses the dot-product heuristic for vector bin packing (Panigrahy, Talwar, Uyeda and Wieder, 2011).
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    lit,
    md5,
    octet_length,
    pmod,
    struct,
    unhex,
    when,
    xxhash64,
)

from linemill.llm.corpus import write_down
from linemill.llm.token_counts import token_count
from linemill.llm.tokenization import Vocabulary
from linemill.operators.lookup import lookup_join
from linemill.operators.ordering import with_row_number

# A group is heavy if its loads, each as a fraction of one shard's capacity, sum to more than this.
# There can be at most (load metrics x shards / HEAVY_GROUP_THRESHOLD) heavy groups.
HEAVY_GROUP_THRESHOLD = 1 / 32
# Light groups are assigned in independent buckets of about this many groups per shard.
BUCKET_GROUPS_PER_SHARD = 128
# An oversized group is split into this many parts for each shard that it would fill.
PARTS_PER_SHARD = 64
# Weight of each load metric relative to the previous one, which sets their priority when they
# cannot all be balanced. Row count comes last.
NEXT_LOAD_WEIGHT = 1 / 8


def with_load_metrics(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the ``fingerprint``, ``size`` and ``n_tokens`` columns that `assign_shards` reads.

    ``size`` is the text's UTF-8 byte length plus one for a separator. Null text counts as empty.
    """
    text = coalesce("text", lit(""))
    return documents.withColumns(
        {
            "fingerprint": unhex(md5(text)),
            "size": octet_length(text).cast("bigint") + 1,
            "n_tokens": token_count("text", vocabulary),
        }
    )


def assign_shards(
    df: DataFrame,
    num_shards: int,
    group_col: str = "fingerprint",
    load_cols: Sequence[str] = ("size", "n_tokens"),
) -> DataFrame:
    """Assign each row a ``shard`` and a contiguous, zero-based ``slot`` in ``doc_id`` order.

    ``load_cols`` and the row count are balanced jointly: each group of rows, largest first, goes to
    the shard whose remaining capacity has the highest weighted dot product with the group's loads.
    Ties go to the lowest shard id. Heavy groups are assigned first, in a single pass. The rest are
    hashed into buckets that are packed in parallel, each into its share of the remaining capacity.

    A group is split, by ``doc_id``, only if its first load metric exceeds one shard's capacity.
    Null loads count as 0, and null group keys form a single group. Duplicate rows each get their
    own slot, and null ids sort first. Some shards stay empty if there are too few groups. Other
    columns are passed through.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    df = write_down(df.drop("shard", "slot"))
    load_exprs = [*(coalesce(load_col, lit(0)) for load_col in load_cols), lit(1)]
    load_names = [f"load_{index}" for index in range(len(load_exprs))]
    keyed_rows = df.select(
        xxhash64(group_col).alias("item"),
        *(load_expr.alias(name) for load_expr, name in zip(load_exprs, load_names)),
        struct("*").alias("row"),
    )
    totals = keyed_rows.agg(*map(F.sum, load_names)).first()
    load_shares = [
        (F.sum(name) / ((total or 1) / num_shards)).alias(name)
        for name, total in zip(load_names, totals)
    ]

    keyed_rows = _split_oversized_groups(keyed_rows, load_shares[0])
    assignments = _assign_items_to_shards(
        write_down(keyed_rows.groupBy("item").agg(*load_shares)), load_names, num_shards
    )
    sharded_rows = write_down(
        lookup_join(keyed_rows, assignments, "item").select("shard", "row")
    )
    numbered_rows = with_row_number(
        sharded_rows, ["row.doc_id", col("row")[group_col]], ["shard"], many_ties=True
    )
    return numbered_rows.select("row.*", "shard", (col("pos") - 1).alias("slot"))


def assign_by_dot_product(loads: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """Return a shard id per row of ``loads``, reducing ``capacity`` (a row per shard) in place."""
    shard_ids = np.zeros(len(loads), np.int32)
    weighted_loads = loads * NEXT_LOAD_WEIGHT ** np.arange(loads.shape[1])
    # A shard that is over capacity on a secondary metric must still get its share of the primary.
    capacity_floor = np.where(np.arange(loads.shape[1]) == 0, -np.inf, 0)
    for item in np.argsort(-weighted_loads.sum(axis=1), kind="stable"):
        shard_ids[item] = shard = (
            np.maximum(capacity, capacity_floor) @ weighted_loads[item]
        ).argmax()
        capacity[shard] -= loads[item]
    return shard_ids


def _split_oversized_groups(keyed_rows: DataFrame, primary_share: Column) -> DataFrame:
    """Salt the keys of groups that exceed one shard. There are fewer such groups than shards."""
    oversized = (
        keyed_rows.groupBy("item")
        .agg(primary_share.alias("share"))
        .filter(col("share") > 1)
    )
    salt = pmod(xxhash64("row.doc_id"), ceil(col("share") * PARTS_PER_SHARD))
    salted_key = when(col("share").isNull(), col("item")).otherwise(
        xxhash64("item", salt)
    )
    joined = keyed_rows.join(broadcast(write_down(oversized)), "item", "left")
    return joined.withColumn("item", salted_key).drop("share")


def _assign_items_to_shards(
    items: DataFrame, load_names: list[str], num_shards: int
) -> DataFrame:
    def to_load_matrix(table: pa.Table) -> np.ndarray:
        return np.column_stack([table[name].to_numpy() for name in load_names])

    def assign_items(table: pa.Table, capacity: np.ndarray) -> pa.Table:
        shard_ids = assign_by_dot_product(to_load_matrix(table), capacity)
        return pa.table({"item": table["item"], "shard": shard_ids})

    is_heavy = reduce(add, map(col, load_names)) > HEAVY_GROUP_THRESHOLD
    remaining_capacity = np.ones((num_shards, len(load_names)))
    heavy_assignments = assign_items(
        items.filter(is_heavy).toArrow().sort_by("item"), remaining_capacity
    )
    total_remaining = np.maximum(remaining_capacity.sum(axis=0), np.finfo(float).eps)

    def assign_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("item")
        return assign_items(
            bucket,
            remaining_capacity * to_load_matrix(bucket).sum(axis=0) / total_remaining,
        )

    light_items = items.filter(~is_heavy)
    num_buckets = max(
        math.ceil(light_items.count() / (BUCKET_GROUPS_PER_SHARD * num_shards)), 1
    )
    return (
        light_items.withColumn("lot", pmod("item", lit(num_buckets)))
        .groupBy("lot")
        .applyInArrow(assign_bucket, "item bigint, shard int")
        .union(items.sparkSession.createDataFrame(heavy_assignments))
    )
