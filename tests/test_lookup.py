import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, repeat, when

from linemill.operators.lookup import LookupTable, get_broadcast_threshold, lookup_join
from tests.support import (
    assert_same_rows,
    max_partition_fraction,
    get_physical_plan,
    settings,
)

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


def create_skewed_df(spark, num_rows):
    """Return a DataFrame in which half the rows have key 7 and some have a null key."""
    key = when(col("id") % 2 == 0, 7).when(col("id") % 101 != 1, col("id") % 997)
    return spark.range(0, num_rows, 1, 16).select(key.alias("key"), "id")


def names(spark, num_rows=500):
    return spark.range(num_rows).select(
        col("id").alias("key"), F.hex("id").alias("name")
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(cluster, how):
    skewed_df = create_skewed_df(cluster, 60_000)
    lookup_df = names(cluster)
    assert_same_rows(
        lookup_join(skewed_df, lookup_df, "key", how),
        skewed_df.join(lookup_df, "key", how),
    )


def test_hot_key_is_distributed_across_partitions(cluster):
    joined_df = lookup_join(create_skewed_df(cluster, 400_000), names(cluster), "key")
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert max_partition_fraction(joined_df) < 0.3


def test_broadcast_depends_on_measured_table_size(spark):
    skewed_df = create_skewed_df(spark, 100)
    with settings(spark, {BROADCAST_THRESHOLD_KEY: "100k"}):
        narrow_lookup = LookupTable(names(spark), "key")
        wide_lookup = LookupTable(
            names(spark).withColumn("name", repeat("name", 1000)), "key"
        )
        assert "SortMergeJoin" not in get_physical_plan(narrow_lookup.join(skewed_df))
        assert "SortMergeJoin" in get_physical_plan(wide_lookup.join(skewed_df))


def test_empty_lookup_table_yields_null_names(spark):
    joined_df = lookup_join(create_skewed_df(spark, 2), names(spark, 0), "key")
    assert_same_rows(joined_df, [(7, 0, None), (None, 1, None)])


@pytest.mark.parametrize(
    ("setting", "limit"), [("-1", -1), ("12b", 12), ("2MB", 2 << 20)]
)
def test_broadcast_threshold_parses_size_units(spark, setting, limit):
    with settings(spark, {BROADCAST_THRESHOLD_KEY: setting}):
        assert get_broadcast_threshold(spark) == limit
