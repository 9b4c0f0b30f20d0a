"""Many-to-one joins that handle lookup tables of any size and skewed join keys."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from linemill.session import get_shuffle_partitions
from linemill.storage.workspace import checkpoint_reliably

# Hot keys are detected from a sample. Sampling only affects partitioning; every row is joined.
HOT_KEY_SAMPLE_FRACTION = 0.01
MAX_HOT_KEYS = 1000
ROWS_PER_SALT = 10_000
SALTS_PER_PARTITION = 4

_FIXED_BYTES_PER_VALUE = 16
_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)


class LookupTable:
    """A table with at most one row per key, checkpointed and measured once for reuse in joins.

    It is broadcast only if its measured size is within ``spark.sql.autoBroadcastJoinThreshold``.
    Spark's own size estimate is unreliable after parsing and aggregation.
    """

    def __init__(self, lookup_df: DataFrame, key: str | Sequence[str]):
        self.key = [key] if isinstance(key, str) else list(key)
        self.table = checkpoint_reliably(lookup_df)
        self.row_count, size_bytes = self.table.agg(
            count("*"), F.sum(_estimate_row_bytes(lookup_df))
        ).first()
        self.fits_in_memory = (size_bytes or 0) <= get_broadcast_threshold(
            lookup_df.sparkSession
        )

    def join(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join ``df`` to the lookup table: ``left``, ``inner``, ``left_semi`` or ``left_anti``."""
        if self.fits_in_memory:
            return df.join(broadcast(self.table), self.key, how)
        return salted_join(df, self.table, self.key, how)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a single-use lookup table with at most one row per key; see `LookupTable`."""
    return LookupTable(lookup_df, key).join(df, how)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Sort-merge join ``df`` to ``lookup_df``, salting the hot keys of ``df`` to reduce skew."""
    salts = HotKeySalts(df, key)
    joined = salts.spread(df).join(
        salts.replicate(lookup_df).hint("merge"), salts.join_key, how
    )
    return joined.drop(HotKeySalts.SALT)


class HotKeySalts:
    """The most frequent join keys of a DataFrame and the number of salts for each."""

    SALT = "_salt"

    def __init__(self, df: DataFrame, key: Sequence[str]):
        self.join_key = [*key, self.SALT]
        self._key_hash = xxhash64(*key).alias("_key_hash")
        max_salts = SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
        estimated_salts = ceil(count("*") / (HOT_KEY_SAMPLE_FRACTION * ROWS_PER_SALT))
        self._hot_keys = checkpoint_reliably(
            df.sample(fraction=HOT_KEY_SAMPLE_FRACTION, seed=0)
            .groupBy(self._key_hash)
            .agg(estimated_salts.alias("_salts"))
            .filter(col("_salts") > 1)
            .orderBy(desc("_salts"))
            .limit(MAX_HOT_KEYS)
            .withColumn("_salts", least("_salts", lit(max_salts)).cast("int"))
        )

    def spread(self, df: DataFrame) -> DataFrame:
        """Assign each row a salt from its partition ID, which is stable across task retries."""
        return self._salted(df, lambda salt_count: spark_partition_id() % salt_count)

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each row once per salt of its key."""
        return self._salted(
            lookup_df, lambda salt_count: explode(sequence(lit(0), salt_count - 1))
        )

    def _salted(self, df: DataFrame, salt_fn) -> DataFrame:
        return (
            df.select("*", self._key_hash)
            .join(broadcast(self._hot_keys), "_key_hash", "left")
            .select(*df.columns, salt_fn(coalesce("_salts", lit(1))).alias(self.SALT))
        )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("kmgtp".index(unit) + 1 if unit else 0)


def _estimate_row_bytes(df: DataFrame) -> Column:
    byte_lengths = (
        coalesce(octet_length(col(column.name).cast("string")), lit(0))
        for column in df.schema
        if isinstance(column.dataType, _VARIABLE_WIDTH_TYPES)
    )
    return sum(
        byte_lengths, lit(_FIXED_BYTES_PER_VALUE * len(df.columns)).cast("bigint")
    )
