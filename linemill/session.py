"""Spark sessions for the CLI, and child sessions for readers that need isolated settings."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def build_session(
    app_name: str = "linemill", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session, or create one. Cluster sizing is left to ``spark-submit``."""
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        # Recording the Python call site of every expression doubles the time to build a plan.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


def create_child_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Clone ``spark`` on the same SparkContext and apply ``settings`` as overrides.

    Spark reads some settings only at execution time, so setting and restoring them around a
    lazy call has no effect, and leaving them set would affect the caller's other queries.
    """
    child = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for key, value in settings.items():
        child.conf.set(key, value)
    return child


def rebind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind a child session's DataFrame to ``spark``. Its scans keep the child's settings."""
    return create_empty_df(spark, df.schema).union(df)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so it launches no tasks."""
    return (
        spark.range(1)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that adaptive query execution cannot adjust.

    Uses the session's configured value. A local session without one defaults to one partition
    per core instead of Spark's 200.
    """
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    configured_partitions = initial_partitions or spark.conf.get(
        SHUFFLE_PARTITIONS_KEY, None
    )
    if configured_partitions is None and is_local(spark):
        return spark.sparkContext.defaultParallelism
    return int(configured_partitions or spark.conf.get(SHUFFLE_PARTITIONS_KEY))
