"""Intermediate results, stored in the shared checkpoint directory to survive executor loss."""

import atexit
import logging
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from linemill.session import is_local
from linemill.storage import filesystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

logger = logging.getLogger(__name__)

# Paths of the tables written by `materialize` during a `materialize_and_clean_up` call.
_intermediate_tables: ContextVar[list[str]] = ContextVar("tables_on_the_way")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="linemill-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory without creating it."""
    return f"{get_checkpoint_dir(spark)}/linemill/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary folder under the checkpoint directory and delete it on exit."""
    folder = new_temp_path(spark, "temporary")
    filesystem.make_folder(spark, folder)
    try:
        yield folder
    finally:
        fs, fs_path = filesystem.locate(spark, folder)
        fs.delete_dir(fs_path)


def checkpoint_reliably(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a reliable checkpoint, so every later use sees the same rows."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a Parquet table under the checkpoint directory and read it back.

    Use this instead of `checkpoint_reliably` in loops: a checkpoint inherits its plan's size
    estimate, which every join multiplies until query planning stalls, whereas a written table
    reports its actual size.
    """
    spark = df.sparkSession
    path = new_temp_path(spark, "table")
    df.write.parquet(path)
    _intermediate_tables.get([]).append(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_and_clean_up(build_df: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build_df``, then delete the intermediate tables it wrote."""
    token = _intermediate_tables.set(intermediate_paths := [])
    try:
        df = build_df()
    finally:
        _intermediate_tables.reset(token)
    result_df = materialize(df)
    try:
        for path in intermediate_paths:
            fs, fs_path = filesystem.locate(df.sparkSession, path)
            fs.delete_dir(fs_path)
    except (OSError, ValueError) as error:
        logger.warning("intermediate tables are left in the shared folder: %s", error)
    return result_df
