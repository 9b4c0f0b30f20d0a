"""Run file-based jobs on files restored from an archive table."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from linemill.sinks.restore import restore_lines
from linemill.storage.workspace import new_temp_path, temporary_folder


def run_on_restored_files(
    job: Callable,
    archive: DataFrame,
    restore: Callable[[DataFrame, str], str] = restore_lines,
    **options,
) -> str:
    """Restore ``archive`` to temporary files, run ``job`` on them and return its output path."""
    spark = archive.sparkSession
    output = new_temp_path(spark, job.__name__)
    with temporary_folder(spark) as temp_dir:
        job(spark, restore(archive, f"{temp_dir}/input"), output, **options)
    return output
