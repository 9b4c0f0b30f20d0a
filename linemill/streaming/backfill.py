"""Backfill a streaming job by replaying archived tables in file arrival order."""

from pyspark.sql import DataFrame

from linemill.sinks.restore import restore_lines
from linemill.sources.replay import DEFAULT_BATCHES, build_arrival_period_filters
from linemill.sources.tables import read_table_stream
from linemill.sources.text import read_lines_stream
from linemill.storage.filesystem import make_folder
from linemill.storage.workspace import temporary_folder
from linemill.streaming.base import StreamJob


def backfill(
    job: StreamJob, *tables: DataFrame, num_batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Run a job with a new store over line tables, one per input stream, and return its result.

    Each batch is written to a watched folder, then the job resumes from its checkpoint to catch up.
    """
    spark = job.source_session()
    with temporary_folder(spark) as temp_dir:
        tables_by_dir = {
            f"{temp_dir}/input-{index}": df for index, df in enumerate(tables)
        }
        for input_dir in tables_by_dir:
            make_folder(spark, input_dir)
        sources = [
            read_table_stream(spark, input_dir, df.schema)
            for input_dir, df in tables_by_dir.items()
        ]
        for period_filter in build_arrival_period_filters(tables, num_batches):
            for input_dir, df in tables_by_dir.items():
                df.filter(period_filter).write.mode("append").parquet(input_dir)
            job.catch_up(*sources)
    return job.read()


def backfill_as_text(
    job: StreamJob, lines_df: DataFrame, num_batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Like `backfill`, but deliver the lines as plain text files."""
    spark = job.source_session()
    with temporary_folder(spark) as input_dir:
        source = read_lines_stream(spark, input_dir, raw=True)
        for index, period_filter in enumerate(
            build_arrival_period_filters([lines_df], num_batches)
        ):
            restore_lines(
                lines_df.filter(period_filter), f"{input_dir}/delivery-{index}"
            )
            job.catch_up(source)
    return job.read()
