"""Write-once Parquet outputs."""

from pyspark.sql import DataFrame

from linemill.storage import filesystem


def write_table(df: DataFrame, output: str) -> DataFrame:
    """Write ``df`` to a new Parquet folder with a success marker and return the stored table."""
    df.write.options(**filesystem.SUCCESS_MARKER_OPTIONS).parquet(str(output))
    return df.sparkSession.read.schema(df.schema).parquet(str(output))
