"""Shared test helpers."""

import datetime as dt
import io
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import assert_true, rand, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linemill.sources.tables import DATED_LINE_SCHEMA

# Disable AQE partition coalescing and automatic broadcast joins to mimic a cluster run.
CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def create_df(spark, rows, schema_ddl: str):
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def utc_timestamp(day: int, hour: int = 0, month: int = 4) -> dt.datetime:
    return dt.datetime(2024, month, day, hour, tzinfo=dt.timezone.utc)


def make_line_rows(
    lines, file_path="a.txt", first_id=1, day=1, modified_at=None
) -> list[dict]:
    """Build line table rows for one file covering a day in April, by default modified a day later."""
    return [
        {
            "line_id": first_id + offset,
            "file_path": file_path,
            "log_date": dt.date(2024, 4, 1) + dt.timedelta(day - 1),
            "modified_at": modified_at or utc_timestamp(1) + dt.timedelta(day),
            "line": line,
        }
        for offset, line in enumerate(lines)
    ]


def create_lines_df(spark, rows: list[dict]):
    return create_df(spark, [row.values() for row in rows], DATED_LINE_SCHEMA)


def read_table_rows(data_dir, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def make_flow_line(phone: str, up, down, ip_address: str = "10.0.0.1") -> str:
    """Build a traffic log line. All phone numbers and IP addresses in the tests are synthetic."""
    return f"1\t{phone}\t{ip_address}\ta.example.com\t{up}\t{down}\t200"


def _to_hashable(value):
    if isinstance(value, dt.datetime) and value.tzinfo:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        return float(f"{value:.12g}")
    return tuple(value) if isinstance(value, list) else value


def to_multiset(rows) -> Counter:
    """Convert a DataFrame, Arrow table or list to a multiset of rows with naive UTC timestamps."""
    if hasattr(rows, "toArrow"):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return Counter(tuple(map(_to_hashable, row)) for row in rows)


def assert_same_rows(actual, expected):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)[:5]
    missing = list(expected - actual)[:5]
    assert not (unexpected or missing), f"surplus: {unexpected}\nmissing: {missing}"


def run_sql(sql: str, data_dir) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(actual: pa.Table, sql: str, data_dir):
    expected = run_sql(sql, data_dir)
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert_same_rows(actual, expected.select(actual.column_names))


def get_physical_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def max_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_ids = df.withColumn("_partition", spark_partition_id()).toArrow()[
        "_partition"
    ]
    return max(Counter(partition_ids.to_pylist()).values()) / len(partition_ids)


def fail_on_read(df):
    """Wrap a DataFrame so that any job reading its rows fails with the message ``stopped``."""
    return df.repartition(2).where(assert_true(rand() > 1, "stopped").isNull())


def patch_to_fail_once(monkeypatch, table, method_name: str):
    """Patch a table method so that its next call raises ``RuntimeError("stopped")``."""

    def fail_once(*_):
        monkeypatch.undo()
        raise RuntimeError("stopped")

    monkeypatch.setattr(table, method_name, fail_once)


def write_files(root: Path, files: dict) -> str:
    """Write files from bytes or lists of lines and return the root directory."""
    root.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        if not isinstance(content, bytes):
            content = "".join(f"{line}\n" for line in content).encode()
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return str(root)


def read_output_bytes(output_dir) -> bytes:
    return b"".join(
        part.read_bytes() for part in sorted(Path(output_dir).glob("part-*"))
    )


def read_output_lines(output_dir) -> list[str]:
    """Read the lines of a directory's part files in file name order, without Spark."""
    return read_output_bytes(output_dir).decode().split("\n")[:-1]
