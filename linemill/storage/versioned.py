"""Append-only versioned Parquet tables: each commit adds a folder and none is rewritten or deleted.

Each commit is an ordinary Spark write to a new ``version=...`` folder, and becomes visible once
Spark has written its success marker. A failure mid-write therefore leaves the table unchanged, and
concurrent readers keep their files. The folder name includes the batch label, so the data and the
record that it was applied are committed atomically. A table supports one writer at a time.

Before the write, the folder name is stored in two index files, keyed by version number and by
label. Commits are looked up through this index, so the growing history never has to be listed.
"""

import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, substring_index
from pyspark.sql.types import StringType, StructField, StructType

from linemill.session import create_empty_df
from linemill.storage import filesystem

MAX_DELTAS = 16

_VERSION_COLUMN = "version"
_LABEL_PATTERN = r"[A-Za-z0-9_.-]+"
_VERSION_FOLDER_PATTERN = re.compile(
    rf"{_VERSION_COLUMN}=(\d+)\.(full|delta)\.[0-9a-f]+\.({_LABEL_PATTERN})"
)
_MAX_NAME_LENGTH = 1024


@dataclass(frozen=True)
class Version:
    """A single commit: either a full snapshot of the table or a delta on top of earlier commits."""

    number: int
    is_full: bool
    label: str
    folder: str


class VersionedTable:
    """A table made up of its latest full snapshot and all subsequent deltas."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema_ddl: str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.schema = StructType.fromDDL(schema_ddl)
        self.partition_by = list(partition_by)
        if self._find("number-1") is None:
            self._note_existing_commits()

    def commit_count(self) -> int:
        """Return the latest version number, found by binary search."""

        def is_missing(number: int) -> bool:
            return self._find(f"number-{number}") is None

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def has(self, label: str) -> bool:
        """Return whether the batch with this label has been committed."""
        return self._find(f"label-{label}") is not None

    def labels(self) -> list[str]:
        """Return the labels of all committed batches, oldest first."""
        return [version.label for version in self._back_from(self.commit_count())][::-1]

    def last_batch(self) -> Version | None:
        """Return the latest delta commit, or None if there is none."""
        return next(
            (v for v in self._back_from(self.commit_count()) if not v.is_full), None
        )

    def append(self, df: DataFrame, label: str) -> bool:
        """Append ``df`` unless the label is already committed. Return whether it was written."""
        return self._commit(df, label, "delta")

    def replace(self, df: DataFrame, label: str) -> bool:
        """Overwrite the table with ``df`` unless the label is already committed."""
        return self._commit(df, label, "full")

    def fold(
        self,
        max_deltas: int = MAX_DELTAS,
        build_snapshot: Callable[[], DataFrame] | None = None,
    ):
        """Compact the table if a read spans more than ``max_deltas`` commits.

        The new snapshot is the result of ``build_snapshot`` if given, otherwise the current rows.
        """
        if len(live_versions := self._live_versions()) > max_deltas:
            self.replace(
                (build_snapshot or self.read)(), f"{live_versions[-1].label}.folded"
            )

    def read(self, as_of: str | None = None) -> DataFrame:
        """Read the current table, or its state just after the commit labelled ``as_of``."""
        return self._scan(self.live_folders(as_of)).drop(_VERSION_COLUMN)

    def read_commit(self, label: str) -> DataFrame:
        """Read the rows written by one commit. The result is empty if the label is unknown."""
        version = self._find(f"label-{label}")
        return self._scan([version.folder] if version else []).drop(_VERSION_COLUMN)

    def read_in_step_with(self, other: "VersionedTable") -> DataFrame:
        """Read the table, excluding the latest batch if ``other`` has not committed it yet."""
        latest_batch = self.last_batch()
        pending_folder = (
            latest_batch.folder
            if latest_batch and not other.has(latest_batch.label)
            else None
        )
        return self._scan([f for f in self.live_folders() if f != pending_folder]).drop(
            _VERSION_COLUMN
        )

    def live_folders(self, as_of: str | None = None) -> list[str]:
        """Return the folders `read` needs. A retention job may expire Parquet files elsewhere."""
        return [version.folder for version in self._live_versions(as_of)]

    def _live_versions(self, as_of: str | None = None) -> list[Version]:
        latest = self._find(
            f"label-{as_of}" if as_of else f"number-{self.commit_count()}"
        )
        versions = []
        for version in self._back_from(latest.number if latest else 0):
            versions.append(version)
            if version.is_full:
                break
        return versions[::-1]

    def _back_from(self, start_number: int) -> Iterator[Version]:
        return (self._find(f"number-{number}") for number in range(start_number, 0, -1))

    def _find(self, index_key: str) -> Version | None:
        folder_name = filesystem.read_first_bytes(
            self.spark, f"{self.path}/_notes/{index_key}", _MAX_NAME_LENGTH
        )
        match = _VERSION_FOLDER_PATTERN.fullmatch(folder_name.decode())
        if not (
            match
            and filesystem.is_committed(self.spark, folder := f"{self.path}/{match[0]}")
        ):
            return None
        return Version(int(match[1]), match[2] == "full", match[3], folder)

    def _note(self, folder_name: str, number: int, label: str) -> None:
        for index_key in (f"label-{label}", f"number-{number}"):
            filesystem.write_small_file(
                self.spark, f"{self.path}/_notes/{index_key}", folder_name
            )

    def _note_existing_commits(self) -> None:
        """Build the index for an unindexed table. Version 1 is indexed last to mark completion."""
        for folder_name in reversed(filesystem.names_in(self.spark, self.path)):
            match = _VERSION_FOLDER_PATTERN.fullmatch(folder_name)
            if match and filesystem.is_committed(
                self.spark, f"{self.path}/{folder_name}"
            ):
                self._note(folder_name, int(match[1]), match[3])

    def _commit(self, df: DataFrame, label: str, commit_type: str) -> bool:
        if not re.fullmatch(_LABEL_PATTERN, label):
            raise ValueError(
                f"a label has only letters, digits, '_', '.' and '-': {label!r}"
            )
        if self.has(label):
            return False
        number = self.commit_count() + 1
        folder_name = f"{_VERSION_COLUMN}={number:010d}.{commit_type}.{uuid.uuid4().hex[:8]}.{label}"
        self._note(folder_name, number, label)
        (
            df.select(self.schema.names)
            .write.options(**filesystem.SUCCESS_MARKER_OPTIONS)
            .partitionBy(self.partition_by)
            .parquet(f"{self.path}/{folder_name}")
        )
        return True

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        schema = StructType([*self.schema, StructField(_VERSION_COLUMN, StringType())])
        if not folders:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*folders).select(schema.names)


class KeyedTable(VersionedTable):
    """A merge-on-read table with one row per key. Each commit writes only the changed rows."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema_ddl: str,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
        max_deltas: int = MAX_DELTAS,
    ):
        super().__init__(spark, path, schema_ddl, partition_by)
        self.key = list(key)
        self.max_deltas = max_deltas

    def upsert(self, df: DataFrame, label: str) -> bool:
        """Insert or overwrite rows by key, compacting the deltas periodically."""
        was_written = self.append(df, label)
        self.fold(self.max_deltas)
        return was_written

    def merge(
        self, df: DataFrame, reduce_fn: Callable[[DataFrame], DataFrame], label: str
    ) -> bool:
        """Combine each key's new rows with its stored row using ``reduce_fn``, then upsert.

        ``reduce_fn`` must return one row per key and accept its own output as input.
        """
        if self.has(label):
            return False
        updates_df = reduce_fn(df).persist()
        try:
            matched_df = self.read().join(updates_df, self.key, "left_semi")
            return self.upsert(reduce_fn(updates_df.unionByName(matched_df)), label)
        finally:
            updates_df.unpersist()

    def read(self, as_of: str | None = None) -> DataFrame:
        """Return the latest row for each key."""
        folders = self.live_folders(as_of)
        df = self._scan(folders)
        if len(folders) > 1:
            value_columns = [name for name in self.schema.names if name not in self.key]
            version_number = substring_index(_VERSION_COLUMN, ".", 1).cast("bigint")
            df = df.groupBy(self.key).agg(
                *(max_by(c, version_number).alias(c) for c in value_columns)
            )
        return df.select(self.schema.names)


class PartitionedTable(VersionedTable):
    """A table with atomic dynamic partition overwrite on the first partition column.

    A commit replaces either all of the partitions it contains or none of them.
    """

    def replace_partitions(self, df: DataFrame, label: str | None = None) -> bool:
        """Overwrite the partitions present in ``df`` and leave the others unchanged."""
        return self.append(df, label or uuid.uuid4().hex)

    def live_folders(self, as_of: str | None = None) -> list[str]:
        """Return each partition's folder from the latest version that contains it."""
        latest_by_partition = {
            name: f"{version_folder}/{name}"
            for version_folder in super().live_folders(as_of)
            for name in filesystem.names_in(self.spark, version_folder)
            if name.startswith(f"{self.partition_by[0]}=")
        }
        return list(latest_by_partition.values())
