"""Executor-side file I/O for operations that Spark's built-in data sources do not support.

Spark's listings skip hidden and empty files, and its writers choose their own file names. Its
readers keep the file index on the driver and fail on plain text with an extension such as
``.gz``. This module imports nothing from the package and is pickled by value, so executors need
only PyArrow.
"""

import bz2
import gzip
import os
import posixpath
import re
import sys
import uuid
import zlib
from codecs import BOM_UTF8
from collections.abc import Iterator
from contextlib import suppress
from itertools import groupby, islice
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_COMPRESSION_SUFFIX = r"\.(?i:bz2|deflate|gz|gzip|lz4|snappy|zstd?)"
# Java regex for the file names that Spark's text reader treats as compressed.
COMPRESSED_NAME_PATTERN = rf"{_COMPRESSION_SUFFIX}\z"

CONTENT_SCHEMA = "file_path string, modified_at timestamp, file_bytes binary"
ENTRY_SCHEMA = (
    "file_path string, is_pending boolean, byte_count bigint, modified_millis bigint"
)
_ENTRY_TYPE = pa.struct(
    {
        "file_path": pa.string(),
        "is_pending": pa.bool_(),
        "byte_count": pa.int64(),
        "modified_millis": pa.int64(),
    }
)
_ENTRIES_PER_BATCH = 10_000
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_WRITE_BUFFER_BYTES = 1 << 20
_DECOMPRESSORS = {
    ".gz": gzip.decompress,
    ".bz2": bz2.decompress,
    ".deflate": zlib.decompress,
}


def open_system(qualified_path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified path to its file system and the path within that file system."""
    scheme, _, rest = qualified_path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), rest
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, '/:@')}"
    )


def walk(
    root: str, budget: int, batches: Iterator[pa.RecordBatch], recursive: bool = True
) -> Iterator[pa.RecordBatch]:
    """Visit the given paths under ``root`` and at most ``budget`` of their descendants.

    Yields the files found, plus any unvisited paths marked as pending for other tasks to process.
    """
    file_system, base_path = open_system(root)

    def visit(path: str, info: fs.FileInfo | None = None) -> Iterator[tuple]:
        nonlocal budget
        info = info or file_system.get_file_info(posixpath.join(base_path, path))
        if info.is_file and not _is_checksum_file(file_system, info.path):
            yield path, False, info.size, info.mtime_ns // 10**6
        elif info.type == fs.FileType.Directory and (recursive or not path):
            for name, child_info in _list_children(file_system, info.path):
                budget -= 1
                if budget >= 0 or (child_info and child_info.is_file):
                    yield from visit(posixpath.join(path, name), child_info)
                else:
                    yield posixpath.join(path, name), True, None, None

    paths = (path for batch in batches for path in batch["file_path"].to_pylist())
    entries = (entry for path in paths for entry in visit(path))
    while chunk := list(islice(entries, _ENTRIES_PER_BATCH)):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, _ENTRY_TYPE))


def _list_children(
    file_system: fs.FileSystem, folder: str
) -> Iterator[tuple[str, fs.FileInfo | None]]:
    """Yield each name in a folder, with its metadata if the listing includes it at no extra cost."""
    if isinstance(file_system, fs.LocalFileSystem):
        with os.scandir(folder) as entries:
            yield from ((entry.name, None) for entry in entries)
    else:
        for info in file_system.get_file_info(fs.FileSelector(folder)):
            yield info.base_name, info


def _is_checksum_file(file_system: fs.FileSystem, path: str) -> bool:
    """Return whether ``path`` is a ``.NAME.crc`` checksum sidecar of an existing file ``NAME``."""
    folder, name = posixpath.split(path)
    if not (name.startswith(".") and name.endswith(".crc")):
        return False
    return file_system.get_file_info(
        posixpath.join(folder, name[1 : -len(".crc")])
    ).is_file


def read_contents(
    root: str, batches: Iterator[pa.RecordBatch], decompress: bool = False
) -> Iterator[pa.RecordBatch]:
    """Read each listed file in full from its ``location`` under ``root``, as `CONTENT_SCHEMA`."""
    file_system, base_path = open_system(root)

    def read_file(path: str, location: str) -> bytes:
        with file_system.open_input_file(posixpath.join(base_path, location)) as file:
            return _decompress_content(path, file.read()) if decompress else file.read()

    for batch in batches:
        paths = batch["file_path"]
        mtimes = batch["modified_at"]
        contents = map(read_file, paths.to_pylist(), batch["location"].to_pylist())
        columns = [paths, mtimes, pa.array(contents, pa.binary())]
        yield pa.RecordBatch.from_arrays(
            columns, ["file_path", "modified_at", "file_bytes"]
        )


def inflate(paths: pa.Array, contents: pa.Array) -> pa.Array:
    """Decompress each file based on its extension, leaving it unchanged if that is not possible."""
    return pa.array(
        map(_decompress_content, paths.to_pylist(), contents.to_pylist()), pa.binary()
    )


def _decompress_content(path: str, content: bytes) -> bytes:
    _, dot, suffix = path.rpartition(".")
    with suppress(KeyError, OSError, EOFError, ValueError, zlib.error):
        return _DECOMPRESSORS[dot + suffix](content)
    return content


def escape_path(path: str) -> str:
    """Escape a path so that Spark does not treat the file as hidden or compressed.

    A tilde is added before any prefix, and after any suffix, of a path component that Spark treats
    specially. An existing leading or trailing tilde is escaped in the same way.
    """
    path = re.sub(r"(?<![^/])(?=[_.~])", "~", path)
    return re.sub(rf"({_COMPRESSION_SUFFIX}|\._COPYING_|~)(?![^/])", r"\1~", path)


def write_files(
    root: str,
    batches: Iterator[pa.RecordBatch],
    as_text: bool = False,
    keep_times: bool = False,
    escape: bool = False,
) -> Iterator[pa.RecordBatch]:
    """Write rows of (path, modification time in microseconds, bytes) as files under ``root``.

    Consecutive rows with the same path form one file. Each file is staged in a sibling folder of
    ``root`` and moved into place when complete, so a failed or retried task leaves no partial file
    under ``root``. Modification times can only be set on a mounted file system, so ``keep_times``
    raises an error on any other. With ``as_text``, the rows are lines, and a first line that
    starts with U+FEFF is prefixed with an extra BOM for readers to strip.
    """
    file_system, base_path = open_system(root)
    if keep_times and not isinstance(file_system, fs.LocalFileSystem):
        raise OSError(
            f"cannot set modification times under {root}; restore to a mounted folder"
        )
    file_system.create_dir(f"{base_path}.partial")
    temp_path = f"{base_path}.partial/{uuid.uuid4().hex}"
    file_count = 0
    for (path, mtime_micros), chunks in groupby(
        _concat_rows_by_path(batches), key=lambda chunk: chunk[:2]
    ):
        if {"", ".", ".."} & set(path.split("/")):
            raise ValueError(f"not a plain relative path: {path!r}")
        with file_system.open_output_stream(
            temp_path, buffer_size=_WRITE_BUFFER_BYTES
        ) as stream:
            for index, (_, _, content) in enumerate(chunks):
                if as_text and index == 0 and content.startswith(BOM_UTF8):
                    stream.write(BOM_UTF8)
                stream.write(content)
        if isinstance(file_system, fs.LocalFileSystem):
            os.utime(temp_path, ns=(mtime_micros * 1000, mtime_micros * 1000))
        target = f"{base_path}/{escape_path(path) if escape else path}"
        file_system.create_dir(posixpath.dirname(target))
        file_system.move(temp_path, target)
        file_count += 1
    yield pa.RecordBatch.from_pydict({"file_count": [file_count]})


def _concat_rows_by_path(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, int, bytes]]:
    """Concatenate consecutive rows per path within each batch to avoid per-line Python overhead."""
    for batch in batches:
        paths, mtimes, contents = batch.columns
        offsets = pa.array(
            [0, *pc.run_end_encode(paths).run_ends.to_pylist()], pa.int32()
        )
        separator = pa.scalar(b"", contents.type)
        concatenated = pc.binary_join(
            pa.ListArray.from_arrays(offsets, contents), separator
        )
        columns = paths.take(offsets[:-1]), mtimes.take(offsets[:-1]), concatenated
        yield from zip(*(column.to_pylist() for column in columns))
