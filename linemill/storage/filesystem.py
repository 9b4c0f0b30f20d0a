"""File system operations for jobs, implemented with PyArrow on Spark-style paths."""

import getpass
import os
import posixpath
import re

from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from linemill.functions.columns import cached_expression
from linemill.storage.task_files import open_system

SUCCESS_MARKER = "_SUCCESS"

# Writer options that make Spark write the success marker even if the cluster has disabled it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_URI_PATTERN = re.compile(r"(?:([A-Za-z][\w+.-]*):(?=/)(?://([^/]*))?)?(.*)", re.DOTALL)


def locate(spark: SparkSession, path: str) -> tuple[fs.FileSystem, str]:
    """Resolve ``path`` to its file system and the path within that file system."""
    return open_system(qualify_path(spark, path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute form of a path, with its scheme and without percent-encoding."""
    scheme, host, uri_path = _split_uri(spark, path)
    return f"{scheme}://{host}{uri_path}" if host else f"{scheme}:{uri_path}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    return _get_file_type(spark, path) != fs.FileType.NotFound


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing folder."""
    return _get_file_type(spark, path) == fs.FileType.Directory


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder contains the success marker."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if the folder is missing."""
    file_system, location = locate(spark, folder)
    entries = (
        file_system.get_file_info(fs.FileSelector(location))
        if is_folder(spark, folder)
        else []
    )
    return sorted(entry.base_name for entry in entries)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path, or any match of a glob pattern, exists."""
    if exists(spark, pattern):
        return True
    try:
        spark.read.format("binaryFile").load(pattern, recursiveFileLookup=True)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def get_base_folder(spark: SparkSession, path: str) -> str:
    """Return the folder itself, a file's parent or a glob's fixed prefix, with a trailing slash."""
    folder = qualify_path(spark, path)
    while not is_folder(spark, folder) and folder != (
        parent := qualify_path(spark, f"{folder}/..")
    ):
        folder = parent
    return folder.removesuffix("/") + "/"


def percent_encode_folder(spark: SparkSession, folder: str) -> str:
    """Return a folder's URI, percent-encoded as in Spark's file metadata, with a trailing slash."""
    scheme, host, uri_path = _split_uri(spark, folder)
    uri = getattr(spark._jvm, "java.net.URI")(
        scheme, host or None, uri_path, None, None
    )
    return uri.toString().removesuffix("/") + "/"


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, location = locate(spark, path)
    file_system.create_dir(location)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if the target already exists."""
    if exists(spark, target):
        raise FileExistsError(f"could not rename {source} to {target}, which exists")
    file_system, location = locate(spark, source)
    file_system.move(location, locate(spark, target)[1])


def read_first_bytes(spark: SparkSession, path: str, size: int) -> bytes:
    """Return up to ``size`` bytes from the start of a file, or empty bytes if it does not exist."""
    file_system, location = locate(spark, path)
    try:
        with file_system.open_input_stream(location, compression=None) as stream:
            return stream.read(size)
    except FileNotFoundError:
        return b""


def write_small_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small file, such as a marker, creating parent folders as needed."""
    file_system, location = locate(spark, path)
    file_system.create_dir(posixpath.dirname(location))
    with file_system.open_output_stream(location, compression=None) as stream:
        stream.write(text.encode())


def raise_if_exists(spark: SparkSession, output: str) -> None:
    """Raise if an output folder exists, so that a job never mixes its rows with earlier output."""
    if exists(spark, output):
        raise FileExistsError(f"the output folder already exists: {output}")


def _get_file_type(spark: SparkSession, path: str) -> fs.FileType:
    file_system, location = locate(spark, path)
    return file_system.get_file_info(location).type


def _split_uri(spark: SparkSession, path: str) -> tuple[str, str | None, str]:
    scheme, host, uri_path = _URI_PATTERN.fullmatch(str(path)).groups()
    if scheme is None:
        scheme, host, _ = _URI_PATTERN.fullmatch(
            _get_default_filesystem(spark)
        ).groups()
        working_dir = os.getcwd() if scheme == "file" else f"/user/{getpass.getuser()}"
        uri_path = posixpath.join(working_dir, uri_path)
    return scheme, host, posixpath.normpath("/" + uri_path.lstrip("/"))


@cached_expression
def _get_default_filesystem(spark: SparkSession) -> str:
    """Return the URI of the file system that Spark uses for paths without a scheme."""
    return spark.sql("SET fs.defaultFS").first().value
