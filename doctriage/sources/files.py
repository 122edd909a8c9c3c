"""File system operations that the DataFrame API lacks, for any Hadoop URI."""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")
_STATUS = re.compile(
    r"path=(.*?); isDirectory=\w+(?:; length=|)(\d*).*?modification_time=(\d+)", re.S
)


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is an existing file."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.exists(path) and fs.getFileStatus(path).isFile()


def mounted_path(spark: SparkSession, location: str) -> str | None:
    """Return the absolute path of ``location`` if it is on a mounted file system, else ``None``."""
    fs, path = _get_filesystem_and_path(spark, location)
    uri = fs.makeQualified(path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def input_bytes(rows: DataFrame, max_files: int) -> int | None:
    """Return the total input file size, or ``None`` for no files or more than ``max_files``."""
    uris = rows._jdf.inputFiles()
    if not 0 < len(uris) <= max_files:
        return None
    resolved_paths = (
        _get_filesystem_and_path(rows.sparkSession, unquote(uri)) for uri in uris
    )
    return sum(fs.getFileStatus(path).getLen() for fs, path in resolved_paths)


def get_input_file_metadata(rows: DataFrame) -> list[tuple[str, str, str]]:
    """Return sorted (path, size, modification time) tuples for the input files of ``rows``."""
    spark, metadata = rows.sparkSession, []
    string_utils = getattr(spark._jvm, "org.apache.hadoop.util.StringUtils")
    paths = {
        _normalize_uri(unquote(uri))
        for uri in string_utils.join("  ", rows._jdf.inputFiles()).split()
    }
    for parent_dir in {path.rpartition("/")[0] for path in paths}:
        fs, path = _get_filesystem_and_path(spark, parent_dir)
        metadata += _fetch_file_metadata(spark, fs.listStatus(path))
    return sorted(entry for entry in metadata if _normalize_uri(entry[0]) in paths)


def glob_paths(spark: SparkSession, location: str, pattern: str) -> list[str]:
    """Return the sorted glob matches under a directory, or an empty list if it does not exist."""
    fs, path = _get_filesystem_and_path(
        spark, _GLOB_CHARACTER.sub(r"\\\g<0>", location) + f"/{pattern}"
    )
    return sorted(
        matched_path
        for matched_path, _, _ in _fetch_file_metadata(spark, fs.globStatus(path))
    )


def _fetch_file_metadata(spark: SparkSession, statuses) -> list[tuple[str, str, str]]:
    """Fetch the metadata of all entries in a file listing with a single JVM call."""
    array_utils = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils")
    return _STATUS.findall(array_utils.toString(statuses))


def _normalize_uri(uri: str) -> str:
    return uri.replace(":///", ":/", 1)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, creating the target's parent directories."""
    fs, target_path = _get_filesystem_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_get_filesystem_and_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    temp_location = f"{location}.draft"
    fs, path = _get_filesystem_and_path(spark, temp_location)
    stream = fs.create(path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_location, location)


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small text file, such as one created by ``write_text``."""
    fs, path = _get_filesystem_and_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
