"""Hadoop FileSystem helpers for listings, markers and small text files on any Spark storage.

A folder is complete only once it contains a marker file. Overwriting a folder deletes its marker,
so partially written output is never treated as complete.
"""

import re
from contextlib import closing

from pyspark.sql import SparkSession

COMPLETION_MARKER = "_COMPLETE"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path matches literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under a folder that match a glob."""
    fs, path = locate(spark, f"{escape_glob(folder)}/{pattern}")
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or [])


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder if it does not exist, and return its fully qualified URI."""
    fs, path = locate(spark, folder)
    fs.mkdirs(path)
    return fs.makeQualified(path).toUri().toASCIIString()


def mark(spark: SparkSession, folder: str, marker: str = COMPLETION_MARKER) -> None:
    """Create an empty marker file in a folder."""
    fs, path = locate(spark, f"{folder}/{marker}")
    fs.createNewFile(path)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists."""
    fs, path = locate(spark, location)
    return fs.exists(path)


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file, such as a report."""
    fs, path = locate(spark, location)
    with closing(fs.create(path, True)) as stream:
        stream.write(text.encode())


def write_text_atomically(spark: SparkSession, location: str, text: str) -> None:
    """Create a new text file atomically by writing a temporary file and renaming it."""
    write_text(spark, f"{location}.pending", text)
    fs, path = locate(spark, location)
    if not fs.rename(path.suffix(".pending"), path):
        raise FileExistsError(location)


def read_text(spark: SparkSession, location: str) -> str:
    """Read a file written by ``write_text``."""
    fs, path = locate(spark, location)
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def list_complete_folders(
    spark: SparkSession, parent: str, pattern: str = "*"
) -> list[str]:
    """Return the sorted subfolders that match a glob and contain a completion marker."""
    markers = glob_paths(spark, parent, f"{pattern}/{COMPLETION_MARKER}")
    return [marker.removesuffix(f"/{COMPLETION_MARKER}") for marker in markers]


def locate(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
