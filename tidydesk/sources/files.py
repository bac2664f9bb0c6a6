"""Small files and folders of the storage that all executors share, through Spark's own file systems."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern with ``*``, in order; none where its folder does not exist."""
    files, place = _open(spark, pattern)
    return sorted(found.getPath().toString() for found in files.globStatus(place) or ())


def version(spark: SparkSession, pattern: str) -> str:
    """Names, sizes and times of the matching files: equal only while none of them changes."""
    files, place = _open(spark, pattern)
    found = files.globStatus(place) or ()
    return ";".join(sorted(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}" for f in found))


def size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Bytes and number of all files in a folder; a file counts as one."""
    files, place = _open(spark, path)
    found = files.getContentSummary(place)
    return found.getLength(), found.getFileCount()


def read_text(spark: SparkSession, path: str) -> str:
    files, place = _open(spark, path)
    stream = files.open(place)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new file; fails when it exists."""
    files, place = _open(spark, path)
    stream = files.create(place, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def remove(spark: SparkSession, path: str) -> None:
    """Remove a file or folder. Callers pass only what they made themselves in this run."""
    files, place = _open(spark, path)
    files.delete(place, True)
