"""Directory listing and small text file I/O on any Hadoop-compatible file system."""

import uuid
from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from ledgerwing.session import settings

# Use the fully qualified name to avoid a failed classpath lookup for each package segment.
_PATH_CLASS = "org.apache.hadoop.fs.Path"


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path, using the session's config."""
    hadoop_path = getattr(spark._jvm, _PATH_CLASS)(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def driver_side_listing(spark: SparkSession) -> AbstractContextManager:
    """Temporarily keep file listing on the driver for up to 1,000 directories.

    By default Spark launches one listing task per directory when there are more than 32.
    """
    return settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.threshold": "1000"}
    )


def uri_without_scheme(spark: SparkSession, path: str) -> str:
    """Return the URI-encoded authority, if any, and absolute path, without the scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return (uri.getRawAuthority() or "") + uri.getRawPath()


def set_modification_times(
    spark: SparkSession, files: list[str], first_second: int
) -> bool:
    """Set modification times in one-second increments. Return False if the store ignores them."""
    if not files:
        return True
    fs, first_path = resolve_hadoop_path(spark, files[0])
    path_class = getattr(spark._jvm, _PATH_CLASS)
    for mtime_seconds, file in enumerate(files, first_second):
        fs.setTimes(path_class(file), mtime_seconds * 1000, -1)
    return fs.getFileStatus(first_path).getModificationTime() == first_second * 1000


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
    fs, target_path = resolve_hadoop_path(spark, path)
    temp_path = target_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(f"{path} was written by someone else")
