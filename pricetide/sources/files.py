"""Folder listings and completion markers, using the same Hadoop FileSystem API that Spark writes with."""

import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import SparkSession

# Spark's readers skip names that start with an underscore. `_SUCCESS` isn't used because a cluster may disable it.
_COMPLETION_MARKER = "_FINISHED"
_HINT_FILE = "_LATEST"


def join_path(folder: str, *parts: str) -> str:
    """Join path components onto `folder`, which may be a plain path or a URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the file system scheme, as Spark's readers report it."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at `location`, which may be a glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return bool(file_system.globStatus(path))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder to a new location on the same file system."""
    file_system, path = _resolve_hadoop_path(spark, source)
    if not file_system.rename(path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}.")


def _write_text(spark: SparkSession, location: str, text: str) -> None:
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.create(path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def _read_text(spark: SparkSession, location: str) -> str | None:
    file_system, path = _resolve_hadoop_path(spark, location)
    if not (file_system.isDirectory(path.getParent()) and file_system.exists(path)):
        return None
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def mark_finished(spark: SparkSession, folder: str, content: str = "") -> None:
    """Write a completion marker to the folder. Overwriting the folder removes the marker."""
    _write_text(spark, join_path(folder, _COMPLETION_MARKER), content)


def read_completion_marker(spark: SparkSession, folder: str) -> str | None:
    """Return the content written by `mark_finished`, or None if the folder is missing or incomplete."""
    return _read_text(spark, join_path(folder, _COMPLETION_MARKER))


def write_hint(spark: SparkSession, folder: str, hint: str) -> None:
    """Overwrite the folder's hint file. The write isn't atomic, so readers must tolerate an empty hint."""
    _write_text(spark, join_path(folder, _HINT_FILE), hint)


def read_hint(spark: SparkSession, folder: str) -> str:
    return _read_text(spark, join_path(folder, _HINT_FILE)) or ""


def finished_children(spark: SparkSession, folder: str) -> Iterator[str]:
    """Return the names of the immediate subfolders that have a completion marker, in descending order."""
    file_system, pattern = _resolve_hadoop_path(
        spark, join_path(folder, "*", _COMPLETION_MARKER)
    )
    return (
        marker.getPath().getParent().getName()
        for marker in reversed(file_system.globStatus(pattern))
    )


def check_safe_to_overwrite(
    spark: SparkSession, location: str, partition_by: Sequence[str] = ()
) -> None:
    """Raise `FileExistsError` if `location` holds anything but Spark output (a folder of part files or partitions)."""
    file_system, path = _resolve_hadoop_path(spark, location)
    if not file_system.exists(path):
        return
    prefixes = ",".join(["part-", "_", ".", *(f"{name}=" for name in partition_by[:1])])
    _, output_pattern = _resolve_hadoop_path(
        spark, join_path(location, f"{{{prefixes}}}*")
    )
    if file_system.isFile(path) or len(file_system.listStatus(path)) > len(
        file_system.globStatus(output_pattern)
    ):
        raise FileExistsError(
            f"{location} holds something other than an earlier output, so it is not replaced."
        )


class TemporaryFolder:
    """A temporary folder under `parent`, deleted by `remove` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.location = join_path(parent, f"{prefix}-{uuid.uuid4().hex}")
        self._file_system, self._path = _resolve_hadoop_path(spark, self.location)
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._file_system.cancelDeleteOnExit(self._path)
        self._file_system.delete(self._path, True)
