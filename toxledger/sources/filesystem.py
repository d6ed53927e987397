"""File operations that the DataFrame API lacks, implemented with the Hadoop FileSystem API."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

# Matches the unique suffix of a staged version: a timestamp and eight random hex digits.
_VERSION_STAMP_GLOB = "????????T??????-????????"


def join(folder: str, *names: str) -> str:
    """Append ``names`` to a path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, including the file system scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_same_path(spark: SparkSession, path: str, other: str) -> bool:
    """Return whether two paths resolve to the same fully qualified URI."""
    return qualify_path(spark, path) == qualify_path(spark, other)


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, join(folder, "_SUCCESS"))


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match ``pattern``, sorted."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def list_committed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Return the folders that match ``pattern`` and have a ``_SUCCESS`` marker."""
    return [
        marker.rpartition("/")[0] for marker in glob(spark, join(pattern, "_SUCCESS"))
    ]


def publish_folder(
    spark: SparkSession, path: str, write: Callable[[str], None]
) -> None:
    """Publish the output of ``write`` to the folder ``path``, preserving any previous version.

    The previous version stays readable until the new one is fully staged, and is then archived in
    the sibling folder ``_superseded``.
    """
    if not recover_interrupted_publish(spark, path):
        write(path)
        return
    parent, _, name = path.rpartition("/")
    versioned_name = f"{name}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    staging_path = join(parent, "_unfinished", versioned_name)
    write(staging_path)
    move(spark, path, join(parent, "_superseded", versioned_name))
    move(spark, staging_path, path)


def recover_interrupted_publish(spark: SparkSession, path: str) -> bool:
    """Finish a :func:`publish_folder` interrupted between moves; return whether ``path`` exists.

    A staged version counts as complete if and only if the previous version was archived under the
    same name.
    """
    if exists(spark, path):
        return True
    parent, _, name = path.rpartition("/")
    for staging_path in reversed(
        glob(spark, join(parent, "_unfinished", f"{name}-{_VERSION_STAMP_GLOB}"))
    ):
        if exists(spark, join(parent, "_superseded", staging_path.rpartition("/")[2])):
            move(spark, staging_path, path)
            return True
    return False


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder without overwriting an existing target."""
    (fs, source_path), (_, target_path) = _get_filesystem_and_path(
        spark, source
    ), _get_filesystem_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    # A concurrent reader running recovery may perform the same move first.
    moved = not fs.exists(target_path) and fs.rename(source_path, target_path)
    if not moved and (fs.exists(source_path) or not fs.exists(target_path)):
        raise OSError(f"Could not move {source} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder in ``parent`` that is deleted when the application exits."""
    folder = join(parent, f"scratch-{uuid.uuid4().hex}")
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def short_lived_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder in ``parent`` and delete it when the context exits."""
    folder = join(parent, uuid.uuid4().hex)
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)
