"""File and folder operations for any Hadoop-compatible file system."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a folder under ``parent`` that is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def allocate_path(
    spark: SparkSession, prefix: str
) -> tuple[str, Callable[..., object]]:
    """Return a unique path and a cleanup function that deletes only that path, or one named entry in it."""
    path = f"{prefix}{uuid.uuid4().hex}"

    def cleanup(name: str = "") -> None:
        fs, hadoop_path = _get_filesystem_and_path(spark, f"{path}/{name}")
        fs.delete(hadoop_path, True)

    return path, cleanup


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique folder path under ``parent`` and delete it when the context exits."""
    path, cleanup = allocate_path(spark, f"{parent}/")
    try:
        yield path
    finally:
        cleanup()


def copy_folder(spark: SparkSession, source: str, target: str) -> None:
    """Atomically copy a folder containing a few small files to a new path."""
    copy = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").copy
    with new_output(spark, target) as staging_path:
        for name in list_names(spark, source):
            copy_args = *_get_filesystem_and_path(
                spark, f"{source}/{name}"
            ), *_get_filesystem_and_path(spark, f"{staging_path}/{name}")
            copy(*copy_args, False, spark._jsc.hadoopConfiguration())


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, raising ``FileExistsError`` if the target exists."""
    fs, target_path = _get_filesystem_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(f"{target} already exists")
    if not fs.rename(_get_filesystem_and_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


@contextmanager
def new_output(
    spark: SparkSession, path: str, beside: str | None = None
) -> Iterator[str]:
    """Yield a hidden staging folder that is renamed to ``path`` if the block succeeds.

    Raises ``FileExistsError`` if ``path`` exists. On file systems with atomic renames, ``path`` is either
    complete or absent, however the job ends. The staging folder is a sibling of ``beside`` (``path`` by
    default) and is left behind only if the process is killed.
    """
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(f"the output folder {path} already exists")
    parent = (
        fs.makeQualified(_get_filesystem_and_path(spark, beside or path)[1])
        .getParent()
        .toString()
        .rstrip("/")
    )
    staging_path, cleanup = allocate_path(spark, f"{parent}/.{hadoop_path.getName()}-")
    try:
        make_folder(spark, staging_path)
        yield staging_path
        fs.mkdirs(fs.makeQualified(hadoop_path).getParent())
        move(spark, staging_path, path)
    finally:
        cleanup()
