"""Directory and marker file utilities for any Hadoop-compatible file system."""

import posixpath
import tempfile
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def join(folder: str, *names: str) -> str:
    """Join path components onto ``folder``, which may be a URI."""
    return posixpath.join(str(folder), *names)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, making it the checkpoint directory if unset.

    If none is configured, local mode falls back to a temporary directory. On a cluster this raises
    an error instead, because data on local disk would be lost along with its executor.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="roadflow-")
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def make_unique_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return join(get_shared_dir(spark), "roadflow", f"{purpose}-{uuid.uuid4().hex}")


def resolve_output_dir(spark: SparkSession, chosen: str | None) -> str:
    """Return the given output directory, or a new unique path if none is given."""
    return str(chosen) if chosen else make_unique_path(spark, "output")


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a directory for intermediate results that is deleted when the application exits."""
    scratch_dir = make_unique_path(spark, "scratch")
    fs, path = _get_fs_and_path(spark, scratch_dir)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return scratch_dir


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified URI, which resolves the same way on every node."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a file."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.getFileStatus(path).isFile()


def rename(spark: SparkSession, location: str, new_location: str) -> None:
    """Rename a file or directory, failing if the destination already exists."""
    fs, path = _get_fs_and_path(spark, location)
    if exists(spark, new_location) or not fs.rename(
        path, _get_fs_and_path(spark, new_location)[1]
    ):
        raise OSError(f"cannot rename {location} to {new_location}")


def remove_owned_dir(spark: SparkSession, folder: str) -> None:
    """Recursively delete a directory. Use only on directories the caller created in this run."""
    fs, path = _get_fs_and_path(spark, folder)
    fs.delete(path, True)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, path = _get_fs_and_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def write_marker(spark: SparkSession, location: str, text: str = "") -> None:
    """Write a marker file that records job state."""
    fs, path = _get_fs_and_path(spark, location)
    stream = fs.create(path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_marker(spark: SparkSession, location: str) -> str | None:
    """Return the contents of a marker file, or None if it does not exist."""
    fs, path = _get_fs_and_path(spark, location)
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _get_fs_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path for a location. PySpark has no wrapper for either."""
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
