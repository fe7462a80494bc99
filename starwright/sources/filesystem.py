"""Hadoop FileSystem helpers for small files and directories, using the cluster's Hadoop configuration."""

from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified URI."""
    filesystem, path = resolve(spark, location)
    return filesystem.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    filesystem, path = resolve(spark, location)
    return filesystem.exists(path)


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    filesystem, path = resolve(spark, location)
    stream = filesystem.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small text file. An existing file is never overwritten."""
    filesystem, path = resolve(spark, location)
    temp_path = path.suffix(f".{uuid4().hex}.draft")
    stream = filesystem.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if filesystem.exists(path) or not filesystem.rename(temp_path, path):
        raise FileExistsError(location)


def list_subfolders(spark: SparkSession, location: str) -> list[str]:
    """Return the sorted names of non-hidden subdirectories, or an empty list if ``location`` doesn't exist."""
    filesystem, path = resolve(spark, location)
    entries = filesystem.listStatus(path) if filesystem.exists(path) else []
    names = [entry.getPath().getName() for entry in entries if entry.isDirectory()]
    return sorted(name for name in names if not name.startswith(("_", ".")))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory to ``target``, which must not already exist."""
    (filesystem, source_path), (_, target_path) = resolve(spark, source), resolve(
        spark, target
    )
    filesystem.mkdirs(target_path.getParent())
    if filesystem.exists(target_path) or not filesystem.rename(
        source_path, target_path
    ):
        raise OSError(f"{source} couldn't be moved to {target}")
