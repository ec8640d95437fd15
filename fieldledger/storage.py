"""Helpers for paths and small JSON records on any file system accessible to the Spark session."""

import json

from pyspark.sql import SparkSession


def locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` fully qualified with its scheme, matching how Spark reports file names."""
    filesystem, hadoop_path = locate(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def is_same_file_system(spark: SparkSession, path: str, other: str) -> bool:
    """Return whether both paths are on the same file system, as a rename requires."""
    return locate(spark, path)[0].getUri().equals(locate(spark, other)[0].getUri())


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    filesystem, hadoop_path = locate(spark, path)
    return filesystem.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the entries directly under ``folder``, or an empty list if it does not exist."""
    filesystem, hadoop_path = locate(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in filesystem.listStatus(hadoop_path)
    )


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    filesystem, hadoop_path = locate(spark, folder)
    return filesystem.getContentSummary(hadoop_path).getLength()


def move(spark: SparkSession, origin: str, destination: str) -> None:
    """Rename a file or directory, creating parent directories if needed. ``destination`` must not exist."""
    filesystem, target_path = locate(spark, destination)
    if filesystem.exists(target_path):
        raise FileExistsError(destination)
    filesystem.mkdirs(target_path.getParent())
    if not filesystem.rename(locate(spark, origin)[1], target_path):
        raise OSError(f"cannot move {origin} to {destination}")


def write_record(spark: SparkSession, path: str, record: dict) -> None:
    """Write a small JSON record, creating its parent directory if needed."""
    filesystem, hadoop_path = locate(spark, path)
    stream = filesystem.create(hadoop_path, True)
    try:
        stream.write(json.dumps(record, indent=1).encode())
    finally:
        stream.close()


def read_record(spark: SparkSession, path: str) -> dict | None:
    """Read a JSON record, or return ``None`` if the file does not exist."""
    filesystem, hadoop_path = locate(spark, path)
    if not filesystem.exists(hadoop_path):
        return None
    stream = filesystem.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()
