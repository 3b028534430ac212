"""Driver-side folder operations for any Hadoop file system that the session can access."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, in the format used by Spark's file listings."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString().rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.isDirectory(hadoop_path)


def is_mounted(spark: SparkSession, path: str) -> bool:
    """Return whether the path is on a local or network mount, as opposed to HDFS or an object store."""
    return qualify_path(spark, path).startswith("file:")


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of all files under a folder."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def create(spark: SparkSession, path: str) -> None:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it doesn't exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def write_file(spark: SparkSession, path: str, content: bytes = b"") -> None:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()


def rename(spark: SparkSession, source: str, target: str) -> None:
    filesystem, source_path = _resolve_hadoop_path(spark, source)
    if not filesystem.rename(source_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"Could not rename {source} to {target}")


class UniqueFolder:
    """A folder with a UUID suffix, so it only contains files written by the current run."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self._spark = spark
        self.path = f"{parent}/{label}.{uuid.uuid4().hex}"

    def discard(self, name: str = "") -> None:
        """Delete the folder recursively, or only the file ``name`` inside it if given."""
        filesystem, hadoop_path = _resolve_hadoop_path(
            self._spark, f"{self.path}/{name}"
        )
        filesystem.delete(hadoop_path, True)
