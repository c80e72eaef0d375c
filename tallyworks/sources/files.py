"""File system helpers for any storage Spark supports (local, HDFS, object stores)."""

from contextlib import closing

from pyspark.sql import SparkSession


def join(base_path: str, *segments: str) -> str:
    """Append path segments to a base path, which may be a URI."""
    return "/".join([str(base_path).rstrip("/"), *segments])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isFile()
    )


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the base name of every path that matches a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().getName()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting any existing content."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def make_temporary_folder(spark: SparkSession, path: str) -> str:
    """Create a new directory that is deleted on application exit. Returns its qualified path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    hadoop_path = file_system.makeQualified(hadoop_path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return hadoop_path.toString()


def remove_temporary_folder(spark: SparkSession, path: str) -> None:
    """Delete a `make_temporary_folder` directory before exit. No-op for any other path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.cancelDeleteOnExit(hadoop_path):
        file_system.delete(hadoop_path, True)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
