"""Hadoop FileSystem helpers for operations that Spark's API lacks, on any supported file system."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def join(folder: str, *names: str) -> str:
    """Join path segments onto a folder path."""
    return "/".join([str(folder).rstrip("/"), *names])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark's readers treat paths as glob patterns."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or ``[]`` if it does not exist."""
    file_system, hadoop_path = _locate(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def list_entries(spark: SparkSession, folder: str) -> list[tuple[str, bool]]:
    """Return ``(name, is_folder)`` for each direct child of an existing folder."""
    file_system, hadoop_path = _locate(spark, folder)
    statuses = file_system.listStatus(hadoop_path)
    return [(status.getPath().getName(), status.isDirectory()) for status in statuses]


def has_subfolders(spark: SparkSession, folder: str) -> bool:
    """Return whether an existing folder has subfolders, without fetching its listing."""
    file_system, hadoop_path = _locate(spark, folder)
    return file_system.getContentSummary(hadoop_path).getDirectoryCount() > 1


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def count_input_files(df: DataFrame) -> int:
    """Count a DataFrame's input files. Unlike ``inputFiles``, this leaves the paths in the JVM."""
    return len(df._jdf.inputFiles())


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a folder."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers skip a file or folder with this name."""
    return name.startswith(("_", "."))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _locate(spark, path)
    file_system.mkdirs(hadoop_path)


def create_text_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small text file. Fails if the path already exists."""
    file_system, hadoop_path = _locate(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _locate(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def discard_on_exit(spark: SparkSession, path: str) -> None:
    """Mark a scratch folder created by this application for deletion on exit."""
    file_system, hadoop_path = _locate(spark, path)
    file_system.deleteOnExit(hadoop_path)


def delete_scratch_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a scratch folder that this application created and no longer reads."""
    file_system, hadoop_path = _locate(spark, path)
    file_system.delete(hadoop_path, True)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or folder to ``new_path``, which must not already exist."""
    file_system, source = _locate(spark, path)
    _, target = _locate(spark, new_path)
    file_system.mkdirs(target.getParent())
    if file_system.exists(target) or not file_system.rename(source, target):
        raise FileExistsError(f"Could not rename {path} to {new_path}")
