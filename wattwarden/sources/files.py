"""Helpers for small files and folder listings on any file system that Spark supports."""

from contextlib import closing

from pyspark.sql import SparkSession

from wattwarden.session import hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.exists(jvm_path)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in a folder, or an empty list if it does not exist."""
    file_system, jvm_path = hadoop_path(spark, path)
    entries = file_system.listStatus(jvm_path) if file_system.exists(jvm_path) else []
    return [entry.getPath().getName() for entry in entries]


def read_text(spark: SparkSession, path: str) -> str:
    """Return the content of a small file, or an empty string if it does not exist."""
    file_system, jvm_path = hadoop_path(spark, path)
    if not file_system.exists(jvm_path):
        return ""
    with closing(file_system.open(jvm_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a small file, overwriting any existing content."""
    file_system, jvm_path = hadoop_path(spark, path)
    with closing(file_system.create(jvm_path)) as stream:
        stream.write(text.encode())
