"""Path checks on the cluster file system (HDFS, object stores or local), through Hadoop's API."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def rename(spark: SparkSession, path: str, to: str) -> None:
    """Give a file or folder a new path, which must not exist."""
    fs, p = _fs_path(spark, path)
    if exists(spark, to) or not fs.rename(p, _fs_path(spark, to)[1]):
        raise OSError(f"can't rename {path} to {to}")


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path`` (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def partition_folder(spark: SparkSession, column: str, value: str) -> str:
    """The folder name under which Spark stores a partition, with special characters escaped."""
    names = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    return f"{column}={names.escapePathName(value)}"


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of ``column`` that have a partition folder directly inside ``path``."""
    names = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    start = f"{column}="
    return [names.unescapePathName(n[len(start):]) for n in list_names(spark, path) if n.startswith(start)]
