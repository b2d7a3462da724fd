"""Folders on the file systems Spark writes to."""

from __future__ import annotations

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """The path and its file system."""
    name = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return name, name.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def create_folder(spark: SparkSession, path: str) -> None:
    name, files = hadoop_path(spark, path)
    files.mkdirs(name)
