"""Intermediate tables on the storage that all executors share."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from taxilake.session import fresh_dir


def staged(spark: SparkSession, frame: DataFrame, purpose: str) -> DataFrame:
    """Write a frame as Parquet under the shared folder and read it back.

    This cuts the plan, so later steps neither repeat the work nor depend on
    shuffle files of executors that may be gone.
    """
    path = fresh_dir(spark, purpose)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def shared_uri(spark: SparkSession, path: str) -> str:
    """The path with the scheme that Spark resolves it to."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.makeQualified(hadoop).toString()


def open_storage(uri: str) -> tuple[fs.FileSystem, str]:
    """A file system for a task to read and write ``uri``, and the path there."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1).replace("file:/", "file:///", 1)
                                  if not uri.startswith("file://") else uri)
