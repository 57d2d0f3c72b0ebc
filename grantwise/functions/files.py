"""Files and folders on any file system that Spark can reach."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _at(spark: SparkSession, path: str):
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    place, fs = _at(spark, path)
    return bool(fs.exists(place))


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty file that tells that what it stands for is complete."""
    place, fs = _at(spark, path)
    fs.create(place, True).close()


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of what lies in ``folder``, none if it does not exist."""
    place, fs = _at(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(place)) if fs.exists(place) else []
