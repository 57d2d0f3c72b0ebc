"""Typed loading of the governance tables into an immutable bundle.

Tables are read from ``<path>/<table>.parquet``.  Every read is checked
against the declared schema: a missing column or a column of another type
fails fast instead of being cast.  String values that are exactly empty are
read as NULL, because the source database stores '' as NULL.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from grantwise.sources.schemas import GOVERNANCE_TABLES, OPTIONAL_TABLES, SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table does not have its declared columns and types."""


def check_schema(table: str, df: DataFrame) -> None:
    """Raise SchemaMismatch unless ``df`` holds every declared column with its type."""
    declared: StructType = SCHEMAS[table]
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()},"
                f" declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))


def empty_strings_to_null(df: DataFrame) -> DataFrame:
    """Turn every string cell that is exactly '' into NULL; nothing else changes."""
    return df.select(
        *[
            F.nullif(F.col(f.name), F.lit("")).alias(f.name)
            if isinstance(f.dataType, StringType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def read_table(spark: SparkSession, path: str, table: str, normalize: bool = True) -> DataFrame:
    """Read one table with its declared columns in declared order."""
    location = os.path.join(path, f"{table}.parquet")
    if table in OPTIONAL_TABLES and not _exists(spark, location):
        return spark.createDataFrame([], SCHEMAS[table])
    df = spark.read.parquet(location)
    check_schema(table, df)
    df = df.select(*[f.name for f in SCHEMAS[table].fields])
    return empty_strings_to_null(df) if normalize else df


def _exists(spark: SparkSession, location: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(location)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


class GovernanceTables:
    """The thirteen governance tables as DataFrames, read on first use.

    Operators take the bundle (or single tables) and return new DataFrames;
    nothing is mutated.  ``replace`` gives a new bundle with some tables
    swapped, which is how command jobs publish their effects.
    """

    def __init__(self, frames: dict[str, DataFrame | Callable[[], DataFrame]]):
        unknown = set(frames) - set(GOVERNANCE_TABLES)
        if unknown:
            raise KeyError(f"not governance tables: {sorted(unknown)}")
        self._frames = dict(frames)

    def __getitem__(self, table: str) -> DataFrame:
        frame = self._frames[table]
        if callable(frame):
            frame = frame()
            self._frames[table] = frame
        return frame

    def __getattr__(self, table: str) -> DataFrame:
        if table.startswith("_"):
            raise AttributeError(table)
        try:
            return self[table]
        except KeyError as exc:
            raise AttributeError(table) from exc

    def replace(self, **tables: DataFrame) -> "GovernanceTables":
        frames = dict(self._frames)
        frames.update(tables)
        return GovernanceTables(frames)

    def items(self):
        return [(name, self[name]) for name in GOVERNANCE_TABLES]


def load_tables(spark: SparkSession, path: str, normalize: bool = True) -> GovernanceTables:
    """The governance tables stored under ``path``, each read when first used."""
    return GovernanceTables(
        {
            name: (lambda name=name: read_table(spark, path, name, normalize))
            for name in GOVERNANCE_TABLES
        }
    )


def load_requests(spark: SparkSession, path: str, normalize: bool = True) -> DataFrame:
    """Load the command feed stored under ``path``."""
    return read_table(spark, path, "requests", normalize)
