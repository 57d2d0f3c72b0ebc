"""Ingestion: raw governance tables to a typed, normalised snapshot.

Every table is checked against its declared schema (a missing or mistyped
column fails the job), empty strings become NULL and the result is written
as Parquet.  Row counts and the number of emptied cells are measured while
writing, with Spark observations, so the data is read once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from grantwise.sources.tables import read_table

INGESTED_TABLES: tuple[str, ...] = (
    "departments",
    "employees",
    "resources",
    "resource_access",
    "access_restrictions",
    "resource_versions",
    "resource_categories",
    "resource_category_mapping",
    "tags",
    "resource_tags",
    "resource_comments",
    "requests",
)


def _emptied(raw: DataFrame) -> F.Column:
    strings = [f.name for f in raw.schema.fields if isinstance(f.dataType, StringType)]
    if not strings:
        return F.lit(0).cast("long")
    return sum((F.when(F.col(c) == "", 1).otherwise(0) for c in strings), F.lit(0)).cast("long")


def ingest_stats(spark: SparkSession, path: str) -> DataFrame:
    """``table_name, row_count, emptied_strings`` for the raw tables, without writing."""
    parts = []
    for table in INGESTED_TABLES:
        raw = read_table(spark, path, table, normalize=False)
        parts.append(
            raw.agg(
                F.count(F.lit(1)).alias("row_count"),
                F.coalesce(F.sum(_emptied(raw)), F.lit(0)).cast("long").alias("emptied_strings"),
            ).select(F.lit(table).alias("table_name"), "row_count", "emptied_strings")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_governance_tables(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write the normalised snapshot of every table under ``target`` and report counts."""
    stats = []
    for table in INGESTED_TABLES:
        raw = read_table(spark, source, table, normalize=False)
        seen = Observation(f"ingest_{table}")
        observed = raw.observe(
            seen,
            F.count(F.lit(1)).alias("row_count"),
            F.coalesce(F.sum(_emptied(raw)), F.lit(0)).cast("long").alias("emptied_strings"),
        )
        normalised = read_table(spark, source, table, normalize=True)
        # The observation rides on the same scan as the normalisation.
        observed.select(
            *[
                F.nullif(F.col(f.name), F.lit("")).alias(f.name)
                if isinstance(f.dataType, StringType)
                else F.col(f.name)
                for f in normalised.schema.fields
            ]
        ).write.mode("overwrite").parquet(os.path.join(target, f"{table}.parquet"))
        metrics = seen.get
        stats.append((table, int(metrics["row_count"]), int(metrics["emptied_strings"])))
    return spark.createDataFrame(stats, "table_name string, row_count long, emptied_strings long")
