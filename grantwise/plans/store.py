"""Saving changes to tables without writing the tables again.

A set of changes holds, per table, the rows that were inserted or got new values and
the keys of deleted rows, so its size follows the requests that made it.  A store holds
whole tables, cut into parts by ranges of their keys.  Merging changes into a store
writes only the parts that hold a changed row, by dynamic partition overwrite.  Both
can be repeated after a stop: merging the same changes again gives the same tables.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantwise.functions.files import exists, names_in
from grantwise.operators.changes import TableChange, net_change
from grantwise.sources.schemas import SCHEMAS, key_column
from grantwise.sources.tables import GovernanceTables

#: Ids in one part of a stored table.
PART_IDS = 1_000_000
#: Tables are independent, so their small jobs run side by side.
_AT_ONCE = 6


def write_table(df: DataFrame, location: str) -> DataFrame:
    """Write ``df``, replacing what an earlier, stopped run left there, and return it as read back."""
    df.write.mode("overwrite").parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def save_changes(tables: GovernanceTables, changes: dict[str, TableChange], folder: str) -> None:
    """Write ``<table>/written`` (whole rows) and ``<table>/deleted`` (keys) for every table in ``changes``."""

    def save(name: str) -> None:
        written, deleted = net_change(tables[name], name, changes[name])
        write_table(written, os.path.join(folder, name, "written"))
        write_table(deleted, os.path.join(folder, name, "deleted"))

    with ThreadPoolExecutor(_AT_ONCE) as pool:
        list(pool.map(save, changes))


def saved_change(spark: SparkSession, folder: str, name: str) -> tuple[DataFrame, DataFrame]:
    """The rows written and the keys deleted in one table by the changes saved in ``folder``."""
    schema = SCHEMAS[name]
    return (
        spark.read.schema(schema).parquet(os.path.join(folder, name, "written")),
        spark.read.schema(schema[:1]).parquet(os.path.join(folder, name, "deleted")),
    )


def changed_keys(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The keys of all rows of one table that the changes saved in ``folder`` write or delete."""
    written, deleted = saved_change(spark, folder, name)
    return written.select(key_column(name)).unionByName(deleted)


def _merged(rows: DataFrame, name: str, written: DataFrame, deleted: DataFrame) -> DataFrame:
    key = key_column(name)
    named = written.select(key).unionByName(deleted)
    return rows.join(named, key, "left_anti").select(*rows.columns).unionByName(written)


def with_changes(tables: GovernanceTables, folder: str) -> GovernanceTables:
    """The tables with the changes saved in ``folder`` applied; neither is written again."""
    spark = tables.departments.sparkSession
    return tables.replace(**{
        name: _merged(tables[name], name, *saved_change(spark, folder, name)) for name in names_in(spark, folder) if name in SCHEMAS
    })


def part_of(key: str) -> Column:
    return F.floor(F.col(key) / PART_IDS).cast("long").alias("part")


def merge_changes(tables: GovernanceTables, folder: str, store: str) -> list[str]:
    """Apply the changes saved in ``folder`` to ``store`` and return the names of the tables they touch.

    A table that the store does not hold yet is taken from ``tables`` and written whole.
    """
    spark = tables.departments.sparkSession

    def merge(name: str) -> str | None:
        written, deleted = saved_change(spark, folder, name)
        key, location = key_column(name), os.path.join(store, name)
        named = written.select(key).unionByName(deleted)
        if named.isEmpty():
            return None
        # The mark of a complete write tells whether the whole table is there; later writes leave it.
        mode = "dynamic" if exists(spark, os.path.join(location, "_SUCCESS")) else "static"
        if mode == "dynamic":
            touched = named.select(part_of(key)).distinct()
            parts = spark.read.parquet(location).join(F.broadcast(touched), "part", "left_semi").where(F.col(key).isNotNull())
            rows = _merged(parts.select(*SCHEMAS[name].names), name, written, deleted).select("*", part_of(key))
            # A row without a key stands for each part, so that one whose last row was deleted is replaced too.
            rows = rows.unionByName(touched, allowMissingColumns=True)
        else:
            rows = _merged(tables[name], name, written, deleted).select("*", part_of(key))
        writer = rows.repartition("part").write.mode("overwrite").option("partitionOverwriteMode", mode)
        writer.partitionBy("part").parquet(location)
        return name

    with ThreadPoolExecutor(_AT_ONCE) as pool:
        return [name for name in pool.map(merge, [n for n in names_in(spark, folder) if n in SCHEMAS]) if name]


def load_store(spark: SparkSession, store: str, given: GovernanceTables) -> GovernanceTables:
    """The tables in ``store``, and those that it does not hold from ``given``."""
    held = [name for name in names_in(spark, store) if name in SCHEMAS]
    return given.replace(**{
        name: spark.read.parquet(os.path.join(store, name)).where(F.col(key_column(name)).isNotNull()).select(*SCHEMAS[name].names)
        for name in held
    })
