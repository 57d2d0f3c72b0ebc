"""What a job changes in a table: rows it inserts, values it sets and rows it deletes.

Jobs that decide requests return changes, whose size follows the requests, not the
tables.  The new tables are the given ones with the changes applied; saving a change
touches only the rows it names.
"""

from __future__ import annotations

import dataclasses
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantwise.sources.schemas import ALWAYS, DEFAULTS, IF_NULL, IF_OMITTED, NOW, SCHEMAS, key_column
from grantwise.sources.tables import GovernanceTables


def apply_defaults(rows: DataFrame, table: str, mode: str, now: Column) -> DataFrame:
    """Fill the declared defaults of ``table`` on rows that are inserted or updated at ``now``.

    A column counts as omitted if ``rows`` does not have it; a NULL given for it stays
    where only omitted columns are filled.
    """
    if mode not in DEFAULTS:
        raise ValueError(f"mode must be one of {sorted(DEFAULTS)}, not {mode!r}")
    for column, (when, value) in DEFAULTS[mode].get(table, {}).items():
        value = (now if value is NOW else F.lit(value)).cast(SCHEMAS[table][column].dataType)
        if when == ALWAYS or column not in rows.columns:
            rows = rows.withColumn(column, value)
        elif when == IF_NULL:
            rows = rows.withColumn(column, F.coalesce(column, value))
        elif when != IF_OMITTED:
            raise ValueError(f"{table}.{column}: unknown rule {when!r}")
    return rows


@dataclasses.dataclass(frozen=True)
class TableChange:
    """Changes to one table, each part None if there are none of its kind.

    ``inserted`` holds whole new rows, ``updated`` the key and the columns that are
    set, one row per key, and ``deleted`` keys.  They apply in this order, so a row
    may be inserted and then changed or deleted.
    """

    inserted: DataFrame | None = None
    updated: DataFrame | None = None
    deleted: DataFrame | None = None


def inserts(table: str, rows: DataFrame, now: str = "requested_at") -> DataFrame:
    """Whole rows of ``table`` from ``rows``, stamped with their column ``now``; other missing columns are NULL."""
    filled = apply_defaults(rows, table, "insert", F.col(now))
    return filled.select(*[
        (F.col(f.name) if f.name in filled.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in SCHEMAS[table].fields
    ])


def updates(table: str, rows: DataFrame, *columns: str, now: str = "requested_at") -> DataFrame:
    """The key and new values of ``columns`` from ``rows`` (one per key), stamped with their column ``now``."""
    key, stamps = key_column(table), list(DEFAULTS["update"].get(table, {}))
    filled = apply_defaults(rows, table, "update", F.col(now))
    return filled.select(*[F.col(x).cast(SCHEMAS[table][x].dataType).alias(x) for x in (key, *columns, *stamps)])


def _set_values(rows: DataFrame, key: str, updated: DataFrame) -> DataFrame:
    columns = [x for x in updated.columns if x != key]
    new = updated.select(F.col(key), F.struct(*columns).alias("_new"))
    joined = rows.join(new, key, "left")
    return joined.select(*[
        F.when(F.col("_new").isNotNull(), F.col("_new")[x]).otherwise(F.col(x)).alias(x) if x in columns else F.col(x) for x in rows.columns
    ])


def apply_change(rows: DataFrame, table: str, change: TableChange) -> DataFrame:
    """The whole table after ``change``."""
    key = key_column(table)
    if change.inserted is not None:
        rows = rows.unionByName(change.inserted)
    if change.updated is not None:
        rows = _set_values(rows, key, change.updated)
    if change.deleted is not None:
        rows = rows.join(change.deleted, key, "left_anti").select(*rows.columns)
    return rows


def net_change(rows: DataFrame, table: str, change: TableChange) -> tuple[DataFrame, DataFrame]:
    """(rows to write, keys to delete) that turn the stored ``rows`` into the new table; unnamed rows are not read."""
    key = key_column(table)
    written = rows.join(change.updated.select(key), key, "left_semi") if change.updated is not None else rows.limit(0)
    written = apply_change(written.select(*rows.columns), table, change)
    deleted = change.deleted.distinct() if change.deleted is not None else rows.select(key).limit(0)
    return written, deleted.join(rows.select(key), key, "left_semi")


def apply_changes(tables: GovernanceTables, changes: dict[str, TableChange]) -> GovernanceTables:
    """The tables after ``changes``; tables without any stay as they are."""
    return tables.replace(**{name: apply_change(tables[name], name, change) for name, change in changes.items()})


def union_all(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)
