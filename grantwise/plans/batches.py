"""Applying the batch of one command and saving what it changed."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantwise.operators.changes import apply_change, union_all
from grantwise.operators.commands import CommandResult
from grantwise.plans.store import merge_changes, save_changes, write_table
from grantwise.session import checkpoint_dir
from grantwise.sources.schemas import GOVERNANCE_TABLES, SCHEMAS, key_column
from grantwise.sources.tables import GovernanceTables

CHANGES = ("accepted", "rejected", "inserted", "updated", "deleted", "audit_rows")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A folder that no other run uses, under the session's shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), "grantwise-jobs", name, uuid.uuid4().hex)


def shared_folder(spark: SparkSession, name: str) -> str:
    """The folder that all runs of a job share, under the session's checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), "grantwise-jobs", name)


def write_batch(tables: GovernanceTables, result: CommandResult, target: str, store: str | None = None) -> DataFrame:
    """Save a command batch that was applied to ``tables`` and return its outcomes.

    Writes ``changes`` and ``outcomes`` under ``target`` and merges the changes, new
    audit rows among them, into ``store``, by default ``target/tables``.  A store that
    holds the tables already has only the parts rewritten that hold a changed row.
    """
    outcomes = write_table(result.outcomes, os.path.join(target, "outcomes"))
    save_changes(tables, result.changes, os.path.join(target, "changes"))
    merge_changes(tables, os.path.join(target, "changes"), store or os.path.join(target, "tables"))
    return outcomes


def written_rows(tables: GovernanceTables, command: str, result: CommandResult) -> DataFrame:
    """Every row that a command's batch inserted or updated in any table, audit log included.

    Returns command, table_name, mode (insert or update) and the columns of all
    tables, NULL where the row's table has no such column.
    """
    every = {f.name: f.dataType for name in GOVERNANCE_TABLES for f in SCHEMAS[name].fields}
    parts = [("logs", "insert", result.audit)]
    for name, change in result.changes.items():
        if change.inserted is not None and name != "logs":
            parts.append((name, "insert", change.inserted))
        if change.updated is not None:
            named = tables[name].join(change.updated, key_column(name), "left_semi")
            parts.append((name, "update", apply_change(named, name, change.__class__(updated=change.updated))))
    return union_all([
        rows.select(
            F.lit(command).alias("command"), F.lit(name).alias("table_name"), F.lit(mode).alias("mode"),
            *[(F.col(c) if c in rows.columns else F.lit(None)).cast(kind).alias(c) for c, kind in every.items()],
        )
        for name, mode, rows in parts
    ])


def batch_changes(tables: GovernanceTables, command: str, result: CommandResult) -> DataFrame:
    """(command, change) for everything a batch did to ``tables``.

    One row per accepted or rejected request, per row inserted, updated or
    deleted, and per audit entry.
    """
    parts = [result.outcomes.select(F.col("status").alias("change")), result.audit.select(F.lit("audit_rows").alias("change"))]
    for name, change in result.changes.items():
        key = key_column(name)
        kinds = {"inserted": change.inserted, "updated": change.updated, "deleted": change.deleted}
        for kind, rows in kinds.items() if name != "logs" else ():
            if rows is not None:
                keys = rows.select(key).distinct()
                keys = keys if kind == "inserted" else keys.join(tables[name], key, "left_semi")
                parts.append(keys.select(F.lit(kind).alias("change")))
    return union_all(parts).withColumn("command", F.lit(command))


def count_changes(changes: DataFrame, commands: list[str]) -> DataFrame:
    """One row per command with the number of its changes of each kind, zeros for a command without any."""
    every = changes.sparkSession.createDataFrame([(c,) for c in commands], "command string")
    counts = changes.groupBy("command").agg(*[F.count_if(F.col("change") == kind).alias(kind) for kind in CHANGES])
    return every.join(counts, "command", "left").select(
        "command", *[F.coalesce(kind, F.lit(0)).cast("long").alias(kind) for kind in CHANGES]
    )
