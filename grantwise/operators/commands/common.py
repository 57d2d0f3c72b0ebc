"""Helpers shared by the command jobs."""

from __future__ import annotations

import dataclasses

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantwise.functions.ids import assign_sequence, next_id
from grantwise.operators.changes import TableChange, apply_changes, inserts
from grantwise.session import cut_lineage
from grantwise.sources.tables import GovernanceTables

ACCEPTED, REJECTED, INVALID = "accepted", "rejected", "invalid"
OUTCOME_COLUMNS = ("request_id", "status", "error_code", "entity_id")


@dataclasses.dataclass(frozen=True)
class CommandResult:
    """What a command batch decided and what that changes.

    ``outcomes`` has one row per distinct request: request_id, status,
    error_code (NULL when accepted) and entity_id.  ``changes`` holds the
    changes to each table, the audit log among them, and ``tables`` the given
    tables with these applied.  ``audit`` holds the new ``logs`` rows.
    """

    outcomes: DataFrame
    tables: GovernanceTables
    changes: dict[str, TableChange]
    audit: DataFrame


def batch(requests: DataFrame, command: str) -> DataFrame:
    """Distinct requests of one command; redelivered copies are identical, so any copy serves."""
    return requests.where(F.col("command") == F.lit(command)).dropDuplicates(["request_id"])


def first_failure(*checks: tuple[Column, str]) -> Column:
    """The code of the first check whose condition holds, else NULL (accepted).

    A condition evaluating to NULL counts as not failing, so conditions are
    written to be never NULL.
    """
    chain = None
    for cond, code in checks:
        cond = F.coalesce(cond, F.lit(False))
        chain = F.when(cond, F.lit(code)) if chain is None else chain.when(cond, F.lit(code))
    return chain


def status_of(error_code: str = "error_code") -> Column:
    return F.when(F.col(error_code).isNull(), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED))


def outcomes(df: DataFrame, entity: Column, *extra: str) -> DataFrame:
    """Outcome rows from a decided batch with ``error_code``."""
    return df.select(
        "request_id",
        status_of().alias("status"),
        "error_code",
        *extra,
        entity.cast("long").alias("entity_id"),
    )


def first_passing(passes: Column, *keys: str) -> Column:
    """Lowest request id per key among requests where ``passes`` holds."""
    return F.min(F.when(passes, F.col("request_id"))).over(Window.partitionBy(*keys))


def last_accepted(accepted: DataFrame, key: str) -> DataFrame:
    """Per key, the accepted row with the highest request id."""
    w = Window.partitionBy(key).orderBy(F.desc("request_id"))
    return accepted.withColumn("_last", F.row_number().over(w)).where("_last = 1").drop("_last")


def key_flag(keys: DataFrame, table: DataFrame, left: str, right: str, out: str) -> DataFrame:
    """Add never-NULL ``out``: ``keys[left]`` is found in ``table[right]``.

    The table side is narrowed to the keys asked about, then made distinct.
    """
    asked = keys.select(F.col(left).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    found = (
        table.select(F.col(right).alias("_k"))
        .join(asked, "_k", "left_semi")
        .distinct()
        .withColumn("_hit", F.lit(True))
    )
    return (
        keys.join(found, F.col(left) == F.col("_k"), "left")
        .withColumn(out, F.coalesce(F.col("_hit"), F.lit(False)))
        .drop("_k", "_hit")
    )


def pair_flag(
    keys: DataFrame, table: DataFrame, cols: tuple[str, str], table_cols: tuple[str, str], out: str
) -> DataFrame:
    """Add never-NULL ``out``: the pair ``keys[cols]`` occurs in ``table[table_cols]``."""
    a, b = cols
    asked = (
        keys.select(F.col(a).alias("_a"), F.col(b).alias("_b"))
        .where(F.col("_a").isNotNull() & F.col("_b").isNotNull())
        .distinct()
    )
    found = (
        table.select(F.col(table_cols[0]).alias("_a"), F.col(table_cols[1]).alias("_b"))
        .join(asked, ["_a", "_b"], "left_semi")
        .distinct()
        .withColumn("_hit", F.lit(True))
    )
    return (
        keys.join(found, (F.col(a) == F.col("_a")) & (F.col(b) == F.col("_b")), "left")
        .withColumn(out, F.coalesce(F.col("_hit"), F.lit(False)))
        .drop("_a", "_b", "_hit")
    )


def lookup(keys: DataFrame, table: DataFrame, left: str, right: str, cols: dict[str, str]) -> DataFrame:
    """Left-join columns of the row whose unique key ``right`` equals ``keys[left]``.

    ``cols`` maps table columns to output names; ``_found_<right>``-style
    presence is given by a non-null key in the output when requested.
    """
    picked = table.select(F.col(right).alias("_lk"), *[F.col(c).alias(n) for c, n in cols.items()])
    return keys.join(picked, F.col(left) == F.col("_lk"), "left").drop("_lk")


def settle(decided: DataFrame) -> DataFrame:
    """Keep a decided batch, so that outcomes, rows and audit entries all come from deciding it once."""
    return cut_lineage(decided)


def accepted(decided: DataFrame) -> DataFrame:
    return decided.where(F.col("error_code").isNull())


def with_new_ids(decided: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Settle the batch and give its accepted requests consecutive new ids, as ``key``, above the highest of ``table``."""
    decided = settle(decided)
    numbered = assign_sequence(accepted(decided), "request_id", key, next_id(table, key))
    return numbered.unionByName(decided.where(F.col("error_code").isNotNull()), allowMissingColumns=True)


def audit_rows(
    decided: DataFrame,
    action_type: str,
    entity_type: str,
    entity_id: Column,
    performed_by: Column | None,
    details: Column,
) -> DataFrame:
    """Audit entries (without log ids) for the accepted rows of a decided batch."""
    return decided.where(F.col("error_code").isNull()).select(
        "request_id",
        F.lit(action_type).alias("action_type"),
        F.lit(entity_type).alias("entity_type"),
        entity_id.cast("long").alias("entity_id"),
        (performed_by if performed_by is not None else F.lit(None)).cast("long").alias("performed_by"),
        "requested_at",
        details.alias("details"),
    )


def text(*parts) -> Column:
    """Concatenation that skips NULL parts, as the source database's ``||`` does."""
    return F.concat_ws(
        "", *[F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts]
    )


def finish(
    tables: GovernanceTables, decided_outcomes: DataFrame, changes: dict[str, TableChange], audit: DataFrame | None
) -> CommandResult:
    """Assemble the result, with numbered audit rows."""
    if audit is None:
        rows = tables.logs.limit(0)
    else:
        rows = inserts("logs", assign_sequence(audit, "request_id", "log_id", next_id(tables.logs, "log_id")))
        changes = changes | {"logs": TableChange(inserted=rows)}
    return CommandResult(outcomes=decided_outcomes, tables=apply_changes(tables, changes), changes=changes, audit=rows)
