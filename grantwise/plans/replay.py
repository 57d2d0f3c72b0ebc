"""Apply the whole command feed, all commands mixed, in request order.

``decisions`` finds out which requests are accepted.  Here their effects become
changes to the tables, audit rows and outcomes, and are saved.
"""

from __future__ import annotations

import dataclasses
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantwise.functions.files import exists, mark
from grantwise.functions.ids import assign_sequence
from grantwise.operators.audits import deduplicated_links
from grantwise.operators.changes import TableChange, apply_changes, inserts, updates
from grantwise.operators.commands.common import ACCEPTED, INVALID, REJECTED, text
from grantwise.plans.decisions import CREATES, decide_feed, last_ids, sequence_starts
from grantwise.plans.feed import UNKNOWN_COMMAND, distinct_requests, split_commands
from grantwise.plans.store import merge_changes, save_changes, write_table
from grantwise.session import materialize
from grantwise.sources.schemas import key_column
from grantwise.sources.tables import GovernanceTables, empty_strings_to_null, load_requests, load_tables


@dataclasses.dataclass(frozen=True)
class FeedResult:
    """Outcome per distinct request, the changes to the tables and the new audit rows.

    ``rejections`` (request_id, command, error_code, missing) also tells which
    person a rejected request named in vain.  ``decided`` are the requests of known
    commands, whole and with what was decided.  ``grants`` holds every grant
    there ever was, with the requests that created and ended it.  ``tables`` are
    the given tables with the changes and audit rows applied.
    """

    outcomes: DataFrame
    rejections: DataFrame
    quarantined: DataFrame
    decided: DataFrame
    grants: DataFrame
    tables: GovernanceTables
    changes: dict[str, TableChange]
    audit: DataFrame
    rounds: int
    last_ids: dict[str, int]


def apply_feed(tables: GovernanceTables, requests: DataFrame, used_ids: dict[str, int] | None = None) -> FeedResult:
    """Apply the feed to ``tables`` in request order.

    ``used_ids`` carries sequence values already used (by earlier feeds
    whose newest rows may since have been deleted), so ids are never reused.
    """
    valid, unknown = split_commands(requests)
    quarantined = distinct_requests(unknown)
    # The source database stores '' as NULL; only the command name is taken as given.
    valid = empty_strings_to_null(valid)
    starts = {name: max(last, (used_ids or {}).get(name, 0)) for name, last in sequence_starts(tables).items()}
    decisions, rounds = decide_feed(tables, valid, starts)
    # Texts and files come in once, after all is decided, by the shuffle that drops copies.
    decided = materialize(distinct_requests(valid).join(decisions, "request_id"))
    changes, grants = feed_changes(tables, decided)
    audit = inserts("logs", assign_sequence(feed_audit_rows(decided, changes["resource_versions"].inserted), "request_id", "log_id", starts["logs"]))
    outcomes = decided.select(
        "request_id", "command", F.when(F.col("error_code").isNull(), ACCEPTED).otherwise(REJECTED).alias("status"), "error_code"
    ).unionByName(
        quarantined.select("request_id", "command", F.lit(INVALID).alias("status"), F.lit(UNKNOWN_COMMAND).alias("error_code")))
    logged = outcomes.where(F.col("status") == ACCEPTED).where(~F.col("command").isin(*UNLOGGED)).count()
    return FeedResult(
        outcomes=outcomes,
        rejections=decided.where("error_code is not null").select("request_id", "command", "error_code", "missing"),
        quarantined=quarantined,
        decided=decided,
        grants=grants,
        tables=apply_changes(tables, changes | {"logs": TableChange(inserted=audit)}),
        changes=changes,
        audit=audit,
        rounds=rounds,
        last_ids=last_ids(decided, starts) | {"logs": starts["logs"] + logged},
    )


# --- effects --------------------------------------------------------------------

#: Commands that leave no audit row.
UNLOGGED = ("revoke_granted_access", "restrict_access")


def _newest(rows: DataFrame, key: str) -> DataFrame:
    """Per key, the row of the last request."""
    last = Window.partitionBy(key).orderBy(F.desc("request_id"))
    return rows.withColumn("_n", F.row_number().over(last)).where("_n = 1").drop("_n")


def feed_changes(tables: GovernanceTables, decided: DataFrame) -> tuple[dict[str, TableChange], DataFrame]:
    """What the accepted of the ``decided`` requests change, and every grant with its start and end."""
    accepted = decided.where("error_code is null")

    def of(*commands: str) -> DataFrame:
        return accepted.where(F.col("command").isin(*commands))

    def created(table: str, **renamed: str) -> DataFrame:
        rows = of(*[command for command, name in CREATES.items() if name == table]).where("new_id is not null")
        names = {new: F.col(old) for new, old in renamed.items()}
        return rows.withColumns({key_column(table): F.col("new_id"), **names})

    adds = F.col("restrict_all") == 1
    opted = of("restrict_access").where("restricted_employee_id is null").withColumn("allow_access", F.when(adds, 0).otherwise(1))
    settings = _newest(of("update_access_setting").unionByName(opted), "employee_id")
    versions = created("resource_versions", created_by="employee_id")
    # Versions are numbered on from the document's highest number.
    tops = tables.resource_versions.join(versions, "resource_id", "left_semi").groupBy("resource_id").agg(
        F.max("version_number").alias("_top"))
    in_order = Window.partitionBy("resource_id").orderBy("request_id")
    numbered = versions.join(tops, "resource_id", "left").withColumn(
        "version_number", F.coalesce("_top", F.lit(0)) + F.row_number().over(in_order))
    renamed = _newest(of("update_category").where("total > 0"), "category_id")

    # Grants end by a revocation or with their document, restrictions one by one or all of a pair at once.
    new_grants = created("resource_access", is_manager_granted="flag_value")
    held = ["access_id", "resource_id", "employee_id", "granted_by"]
    grants = tables.resource_access.select(*held, F.lit(None).cast("long").alias("granted_request_id")).unionByName(
        new_grants.select(*held, F.col("request_id").alias("granted_request_id")))
    removed = of("remove_resource").select("resource_id", F.col("request_id").alias("_removed"))
    revoked = of("revoke_resource_access", "revoke_granted_access").select("access_id", F.col("request_id").alias("_revoked"))
    since = F.coalesce("granted_request_id", F.lit(-1))
    history = grants.join(revoked, "access_id", "left").join(removed, "resource_id", "left").select(
        *held, "granted_request_id", F.least("_revoked", F.when(F.col("_removed") > since, F.col("_removed"))).alias("ended_request_id"))

    new_restrictions = created("access_restrictions")
    pair = ["employee_id", "restricted_employee_id"]
    lifted = of("restrict_access").where(F.col("restricted_employee_id").isNotNull() & ~F.coalesce(adds, F.lit(False)))
    restrictions = tables.access_restrictions.select("restriction_id", *pair, F.lit(None).cast("long").alias("_since")).unionByName(
        new_restrictions.select("restriction_id", *pair, F.col("request_id").alias("_since")))
    last_lift = lifted.groupBy(*pair).agg(F.max("request_id").alias("_lifted"))
    lifted_rows = restrictions.join(last_lift, pair).where(F.coalesce(F.col("_lifted") > F.col("_since"), F.lit(True)))

    changes = {
        "departments": TableChange(inserts("departments", created("departments"))),
        "employees": TableChange(
            inserts("employees", created("employees").drop("allow_access")),
            updates("employees", settings, "allow_access"),
            of("remove_employee").select("employee_id")),
        "resources": TableChange(
            inserts("resources", created("resources")),
            updates("resources", _newest(versions, "resource_id"), "title"),
            of("remove_resource").select("resource_id")),
        "resource_access": TableChange(
            inserts("resource_access", new_grants), None, history.where("ended_request_id is not null").select("access_id")),
        "access_restrictions": TableChange(
            inserts("access_restrictions", new_restrictions), None,
            of("remove_access_restriction").select("restriction_id").unionByName(lifted_rows.select("restriction_id"))),
        "resource_versions": TableChange(inserts("resource_versions", numbered)),
        "resource_categories": TableChange(
            inserts("resource_categories", created("resource_categories")),
            updates("resource_categories", renamed, "name", "description"),
            of("delete_category").where("total > 0").select("category_id")),
        "resource_category_mapping": TableChange(
            inserts("resource_category_mapping", created("resource_category_mapping", assigned_by="employee_id")), None,
            of("remove_resource_category").select("mapping_id")),
        "tags": TableChange(inserts("tags", created("tags"))),
        "resource_tags": TableChange(inserts("resource_tags", created("resource_tags", assigned_by="employee_id"))),
        "resource_comments": TableChange(
            inserts("resource_comments", created("resource_comments")),
            updates("resource_comments", _newest(of("update_comment"), "comment_id"), "comment_text")),
        "resource_files": TableChange(inserts("resource_files", created("resource_files", uploaded_by="employee_id"))),
    }
    return changes, history


def feed_audit_rows(decided: DataFrame, versions: DataFrame) -> DataFrame:
    """One audit entry per accepted request of the twenty-two logged commands; ``versions`` are the new ones."""
    numbers = versions.select(F.col("version_id").alias("new_id"), F.lit("create_resource_version").alias("command"),
                              F.col("version_number").alias("_vnum"))
    ok = decided.where("error_code is null").join(numbers, ["command", "new_id"], "left")
    c = F.col
    spec = {
        # command: (action_type, entity_type, entity_id, performed_by, details)
        "add_department": ("add", "department", c("new_id"), None, text("added new department: ", c("name"))),
        "add_child_department": ("add", "department", c("new_id"), None,
                                 text("added child department: ", c("name"), " to parent ", c("parent_id"))),
        "add_employee": ("add", "employee", c("new_id"), None,
                         text("added new employee: ", c("first_name"), " ", c("last_name"))),
        "remove_employee": ("delete", "employee", c("employee_id"), None, F.lit("employee removed")),
        "update_access_setting": ("update", "employee", c("employee_id"), None,
                                  text("access setting updated to: ", c("allow_access"))),
        "create_category": ("create", "category", c("new_id"), None, text("created new category: ", c("name"))),
        "update_category": ("update", "category", c("category_id"), None, F.lit("category updated")),
        "delete_category": ("delete", "category", c("category_id"), None, F.lit("category deleted")),
        "add_resource": ("add", "resource", c("new_id"), c("owner_id"), text("added new resource: ", c("title"))),
        "remove_resource": ("delete", "resource", c("resource_id"), c("employee_id"), F.lit("resource removed")),
        "grant_resource_access": ("grant", "access", c("new_id"), c("granted_by"),
                                  text("access granted to resource ", c("resource_id"), " for employee ", c("employee_id"))),
        "revoke_resource_access": ("revoke", "access", c("access_id"), c("requested_by"), F.lit("access revoked")),
        "add_access_restriction": ("add", "restriction", c("new_id"), c("employee_id"),
                                   text("added restriction for employee ", c("restricted_employee_id"))),
        "remove_access_restriction": ("remove", "restriction", c("restriction_id"), c("requested_by"),
                                      F.lit("access restriction removed")),
        "create_resource_version": ("version", "resource", c("resource_id"), c("employee_id"),
                                    text("created new version ", c("_vnum"))),
        "add_resource_category": ("add", "category", c("category_id"), c("employee_id"),
                                  text("added category to resource ", c("resource_id"))),
        "remove_resource_category": ("remove", "category", c("v.b"), c("employee_id"),
                                     text("removed category from resource ", c("v.a"))),
        "add_comment": ("add", "comment", c("new_id"), c("employee_id"),
                        text("added comment to resource ", c("resource_id"))),
        "update_comment": ("update", "comment", c("comment_id"), c("employee_id"), F.lit("comment updated")),
        "add_tag_to_resource": ("add", "tag", c("tag_id"), c("employee_id"),
                                text("added tag to resource ", c("resource_id"))),
        "create_tag": ("create", "tag", c("new_id"), None, text("created new tag: ", c("name"))),
        "attach_file": ("attach", "file", c("new_id"), c("employee_id"),
                        text("attached file to resource ", c("resource_id"))),
    }

    def pick(i):
        expr = None
        for cmd, values in spec.items():
            v = values[i]
            v = F.lit(v) if isinstance(v, str) else (F.lit(None) if v is None else v)
            expr = F.when(c("command") == cmd, v) if expr is None else expr.when(c("command") == cmd, v)
        return expr

    return ok.where(c("command").isin(*spec)).select(
        "request_id",
        pick(0).alias("action_type"),
        pick(1).alias("entity_type"),
        pick(2).cast("long").alias("entity_id"),
        pick(3).cast("long").alias("performed_by"),
        "requested_at",
        pick(4).alias("details"),
    )


# --- the job ------------------------------------------------------------------


def apply_command_requests_job(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Apply the feed stored under ``source`` and save the results under ``target``; return the outcomes.

    Writes ``changes`` (new, changed and deleted rows per table), ``outcomes``,
    ``quarantine`` and ``audit``, and then the new version of every changed table
    to ``target/tables``.  Everything decided is saved before the tables are touched,
    and merging it twice changes nothing more, so a job that was stopped goes on where
    it was and no request takes effect twice.
    """
    if not exists(spark, os.path.join(target, "decided")):
        tables = load_tables(spark, source)
        result = apply_feed(tables, load_requests(spark, source, normalize=False))
        write_table(result.outcomes, os.path.join(target, "outcomes"))
        write_table(result.quarantined, os.path.join(target, "quarantine"))
        write_table(result.audit, os.path.join(target, "audit"))
        save_changes(tables, result.changes | {"logs": TableChange(inserted=result.audit)}, os.path.join(target, "changes"))
        mark(spark, os.path.join(target, "decided"))
    if not exists(spark, os.path.join(target, "merged")):
        merge_changes(load_tables(spark, source), os.path.join(target, "changes"), os.path.join(target, "tables"))
        mark(spark, os.path.join(target, "merged"))
    return spark.read.parquet(os.path.join(target, "outcomes"))


def feed_outcome_summary(outcomes: DataFrame) -> DataFrame:
    """Requests per command, status and error code of an applied feed, for operations dashboards."""
    return outcomes.groupBy("command", "status", "error_code").agg(
        F.count(F.lit(1)).alias("requests")
    )


def write_deduplicated_links(tables: GovernanceTables, target: str) -> None:
    """Write the four link tables keeping only the earliest row of each repeated pair."""
    for table, df in deduplicated_links(tables).items():
        df.write.mode("overwrite").parquet(os.path.join(target, f"{table}.parquet"))
