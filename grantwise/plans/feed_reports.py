"""What an applied command feed means for others: downstream copies of the tables, and owners of documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantwise.operators.changes import net_change, union_all
from grantwise.plans.decisions import CREATES
from grantwise.plans.replay import FeedResult
from grantwise.sources.schemas import key_column
from grantwise.sources.tables import GovernanceTables

#: Commands by which others act on a document, with the column that tells who did.
ACTORS = {
    "grant_resource_access": "granted_by",
    "revoke_resource_access": "requested_by",
    "revoke_granted_access": "requested_by",
    **dict.fromkeys(
        ("create_resource_version", "add_resource_category", "remove_resource_category", "add_tag_to_resource", "add_comment",
         "update_comment", "attach_file"),
        "employee_id",
    ),
}


def feed_changes_by_row(tables: GovernanceTables, result: FeedResult) -> DataFrame:
    """One row per stored row that the feed leaves inserted, updated or deleted, the audit log apart.

    Returns table_name, row_id (NULL for a row that the feed created),
    created_request_id (the request that did), change, and for updates the names of
    the columns whose values differ.  Changes that cancel out give no row.
    """
    parts = []
    for name, change in result.changes.items():
        given, key = tables[name], key_column(name)
        written, deleted = net_change(given, name, change)
        creators = result.decided.where(F.col("command").isin(*[c for c, table in CREATES.items() if table == name])).select(
            F.col("new_id").alias(key), F.col("request_id").alias("created_request_id")).where(F.col(key).isNotNull())
        parts.append(written.join(creators, key).select(
            F.lit(name).alias("table_name"), F.lit(None).cast("long").alias("row_id"), "created_request_id",
            F.lit("inserted").alias("change"), F.lit(None).cast("array<string>").alias("changed_columns")))
        if change.updated is not None:
            columns = sorted(set(given.columns) - {key})
            old = given.select(key, F.struct(*columns).alias("_old"))
            differing = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col("_old")[c]), c) for c in columns]))
            parts.append(written.join(old, key).withColumn("changed_columns", differing).where(F.size("changed_columns") > 0).select(
                F.lit(name).alias("table_name"), F.col(key).alias("row_id"), F.lit(None).cast("long").alias("created_request_id"),
                F.lit("updated").alias("change"), "changed_columns"))
        if change.deleted is not None:
            parts.append(deleted.select(
                F.lit(name).alias("table_name"), F.col(key).alias("row_id"), F.lit(None).cast("long").alias("created_request_id"),
                F.lit("deleted").alias("change"), F.lit(None).cast("array<string>").alias("changed_columns")))
    return union_all(parts)


def notify_document_owners(tables: GovernanceTables, result: FeedResult) -> DataFrame:
    """What others did to each owner's documents: one row per accepted request that the owner did not make.

    Returns request_id, owner_id (who is told), resource_id, command, performed_by and
    requested_at.  Requests that name a grant, category link or comment are about its
    document, also if that is removed later.
    """
    done = result.decided.where("error_code is null").where(F.col("command").isin(*ACTORS))
    actor = F.coalesce(*[F.when(F.col("command") == command, F.col(column)) for command, column in ACTORS.items()])
    by_comment = F.when(F.col("command") == "update_comment", F.col("v.b"))
    by_link = F.when(F.col("command").isin("revoke_resource_access", "revoke_granted_access", "remove_resource_category"), F.col("v.a"))
    about = done.select(
        "request_id", F.coalesce(by_comment, by_link, "resource_id").alias("resource_id"), "command",
        actor.alias("performed_by"), "requested_at",
    )
    owners = tables.resources.unionByName(result.changes["resources"].inserted).select("resource_id", "owner_id")
    return about.join(owners, "resource_id").where(~F.col("performed_by").eqNullSafe(F.col("owner_id"))).select(
        "request_id", "owner_id", "resource_id", "command", "performed_by", "requested_at"
    )
