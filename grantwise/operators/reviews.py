"""Worklists for access reviews and clean-ups, and the published document catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantwise.operators.checks import department_managers
from grantwise.sources.tables import GovernanceTables

# Columns that keep a row from being removed, by kind of entity.
BLOCKING_COLUMNS = {
    "employee": [
        ("departments", "manager_id"),
        ("resources", "owner_id"),
        ("resource_access", "employee_id"),
        ("resource_access", "granted_by"),
        ("access_restrictions", "employee_id"),
        ("access_restrictions", "restricted_employee_id"),
        ("resource_versions", "created_by"),
        ("resource_category_mapping", "assigned_by"),
        ("resource_tags", "assigned_by"),
        ("resource_comments", "employee_id"),
    ],
    "resource": [
        ("resource_versions", "resource_id"),
        ("resource_category_mapping", "resource_id"),
        ("resource_tags", "resource_id"),
        ("resource_comments", "resource_id"),
    ],
    "category": [("resource_category_mapping", "category_id")],
}
# Where an entity lives, and the command and parameter that ask to remove it.
REMOVALS = {
    "employee": ("employees", "employee_id", "remove_employee"),
    "resource": ("resources", "resource_id", "remove_resource"),
    "category": ("resource_categories", "category_id", "delete_category"),
}


def access_review_queue(
    resource_access: DataFrame,
    employees: DataFrame,
    access_restrictions: DataFrame,
    resources: DataFrame,
    departments: DataFrame,
) -> DataFrame:
    """Grants whose holder refuses all grants or this grantor's, with the grantor's current role."""
    refused = access_restrictions.select(
        "employee_id", F.col("restricted_employee_id").alias("granted_by"), F.lit(True).alias("restricted_grantor")
    ).distinct()
    opted_out = employees.where("allow_access = 0").select("employee_id", F.lit(True).alias("opted_out"))
    listed = (
        resource_access.join(opted_out, "employee_id", "left")
        .join(refused, ["employee_id", "granted_by"], "left")
        .where("opted_out or restricted_grantor")
    )
    role = (
        F.when(F.col("dept_manager_id") == F.col("granted_by"), "manager")
        .when(F.col("owner_id") == F.col("granted_by"), "owner")
        .otherwise("none")
    )
    return (
        listed.join(department_managers(employees, departments), "employee_id", "left")
        .join(resources.select("resource_id", "owner_id"), "resource_id", "left")
        .select(
            "access_id",
            "resource_id",
            "employee_id",
            "granted_by",
            "granted_at",
            F.coalesce("opted_out", F.lit(False)).alias("opted_out"),
            F.coalesce("restricted_grantor", F.lit(False)).alias("restricted_grantor"),
            role.alias("grantor_role"),
        )
    )


def access_peer_comparison(
    employees: DataFrame, departments: DataFrame, resources: DataFrame, resource_access: DataFrame
) -> DataFrame:
    """For each employee and document with access, how many department colleagues have it too.

    Owning a document or holding a grant on it is access; the employee counts as a colleague.
    """
    people = employees.select("employee_id", "department_id").join(
        departments.select("department_id"), "department_id", "left_semi"
    )
    members = people.groupBy("department_id").agg(F.count(F.lit(1)).alias("department_members"))
    held = (
        resource_access.select("employee_id", "resource_id")
        .unionByName(resources.select(F.col("owner_id").alias("employee_id"), "resource_id"))
        .distinct()
        .join(people, "employee_id")
    )
    usual = held.groupBy("department_id", "resource_id").agg(F.count(F.lit(1)).alias("members_with_access"))
    return (
        held.join(usual, ["department_id", "resource_id"])
        .join(members, "department_id")
        .select("employee_id", "resource_id", "department_id", "department_members", "members_with_access")
    )


def removal_blockers(tables: GovernanceTables, requests: DataFrame) -> DataFrame:
    """Stored rows that hold an id which requests ask to remove, counted per table and column."""
    parts = []
    for entity, (home, key, command) in REMOVALS.items():
        asked = requests.where(F.col("command") == command).select(F.col(key).alias("entity_id")).distinct()
        known = asked.join(tables[home].select(F.col(key).alias("entity_id")), "entity_id", "left_semi")
        for table, column in BLOCKING_COLUMNS[entity]:
            parts.append(
                tables[table]
                .select(F.col(column).alias("entity_id"))
                .join(known, "entity_id", "left_semi")
                .groupBy("entity_id")
                .agg(F.count(F.lit(1)).alias("blocking_rows"))
                .select(
                    F.lit(entity).alias("entity_type"),
                    "entity_id",
                    F.lit(table).alias("table_name"),
                    F.lit(column).alias("column_name"),
                    "blocking_rows",
                )
            )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def document_catalog(tables: GovernanceTables) -> DataFrame:
    """One complete record per document: owner, latest version, categories, tags, comments and readers.

    Every many-rows side is reduced to one row per document before it is joined.
    """
    owners = tables.employees.join(
        tables.departments.select("department_id", F.col("name").alias("owner_department")), "department_id", "left"
    ).select(
        F.col("employee_id").alias("owner_id"),
        F.concat("first_name", F.lit(" "), "last_name").alias("owner_name"),
        "owner_department",
    )
    latest = tables.resource_versions.groupBy("resource_id").agg(
        F.max_by(F.struct("version_number", "content"), F.struct("version_number", "version_id")).alias("latest")
    )

    def names(links: DataFrame, named: DataFrame, key: str, out: str) -> DataFrame:
        return links.join(named.select(key, "name"), key).groupBy("resource_id").agg(
            F.sort_array(F.collect_set("name")).alias(out)
        )

    comments = tables.resource_comments.groupBy("resource_id").agg(F.count(F.lit(1)).alias("comment_count"))
    readers = (
        tables.resource_access.select("resource_id", "employee_id")
        .unionByName(tables.resources.select("resource_id", F.col("owner_id").alias("employee_id")))
        .distinct()
        .groupBy("resource_id")
        .agg(F.count("employee_id").alias("reader_count"))
    )
    none = F.array().cast("array<string>")
    return (
        tables.resources.join(owners, "owner_id", "left")
        .join(latest, "resource_id", "left")
        .join(names(tables.resource_category_mapping, tables.resource_categories, "category_id", "categories"), "resource_id", "left")
        .join(names(tables.resource_tags, tables.tags, "tag_id", "tags"), "resource_id", "left")
        .join(comments, "resource_id", "left")
        .join(readers, "resource_id", "left")
        .select(
            "resource_id",
            "title",
            "created_at",
            "owner_name",
            "owner_department",
            "latest.version_number",
            "latest.content",
            F.coalesce("categories", none).alias("categories"),
            F.coalesce("tags", none).alias("tags"),
            F.coalesce("comment_count", F.lit(0)).cast("long").alias("comment_count"),
            F.coalesce("reader_count", F.lit(0)).cast("long").alias("reader_count"),
        )
    )


def route_grant_requests(tables: GovernanceTables, requests: DataFrame) -> DataFrame:
    """Whom to ask for a document: per requested document and employee, who could grant it now, or what blocks it.

    Returns resource_id, employee_id, blocked_by (-20007: the employee refuses all grants,
    -20009: holds one already), manager_id and owner_id.  The owner cannot help an
    employee who refuses the owner's grants, unless the owner is the manager too.
    """
    asked = requests.where(F.col("command") == "grant_resource_access").select("resource_id", "employee_id").distinct()
    people = tables.employees.join(tables.departments.select("department_id", "manager_id"), "department_id", "left")
    known = asked.join(people.select("employee_id", "allow_access", "manager_id"), "employee_id").join(
        tables.resources.select("resource_id", "owner_id"), "resource_id")
    held = tables.resource_access.join(asked, ["resource_id", "employee_id"], "left_semi").select("resource_id", "employee_id").distinct()
    refused = tables.access_restrictions.select("employee_id", F.col("restricted_employee_id").alias("owner_id")).join(
        known, ["employee_id", "owner_id"], "left_semi").distinct()
    exists = tables.employees.select("employee_id")
    judged = (
        known.join(held.withColumn("_held", F.lit(True)), ["resource_id", "employee_id"], "left")
        .join(refused.withColumn("_refused", F.lit(True)), ["employee_id", "owner_id"], "left")
        .join(exists.select(F.col("employee_id").alias("manager_id"), F.lit(True).alias("_manager")), "manager_id", "left")
        .join(exists.select(F.col("employee_id").alias("owner_id"), F.lit(True).alias("_owner")), "owner_id", "left")
    )
    blocked = F.when(F.col("allow_access") == 0, "-20007").when(F.col("_held"), "-20009")
    may_own = F.col("_refused").isNull() | F.coalesce(F.col("owner_id") == F.col("manager_id"), F.lit(False))
    return judged.withColumn("blocked_by", blocked).select(
        "resource_id", "employee_id", "blocked_by",
        F.when(F.col("blocked_by").isNull() & F.col("_manager"), F.col("manager_id")).alias("manager_id"),
        F.when(F.col("blocked_by").isNull() & F.col("_owner") & may_own, F.col("owner_id")).alias("owner_id"),
    )
