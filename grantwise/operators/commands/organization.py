"""Departments, employees and documents: creation and removal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantwise.functions.columns import too_long
from grantwise.operators.changes import TableChange, inserts
from grantwise.operators.commands.common import (
    CommandResult,
    accepted,
    audit_rows,
    batch,
    finish,
    first_failure,
    first_passing,
    key_flag,
    lookup,
    outcomes,
    settle,
    text,
    with_new_ids,
)
from grantwise.sources.tables import GovernanceTables


def _insert_departments(tables, decided: DataFrame, details) -> CommandResult:
    decided = with_new_ids(decided, tables.departments, "department_id")
    audit = audit_rows(decided, "add", "department", F.col("department_id"), None, details)
    return finish(
        tables,
        outcomes(decided, F.col("department_id")),
        {"departments": TableChange(inserts("departments", accepted(decided)))},
        audit,
    )


def add_department(tables: GovernanceTables, requests: DataFrame) -> CommandResult:
    """Create root departments.

    Checks: name missing (NOT_NULL) or over 100 characters (TOO_LONG).  The
    manager id is not validated.
    """
    r = batch(requests, "add_department").select("request_id", "requested_at", "name", "manager_id")
    decided = r.withColumn("parent_id", F.lit(None).cast("long")).withColumn(
        "error_code",
        first_failure((F.col("name").isNull(), "NOT_NULL"), (too_long("name", 100), "TOO_LONG")),
    )
    return _insert_departments(tables, decided, text("added new department: ", F.col("name")))


def add_child_department(tables: GovernanceTables, requests: DataFrame) -> CommandResult:
    """Create departments under an existing parent.

    Parents are looked up in the given table only.  Checks: unknown parent
    (-20014); name missing (NOT_NULL) or over 100 characters (TOO_LONG).
    """
    r = batch(requests, "add_child_department").select(
        "request_id", "requested_at", "name", "manager_id", "parent_id"
    )
    r = key_flag(r, tables.departments, "parent_id", "department_id", "_parent_ok")
    decided = r.withColumn(
        "error_code",
        first_failure(
            (~F.col("_parent_ok"), "-20014"),
            (F.col("name").isNull(), "NOT_NULL"),
            (too_long("name", 100), "TOO_LONG"),
        ),
    )
    return _insert_departments(
        tables, decided,
        text("added child department: ", F.col("name"), " to parent ", F.col("parent_id")),
    )


def add_employee(tables: GovernanceTables, requests: DataFrame) -> CommandResult:
    """Create employees in existing departments, allowing grants.

    Checks: unknown department (-20001); a name part missing (NOT_NULL) or
    over 50 characters (TOO_LONG).  Names are stored exactly as given.
    """
    r = batch(requests, "add_employee").select(
        "request_id", "requested_at", "first_name", "last_name", "department_id"
    )
    r = key_flag(r, tables.departments, "department_id", "department_id", "_dept_ok")
    decided = r.withColumn(
        "error_code",
        first_failure(
            (~F.col("_dept_ok"), "-20001"),
            (F.col("first_name").isNull() | F.col("last_name").isNull(), "NOT_NULL"),
            (too_long("first_name", 50) | too_long("last_name", 50), "TOO_LONG"),
        ),
    )
    decided = with_new_ids(decided, tables.employees, "employee_id")
    audit = audit_rows(decided, "add", "employee", F.col("employee_id"), None,
                       text("added new employee: ", F.col("first_name"), " ", F.col("last_name")))
    return finish(
        tables,
        outcomes(decided, F.col("employee_id")),
        {"employees": TableChange(inserts("employees", accepted(decided)))},
        audit,
    )


# Columns that reference an employee and block the employee's removal.
EMPLOYEE_REFERENCES: tuple[tuple[str, str], ...] = (
    ("resources", "owner_id"),
    ("resource_access", "employee_id"),
    ("resource_access", "granted_by"),
    ("access_restrictions", "employee_id"),
    ("access_restrictions", "restricted_employee_id"),
    ("resource_versions", "created_by"),
    ("resource_category_mapping", "assigned_by"),
    ("resource_tags", "assigned_by"),
    ("resource_comments", "employee_id"),
)


def _referenced(keys: DataFrame, key: str, sources, out: str) -> DataFrame:
    """Add never-NULL ``out``: ``keys[key]`` appears in any of ``sources`` (DataFrame, column)."""
    asked = keys.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    hits = None
    for df, col in sources:
        part = df.select(F.col(col).alias("_k")).join(asked, "_k", "left_semi")
        hits = part if hits is None else hits.unionByName(part)
    found = hits.distinct().withColumn("_hit", F.lit(True))
    return (
        keys.join(found, F.col(key) == F.col("_k"), "left")
        .withColumn(out, F.coalesce(F.col("_hit"), F.lit(False)))
        .drop("_k", "_hit")
    )


def remove_employee(tables: GovernanceTables, requests: DataFrame) -> CommandResult:
    """Remove employees who manage nothing and are referenced nowhere.

    Checks: unknown or already removed employee (-20002); manages a
    department (-20003); still referenced by documents, grants,
    restrictions, versions, links or comments (CHILD_EXISTS).
    """
    r = batch(requests, "remove_employee").select("request_id", "requested_at", "employee_id")
    r = key_flag(r, tables.employees, "employee_id", "employee_id", "_found")
    r = key_flag(r, tables.departments, "employee_id", "manager_id", "_manages")
    r = _referenced(r, "employee_id", [(tables[t], c) for t, c in EMPLOYEE_REFERENCES], "_cited")
    static = first_failure((F.col("_manages"), "-20003"), (F.col("_cited"), "CHILD_EXISTS"))
    r = r.withColumn("_static", static)
    winner = first_passing(F.col("_found") & F.col("_static").isNull(), "employee_id")
    decided = r.withColumn("_winner", winner).withColumn(
        "error_code",
        F.when(~F.col("_found") | (F.col("request_id") > F.col("_winner")), F.lit("-20002"))
        .otherwise(F.col("_static")),
    )
    decided = settle(decided)
    gone = accepted(decided).select("employee_id")
    audit = audit_rows(decided, "delete", "employee", F.col("employee_id"), None, F.lit("employee removed"))
    return finish(
        tables,
        outcomes(decided, F.col("employee_id")),
        {"employees": TableChange(deleted=gone)},
        audit,
    )


def add_resource(tables: GovernanceTables, requests: DataFrame) -> CommandResult:
    """Create documents for existing owners, without an initial version.

    Checks: unknown owner (-20002); title missing (NOT_NULL) or over 255
    characters (TOO_LONG).
    """
    r = batch(requests, "add_resource").select("request_id", "requested_at", "title", "owner_id")
    r = key_flag(r, tables.employees, "owner_id", "employee_id", "_owner_ok")
    decided = r.withColumn(
        "error_code",
        first_failure(
            (~F.col("_owner_ok"), "-20002"),
            (F.col("title").isNull(), "NOT_NULL"),
            (too_long("title", 255), "TOO_LONG"),
        ),
    )
    decided = with_new_ids(decided, tables.resources, "resource_id")
    audit = audit_rows(decided, "add", "resource", F.col("resource_id"), F.col("owner_id"),
                       text("added new resource: ", F.col("title")))
    return finish(
        tables,
        outcomes(decided, F.col("resource_id")),
        {"resources": TableChange(inserts("resources", accepted(decided)))},
        audit,
    )


# Tables whose rows block a document's removal; grants are deleted with it.
RESOURCE_CHILDREN: tuple[str, ...] = (
    "resource_versions",
    "resource_category_mapping",
    "resource_tags",
    "resource_comments",
)


def remove_resource(tables: GovernanceTables, requests: DataFrame) -> CommandResult:
    """Remove documents at their owners' request, deleting their grants too.

    Checks: unknown or already removed document (-20004); requester NULL or
    not the owner (-20005); versions, category or tag links or comments
    exist (CHILD_EXISTS).
    """
    r = batch(requests, "remove_resource").select("request_id", "requested_at", "resource_id", "employee_id")
    r = lookup(r, tables.resources, "resource_id", "resource_id",
               {"resource_id": "_res", "owner_id": "_owner"})
    r = _referenced(r, "resource_id", [(tables[t], "resource_id") for t in RESOURCE_CHILDREN], "_cited")
    static = first_failure(
        (F.col("employee_id").isNull() | (F.col("employee_id") != F.col("_owner")), "-20005"),
        (F.col("_cited"), "CHILD_EXISTS"),
    )
    r = r.withColumn("_static", static)
    winner = first_passing(F.col("_res").isNotNull() & F.col("_static").isNull(), "resource_id")
    decided = r.withColumn("_winner", winner).withColumn(
        "error_code",
        F.when(F.col("_res").isNull() | (F.col("request_id") > F.col("_winner")), F.lit("-20004"))
        .otherwise(F.col("_static")),
    )
    decided = settle(decided)
    gone = accepted(decided).select("resource_id")
    audit = audit_rows(decided, "delete", "resource", F.col("resource_id"), F.col("employee_id"),
                       F.lit("resource removed"))
    return finish(
        tables,
        outcomes(decided, F.col("resource_id")),
        {
            "resource_access": TableChange(
                deleted=tables.resource_access.join(gone, "resource_id", "left_semi").select("access_id")),
            "resources": TableChange(deleted=gone),
        },
        audit,
    )
