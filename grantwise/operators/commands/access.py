"""Grant, revoke and restriction commands, and the employees' opt-out flag."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantwise.operators.checks import department_managers
from grantwise.operators.changes import TableChange, inserts, updates
from grantwise.operators.commands.common import (
    CommandResult,
    accepted,
    audit_rows,
    batch,
    finish,
    first_failure,
    first_passing,
    key_flag,
    last_accepted,
    lookup,
    outcomes,
    pair_flag,
    settle,
    text,
    with_new_ids,
)
from grantwise.sources.tables import GovernanceTables


def _grantee_context(keys: DataFrame, tables: GovernanceTables, col: str) -> DataFrame:
    """Existence, opt-out flag and own-department manager of the employee in ``col``."""
    people = department_managers(tables.employees, tables.departments).join(
        tables.employees.select("employee_id", "allow_access"), "employee_id"
    )
    return lookup(
        keys,
        people,
        col,
        "employee_id",
        {"employee_id": "_emp_found", "allow_access": "_allow", "dept_manager_id": "_mgr"},
    )


def grant_resource_access(tables: GovernanceTables, requests: DataFrame) -> CommandResult:
    """Grant documents to employees under the owner, manager, opt-out and restriction rules.

    Checks in order: unknown document (-20004); unknown owner, grantee or
    grantor (-20002); grantor neither the stored owner nor the manager of the
    grantee's department (-20006); grantee opted out (-20007); grantee
    restricted a non-manager grantor (-20008); the pair already granted,
    before or earlier in the batch (-20009).
    """
    r = batch(requests, "grant_resource_access").select(
        "request_id", "requested_at", "resource_id", "owner_id", "employee_id", "granted_by"
    )
    r = lookup(r, tables.resources, "resource_id", "resource_id",
               {"resource_id": "_res_found", "owner_id": "_stored_owner"})
    r = key_flag(r, tables.employees, "owner_id", "employee_id", "_owner_ok")
    r = key_flag(r, tables.employees, "granted_by", "employee_id", "_grantor_ok")
    r = _grantee_context(r, tables, "employee_id")
    r = pair_flag(r, tables.access_restrictions, ("employee_id", "granted_by"),
                  ("employee_id", "restricted_employee_id"), "_restricted")
    r = pair_flag(r, tables.resource_access, ("resource_id", "employee_id"),
                  ("resource_id", "employee_id"), "_held")
    is_manager = F.coalesce(F.col("_mgr") == F.col("granted_by"), F.lit(False))
    is_owner = F.coalesce(F.col("_stored_owner") == F.col("granted_by"), F.lit(False))
    static = first_failure(
        (F.col("_res_found").isNull(), "-20004"),
        (~F.col("_owner_ok") | F.col("_emp_found").isNull() | ~F.col("_grantor_ok"), "-20002"),
        (~is_owner & ~is_manager, "-20006"),
        (F.col("_allow") == 0, "-20007"),
        (~is_manager & F.col("_restricted"), "-20008"),
    )
    r = r.withColumn("_static", static).withColumn("_is_manager", is_manager)
    winner = first_passing(F.col("_static").isNull() & ~F.col("_held"), "resource_id", "employee_id")
    r = r.withColumn("_winner", winner).withColumn(
        "error_code",
        F.when(F.col("_static").isNotNull(), F.col("_static"))
        .when(F.col("_held") | (F.col("request_id") != F.col("_winner")), F.lit("-20009")),
    )
    r = r.withColumn("is_manager_granted", F.col("_is_manager").cast("int"))
    decided = with_new_ids(r, tables.resource_access, "access_id")
    audit = audit_rows(
        decided, "grant", "access", F.col("access_id"), F.col("granted_by"),
        text("access granted to resource ", F.col("resource_id"), " for employee ", F.col("employee_id")),
    )
    return finish(
        tables,
        outcomes(decided, F.col("access_id")),
        {"resource_access": TableChange(inserts("resource_access", accepted(decided)))},
        audit,
    )


def _revocations(tables: GovernanceTables, requests: DataFrame, command: str) -> DataFrame:
    r = batch(requests, command).select("request_id", "requested_at", "access_id", "requested_by")
    r = lookup(r, tables.resource_access, "access_id", "access_id",
               {"access_id": "_found", "resource_id": "_g_res", "employee_id": "_g_emp",
                "granted_by": "_g_by", "is_manager_granted": "_g_flag"})
    mgr = department_managers(tables.employees, tables.departments)
    return lookup(r, mgr, "_g_emp", "employee_id", {"dept_manager_id": "_mgr"})


def _decide_once(r: DataFrame, key: str, not_found: str, static) -> DataFrame:
    """First wins per ``key``: later requests find the row already gone."""
    r = r.withColumn("_static", static)
    winner = first_passing(F.col("_found").isNotNull() & F.col("_static").isNull(), key)
    return r.withColumn("_winner", winner).withColumn(
        "error_code",
        F.when(F.col("_found").isNull(), F.lit(not_found))
        .when(F.col("request_id") > F.col("_winner"), F.lit(not_found))
        .otherwise(F.col("_static")),
    )


def revoke_resource_access(tables: GovernanceTables, requests: DataFrame) -> CommandResult:
    """Revoke grants at the request of the grantor, the grantee or the grantee's manager.

    Checks: grant gone (NOT_FOUND); requester NULL or none of manager,
    grantor and grantee (-20010); manager-granted and requester not the
    manager (-20011).
    """
    r = _revocations(tables, requests, "revoke_resource_access")
    by = F.col("requested_by")
    is_manager = F.coalesce(F.col("_mgr") == by, F.lit(False))
    static = first_failure(
        (by.isNull() | (~is_manager & (by != F.col("_g_by")) & (by != F.col("_g_emp"))), "-20010"),
        ((F.col("_g_flag") == 1) & ~is_manager, "-20011"),
    )
    decided = settle(_decide_once(r, "access_id", "NOT_FOUND", static))
    gone = accepted(decided).select("access_id")
    audit = audit_rows(decided, "revoke", "access", F.col("access_id"), by, F.lit("access revoked"))
    return finish(
        tables,
        outcomes(decided, F.col("access_id")),
        {"resource_access": TableChange(deleted=gone)},
        audit,
    )


def revoke_granted_access(tables: GovernanceTables, requests: DataFrame) -> CommandResult:
    """Revoke grants at the request of the document owner, the grantee or the grantee's manager.

    Checks: grant gone (-20033); requester NULL or none of owner, manager
    and grantee (-20034); manager-granted and requester not the current
    manager (-20035).  Not audited.
    """
    r = _revocations(tables, requests, "revoke_granted_access")
    r = lookup(r, tables.resources, "_g_res", "resource_id", {"owner_id": "_owner"})
    by = F.col("requested_by")
    is_manager = F.coalesce(F.col("_mgr") == by, F.lit(False))
    is_owner = F.coalesce(F.col("_owner") == by, F.lit(False))
    is_grantee = F.coalesce(F.col("_g_emp") == by, F.lit(False))
    static = first_failure(
        (by.isNull() | (~is_owner & ~is_manager & ~is_grantee), "-20034"),
        ((F.col("_g_flag") == 1) & ~is_manager, "-20035"),
    )
    decided = settle(_decide_once(r, "access_id", "-20033", static))
    gone = accepted(decided).select("access_id")
    return finish(
        tables,
        outcomes(decided, F.col("access_id")),
        {"resource_access": TableChange(deleted=gone)},
        None,
    )


def add_access_restriction(tables: GovernanceTables, requests: DataFrame) -> CommandResult:
    """Record that an employee refuses grants made by a named person.

    Checks: unknown employee, then unknown restricted person (-20002); pair
    already restricted, before or earlier in the batch (-20012).
    """
    r = batch(requests, "add_access_restriction").select(
        "request_id", "requested_at", "employee_id", "restricted_employee_id"
    )
    r = key_flag(r, tables.employees, "employee_id", "employee_id", "_emp_ok")
    r = key_flag(r, tables.employees, "restricted_employee_id", "employee_id", "_target_ok")
    r = pair_flag(r, tables.access_restrictions, ("employee_id", "restricted_employee_id"),
                  ("employee_id", "restricted_employee_id"), "_held")
    static = first_failure((~F.col("_emp_ok") | ~F.col("_target_ok"), "-20002"))
    r = r.withColumn("_static", static)
    winner = first_passing(F.col("_static").isNull() & ~F.col("_held"),
                           "employee_id", "restricted_employee_id")
    r = r.withColumn("_winner", winner).withColumn(
        "error_code",
        F.when(F.col("_static").isNotNull(), F.col("_static"))
        .when(F.col("_held") | (F.col("request_id") != F.col("_winner")), F.lit("-20012")),
    )
    decided = with_new_ids(r, tables.access_restrictions, "restriction_id")
    audit = audit_rows(
        decided, "add", "restriction", F.col("restriction_id"), F.col("employee_id"),
        text("added restriction for employee ", F.col("restricted_employee_id")),
    )
    return finish(
        tables,
        outcomes(decided, F.col("restriction_id")),
        {"access_restrictions": TableChange(inserts("access_restrictions", accepted(decided)))},
        audit,
    )


def remove_access_restriction(tables: GovernanceTables, requests: DataFrame) -> CommandResult:
    """Remove a restriction at the request of the employee who made it.

    Checks: restriction gone (NOT_FOUND); requester NULL or not its
    employee (-20013).
    """
    r = batch(requests, "remove_access_restriction").select(
        "request_id", "requested_at", "restriction_id", "requested_by"
    )
    r = lookup(r, tables.access_restrictions, "restriction_id", "restriction_id",
               {"restriction_id": "_found", "employee_id": "_owner"})
    by = F.col("requested_by")
    static = first_failure((by.isNull() | (by != F.col("_owner")), "-20013"))
    decided = settle(_decide_once(r, "restriction_id", "NOT_FOUND", static))
    gone = accepted(decided).select("restriction_id")
    audit = audit_rows(decided, "remove", "restriction", F.col("restriction_id"), by,
                       F.lit("access restriction removed"))
    return finish(
        tables,
        outcomes(decided, F.col("restriction_id")),
        {"access_restrictions": TableChange(deleted=gone)},
        audit,
    )


def restrict_access(tables: GovernanceTables, requests: DataFrame) -> CommandResult:
    """Opt out of grants from one person (a restriction pair) or from everyone (the flag).

    Checks: unknown employee (-20030); with a target, unknown target
    (-20031) or the target manages the employee's department (-20032), even
    when lifting.  With a target, ``restrict_all = 1`` adds the pair unless
    present and anything else removes every row of it; the last request per
    pair decides.  Without a target the last request per employee sets
    ``allow_access``.  Not audited.
    """
    r = batch(requests, "restrict_access").select(
        "request_id", "requested_at", "employee_id", "restricted_employee_id", "restrict_all"
    )
    r = _grantee_context(r, tables, "employee_id")
    r = key_flag(r, tables.employees, "restricted_employee_id", "employee_id", "_target_ok")
    target = F.col("restricted_employee_id")
    decided = settle(r.withColumn(
        "error_code",
        first_failure(
            (F.col("_emp_found").isNull(), "-20030"),
            (target.isNotNull() & ~F.col("_target_ok"), "-20031"),
            (target.isNotNull() & (F.col("_mgr") == target), "-20032"),
        ),
    ))
    ok = accepted(decided)
    adds = F.coalesce(F.col("restrict_all") == 1, F.lit(False))

    # Flag mode: the last accepted request per employee sets allow_access.
    flags = last_accepted(ok.where(target.isNull()), "employee_id").withColumn("allow_access", F.when(adds, 0).otherwise(1))

    # Pair mode: per pair, the last request decides presence.  Existing rows
    # survive only when no removal happened; a new row comes from the first
    # add after the last removal, unless the pair already stood throughout.
    pair = Window.partitionBy("employee_id", "restricted_employee_id")
    paired = ok.where(target.isNotNull()).withColumn("_adds", adds)
    paired = pair_flag(paired, tables.access_restrictions, ("employee_id", "restricted_employee_id"),
                       ("employee_id", "restricted_employee_id"), "_held")
    paired = (
        paired.withColumn("_last", F.max("request_id").over(pair))
        .withColumn("_last_removal", F.max(F.when(~F.col("_adds"), F.col("request_id"))).over(pair))
        .withColumn(
            "_creator",
            F.min(F.when(F.col("_adds") & (F.col("request_id") > F.coalesce(F.col("_last_removal"), F.lit(-1))),
                         F.col("request_id"))).over(pair),
        )
    )
    summary = paired.where(F.col("request_id") == F.col("_last"))
    cleared = summary.where(F.col("_last_removal").isNotNull()).select(
        "employee_id", "restricted_employee_id"
    )
    creators = paired.where(
        (F.col("request_id") == F.col("_creator"))
        & (F.col("_last_removal").isNotNull() | ~F.col("_held"))
    )
    created = with_new_ids(creators, tables.access_restrictions, "restriction_id")
    ended = tables.access_restrictions.join(cleared, ["employee_id", "restricted_employee_id"], "left_semi")
    return finish(
        tables,
        outcomes(decided, F.col("employee_id")),
        {
            "employees": TableChange(updated=updates("employees", flags, "allow_access")),
            "access_restrictions": TableChange(inserts("access_restrictions", created), None, ended.select("restriction_id")),
        },
        None,
    )


def update_access_setting(tables: GovernanceTables, requests: DataFrame) -> CommandResult:
    """Set employees' ``allow_access`` flag as given; the latest request per employee wins.

    Check: unknown employee (-20002).  Existing grants stay.
    """
    r = batch(requests, "update_access_setting").select(
        "request_id", "requested_at", "employee_id", "allow_access"
    )
    r = key_flag(r, tables.employees, "employee_id", "employee_id", "_emp_ok")
    decided = settle(r.withColumn("error_code", first_failure((~F.col("_emp_ok"), "-20002"))))
    final = updates("employees", last_accepted(accepted(decided), "employee_id"), "allow_access")
    audit = audit_rows(decided, "update", "employee", F.col("employee_id"), None,
                       text("access setting updated to: ", F.col("allow_access")))
    return finish(tables, outcomes(decided, F.col("employee_id")), {"employees": TableChange(updated=final)}, audit)
