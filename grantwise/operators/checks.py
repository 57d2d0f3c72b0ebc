"""Bulk predicates: one never-NULL boolean per input row.

Each check keeps the row count of its input, also where a table repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantwise.functions.columns import flag


def exists_in(
    keys: DataFrame, key: str, table: DataFrame, table_key: str, out: str
) -> DataFrame:
    """Add boolean ``out``: ``keys[key]`` is non-null and found in ``table[table_key]``."""
    found = table.select(F.col(table_key).alias("_found_key"))
    same = F.col(key) == F.col("_found_key")
    # Semi and anti joins keep the row count without a distinct step, so Spark can split hot keys.
    return keys.join(found, same, "left_semi").withColumn(out, F.lit(True)).unionByName(
        keys.join(found, same, "left_anti").withColumn(out, F.lit(False))
    )


def validate_department(requests: DataFrame, departments: DataFrame) -> DataFrame:
    """Whether each request's ``department_id`` names an existing department."""
    return exists_in(
        requests.select("request_id", "department_id"), "department_id",
        departments, "department_id", "is_valid",
    )


def validate_employee(requests: DataFrame, employees: DataFrame) -> DataFrame:
    """Whether each request's ``employee_id`` names an existing employee."""
    return exists_in(
        requests.select("request_id", "employee_id"), "employee_id",
        employees, "employee_id", "is_valid",
    )


def validate_resource(requests: DataFrame, resources: DataFrame) -> DataFrame:
    """Whether each request's ``resource_id`` names an existing document."""
    return exists_in(
        requests.select("request_id", "resource_id"), "resource_id",
        resources, "resource_id", "is_valid",
    )


def department_managers(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """``employee_id`` with ``dept_manager_id``: the manager of the employee's own department.

    NULL when the employee has no department, the department is unknown or
    it has no manager.  Parent departments do not count.
    """
    return employees.select("employee_id", "department_id").join(
        departments.select("department_id", F.col("manager_id").alias("dept_manager_id")),
        "department_id",
        "left",
    ).select("employee_id", "dept_manager_id")


def can_manage_access(
    pairs: DataFrame,
    employees: DataFrame,
    departments: DataFrame,
    actor: str = "employee_id",
    target: str = "target_employee_id",
    out: str = "can_manage",
) -> DataFrame:
    """Whether ``actor`` may manage ``target``'s access.

    True when both exist and they are the same person or the actor manages
    the target's own department.
    """
    targets = department_managers(employees, departments).select(
        F.col("employee_id").alias("_target_id"), "dept_manager_id"
    )
    joined = exists_in(pairs, actor, employees, "employee_id", "_actor_ok").join(
        targets.withColumn("_target_ok", F.lit(True)), F.col(target) == F.col("_target_id"), "left"
    )
    cond = (
        F.col("_actor_ok")
        & F.col("_target_ok")
        & ((F.col(actor) == F.col(target)) | (F.col("dept_manager_id") == F.col(actor)))
    )
    return joined.withColumn(out, flag(cond)).drop(
        "_actor_ok", "_target_id", "_target_ok", "dept_manager_id"
    )


def has_resource_access(
    pairs: DataFrame,
    resource_access: DataFrame,
    resources: DataFrame,
    out: str = "has_access",
) -> DataFrame:
    """Whether ``employee_id`` holds a grant on ``resource_id`` or owns it.

    Grants are first narrowed to the pairs asked about, so the distinct step
    runs over the matching grants only.
    """
    asked = pairs.select("resource_id", "employee_id").where(
        F.col("resource_id").isNotNull() & F.col("employee_id").isNotNull()
    ).distinct()
    granted = (
        resource_access.select("resource_id", "employee_id")
        .join(asked, ["resource_id", "employee_id"], "left_semi")
        .distinct()
        .select(
            F.col("resource_id").alias("_g_res"),
            F.col("employee_id").alias("_g_emp"),
            F.lit(True).alias("_granted"),
        )
    )
    owners = resources.select(
        F.col("resource_id").alias("_o_res"), F.col("owner_id").alias("_o_owner")
    ).distinct()
    joined = pairs.join(
        granted,
        (F.col("resource_id") == F.col("_g_res")) & (F.col("employee_id") == F.col("_g_emp")),
        "left",
    ).join(
        owners,
        (F.col("resource_id") == F.col("_o_res")) & (F.col("employee_id") == F.col("_o_owner")),
        "left",
    )
    return joined.withColumn(
        out, flag(F.col("_granted") | F.col("_o_owner").isNotNull())
    ).drop("_g_res", "_g_emp", "_granted", "_o_res", "_o_owner")


def grant_request_managers(requests: DataFrame, employees: DataFrame, departments: DataFrame) -> DataFrame:
    """``can_manage_access`` for every grant request (grantor over grantee)."""
    grants = requests.where(F.col("command") == "grant_resource_access").select(
        "request_id",
        F.col("granted_by").alias("employee_id"),
        F.col("employee_id").alias("target_employee_id"),
    )
    return can_manage_access(grants, employees, departments)


def usage_request_access(
    requests: DataFrame, resource_access: DataFrame, resources: DataFrame
) -> DataFrame:
    """``has_resource_access`` for every comment and attachment request."""
    asked = requests.where(F.col("command").isin("add_comment", "attach_file")).select(
        "request_id", "resource_id", "employee_id"
    )
    return has_resource_access(asked, resource_access, resources)
