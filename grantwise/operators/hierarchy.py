"""The department hierarchy: roots, depths, paths and subtree roll-ups.

Ancestors are found by pointer jumping: every round each department joins
the record of the farthest ancestor it knows and takes over that ancestor's
chain, so the known chain doubles in length per round.  A hierarchy of depth
``d`` resolves in about ``log2(d)`` self-joins of the departments table, each
checkpointed, instead of ``d`` rounds.  A chain that revisits a department is
a cycle; a parent id that names no department ends the chain as dangling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantwise.session import cut_lineage

ROOT, DANGLING, CYCLE, PENDING = "root", "dangling", "cycle", "pending"


def climb(departments: DataFrame) -> DataFrame:
    """Per department: ``chain`` (ancestors, farthest first, ending with itself) and ``status``.

    ``status`` is ``root`` when the chain starts at a department with NULL
    parent, ``dangling`` when it stops at an unknown parent id and ``cycle``
    when it loops; for a cycle the chain is the set of every department
    reachable by parent links.
    """
    state = departments.select(
        "department_id",
        F.col("parent_id").alias("top"),
        F.array(F.col("department_id")).alias("chain"),
        F.when(F.col("parent_id").isNull(), F.lit(ROOT))
        .when(F.col("parent_id") == F.col("department_id"), F.lit(CYCLE))
        .otherwise(F.lit(PENDING))
        .alias("status"),
    )
    state = cut_lineage(state)
    while state.where(F.col("status") == PENDING).limit(1).count():
        state = cut_lineage(_jump(state))
    return state.select("department_id", "chain", "status")


def _jump(state: DataFrame) -> DataFrame:
    up = state.select(
        F.col("department_id").alias("t_id"),
        F.col("top").alias("t_top"),
        F.col("chain").alias("t_chain"),
        F.col("status").alias("t_status"),
    )
    j = state.join(up, (F.col("status") == PENDING) & (F.col("top") == F.col("t_id")), "left")
    pending = F.col("status") == PENDING
    joined_chain = F.concat(F.col("t_chain"), F.col("chain"))
    loops = F.arrays_overlap(F.col("t_chain"), F.col("chain")) | F.array_contains(
        joined_chain, F.col("t_top")
    )
    status = (
        F.when(~pending, F.col("status"))
        .when(F.col("t_id").isNull(), F.lit(DANGLING))
        .when(F.col("t_status") != PENDING, F.col("t_status"))
        .when(loops, F.lit(CYCLE))
        .otherwise(F.lit(PENDING))
    )
    chain = (
        F.when(~pending | F.col("t_id").isNull(), F.col("chain"))
        .otherwise(F.array_distinct(joined_chain))
    )
    top = F.when(pending & (F.col("t_status") == PENDING), F.col("t_top")).otherwise(
        F.when(pending, F.lit(None)).otherwise(F.col("top"))
    )
    return j.select("department_id", top.alias("top"), chain.alias("chain"), status.alias("status"))


def department_tree(departments: DataFrame) -> DataFrame:
    """Each department's root, depth and root-first path of ids.

    Departments whose chain hits an unknown parent or a cycle get NULLs.
    """
    resolved = climb(departments)
    ok = F.col("status") == ROOT
    return resolved.select(
        "department_id",
        F.when(ok, F.col("chain")[0]).alias("root_id"),
        F.when(ok, F.size("chain") - 1).cast("int").alias("depth"),
        F.when(ok, F.col("chain")).alias("path"),
    )


def department_subtree_access(
    departments: DataFrame, employees: DataFrame, resource_access: DataFrame
) -> DataFrame:
    """Departments, employees and grants received in each department's whole subtree.

    Grants are counted per grantee, then per department, before the roll-up,
    so the roll-up joins one row per department.
    """
    reach = climb(departments).select(
        F.col("department_id").alias("member_dept"),
        F.explode(F.array_distinct("chain")).alias("department_id"),
    )
    held = resource_access.groupBy("employee_id").agg(F.count(F.lit(1)).alias("n"))
    per_dept = (
        employees.select("employee_id", F.col("department_id").alias("member_dept"))
        .where(F.col("member_dept").isNotNull())
        .join(held, "employee_id", "left")
        .groupBy("member_dept")
        .agg(
            F.count(F.lit(1)).alias("emps"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("grants"),
        )
    )
    return (
        reach.join(per_dept, "member_dept", "left")
        .groupBy("department_id")
        .agg(
            F.count(F.lit(1)).cast("long").alias("subtree_departments"),
            F.coalesce(F.sum("emps"), F.lit(0)).cast("long").alias("subtree_employees"),
            F.coalesce(F.sum("grants"), F.lit(0)).cast("long").alias("subtree_access_count"),
        )
    )
