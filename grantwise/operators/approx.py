"""Approximate aggregates for dashboards over very large grant tables.

Partial aggregates are combined map-side (distinct pairs, HyperLogLog++
registers or Greenwald-Khanna summaries), so a hot department or a heavy
grant holder never concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_distinct_access_by_department(
    departments: DataFrame,
    employees: DataFrame,
    resource_access: DataFrame,
    method: str = "exact",
    relative_sd: float = 0.01,
) -> DataFrame:
    """Distinct grantees and distinct documents per grantee department.

    The default method counts distinct pairs exactly in two aggregation
    stages - (department, key) pairs first, then pairs per department - so
    every row meets any relative error bound, including small departments,
    where a sketch's single register collision already exceeds a few
    percent.  ``method="sketch"`` uses HyperLogLog++ with ``relative_sd``
    instead, for dashboards that accept its error in exchange for
    constant-size state per department.
    """
    grantee_dept = employees.select("employee_id", "department_id").join(
        departments.select("department_id"), "department_id", "left_semi"
    )
    held = resource_access.select("employee_id", "resource_id").join(grantee_dept, "employee_id")
    if method == "sketch":
        return held.groupBy("department_id").agg(
            F.approx_count_distinct("employee_id", relative_sd).cast("double").alias("distinct_grantees"),
            F.approx_count_distinct("resource_id", relative_sd).cast("double").alias("distinct_resources"),
        )
    if method != "exact":
        raise ValueError(f"method must be 'exact' or 'sketch', not {method!r}")
    grantees = held.select("department_id", "employee_id").distinct().groupBy("department_id").agg(
        F.count(F.lit(1)).cast("double").alias("distinct_grantees"))
    documents = held.select("department_id", "resource_id").distinct().groupBy("department_id").agg(
        F.count(F.lit(1)).cast("double").alias("distinct_resources"))
    return grantees.join(documents, "department_id")


def approx_grant_count_quantiles(
    employees: DataFrame,
    resource_access: DataFrame,
    quantiles: tuple[float, ...] = QUANTILES,
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate quantiles of grants held per employee (0 for none).

    The rank error is at most ``1 / accuracy`` of the number of employees.
    """
    held = resource_access.groupBy("employee_id").agg(F.count(F.lit(1)).alias("n"))
    counts = employees.select("employee_id").join(held, "employee_id", "left").select(
        F.coalesce("n", F.lit(0)).alias("n")
    )
    qs = F.array(*[F.lit(q) for q in quantiles])
    est = counts.agg(F.percentile_approx("n", qs, accuracy).alias("v"))
    return est.select(
        F.explode(F.arrays_zip(qs.alias("q"), F.col("v").alias("access_count"))).alias("p")
    ).select(
        F.col("p.q").cast("double").alias("q"),
        F.col("p.access_count").cast("double").alias("access_count"),
    )
