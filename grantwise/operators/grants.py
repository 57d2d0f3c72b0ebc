"""Grant counts aggregated before they meet any other table.

Grants are the largest table and a few keys are hot (the company handbook,
managers, administrators).  Counting them first lets Spark combine rows
map-side, so every later join sees one row per key instead of one per grant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def grant_counts(resource_access: DataFrame, key: str) -> DataFrame:
    """Per ``key`` value: ``access_count`` (all rows) and ``manager_granted_count``.

    Only ``is_manager_granted = 1`` counts as manager-granted; NULL, 0 and 2
    do not.
    """
    return resource_access.groupBy(key).agg(
        F.count(F.lit(1)).alias("access_count"),
        F.count(F.when(F.col("is_manager_granted") == 1, F.lit(1))).alias(
            "manager_granted_count"
        ),
    )


def zero_if_null(*cols: str):
    return [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols]
