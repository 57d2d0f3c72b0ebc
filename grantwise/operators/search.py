"""Document search by text, category, tag, owner and creation date.

Each given filter adds a predicate or a semi join to one lazy plan, so
Catalyst pushes the owner and date predicates into the Parquet scan.  User
text is always a literal, never SQL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantwise.functions.columns import like_contains, person_name


def search_resources(
    resources: DataFrame,
    employees: DataFrame,
    resource_versions: DataFrame,
    resource_category_mapping: DataFrame,
    resource_tags: DataFrame,
    search_text: str | None = None,
    category_id: int | None = None,
    tag_id: int | None = None,
    owner_id: int | None = None,
    created_from: dt.datetime | None = None,
    created_to: dt.datetime | None = None,
) -> DataFrame:
    """Documents passing every given filter, newest first.

    Text matches, as SQL LIKE on lower-cased values, the current title or the
    content of any version; ``%`` and ``_`` in the text are wildcards.  Date
    bounds are inclusive and a NULL ``created_at`` fails a given bound.
    """
    docs = resources.select("resource_id", "title", "owner_id", "created_at")
    if owner_id is not None:
        docs = docs.where(F.col("owner_id") == F.lit(owner_id))
    if created_from is not None:
        docs = docs.where(F.col("created_at") >= F.lit(created_from))
    if created_to is not None:
        docs = docs.where(F.col("created_at") <= F.lit(created_to))
    if category_id is not None:
        linked = resource_category_mapping.where(F.col("category_id") == F.lit(category_id))
        docs = docs.join(linked.select("resource_id"), "resource_id", "left_semi")
    if tag_id is not None:
        tagged = resource_tags.where(F.col("tag_id") == F.lit(tag_id))
        docs = docs.join(tagged.select("resource_id"), "resource_id", "left_semi")
    if search_text:
        pattern = like_contains(search_text.lower())
        in_content = (
            resource_versions.where(F.lower(F.col("content")).like(pattern))
            .select("resource_id")
            .distinct()
            .withColumn("_in_content", F.lit(True))
        )
        docs = (
            docs.join(in_content, "resource_id", "left")
            .where(F.lower(F.col("title")).like(pattern) | F.col("_in_content").isNotNull())
            .drop("_in_content")
        )
    owners = employees.select(
        F.col("employee_id").alias("owner_id"),
        person_name("first_name", "last_name").alias("owner_name"),
    )
    return (
        docs.join(owners, "owner_id")
        .select("resource_id", "title", "owner_name", "created_at")
        .orderBy(F.desc_nulls_first("created_at"), "resource_id")
    )
