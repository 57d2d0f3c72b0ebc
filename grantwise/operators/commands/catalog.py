"""Versions, categories, tags, comments and attachments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantwise.functions.columns import too_long
from grantwise.operators.checks import has_resource_access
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


def create_resource_version(tables: GovernanceTables, requests: DataFrame) -> CommandResult:
    """Add numbered versions to documents and make the newest title current.

    Checks: unknown document (-20004); unknown author (PARENT_MISSING);
    title missing (NOT_NULL) or over 255 characters (TOO_LONG).  A version
    is numbered one above the document's highest number, counting versions
    accepted earlier in the batch.
    """
    r = batch(requests, "create_resource_version").select(
        "request_id", "requested_at", "resource_id", "employee_id", "title", "content"
    )
    r = key_flag(r, tables.resources, "resource_id", "resource_id", "_res_ok")
    r = key_flag(r, tables.employees, "employee_id", "employee_id", "_emp_ok")
    decided = r.withColumn(
        "error_code",
        first_failure(
            (~F.col("_res_ok"), "-20004"),
            (~F.col("_emp_ok"), "PARENT_MISSING"),
            (F.col("title").isNull(), "NOT_NULL"),
            (too_long("title", 255), "TOO_LONG"),
        ),
    )
    decided = settle(decided)
    ok = accepted(decided)
    top = (
        tables.resource_versions.join(ok.select("resource_id").distinct(), "resource_id", "left_semi")
        .groupBy("resource_id")
        .agg(F.max("version_number").alias("_top"))
    )
    numbered = ok.join(top, "resource_id", "left").withColumn(
        "version_number",
        F.coalesce(F.col("_top"), F.lit(0))
        + F.row_number().over(Window.partitionBy("resource_id").orderBy("request_id")),
    )
    numbered = numbered.select("request_id", "version_number")
    decided = with_new_ids(decided.join(numbered, "request_id", "left"), tables.resource_versions, "version_id")
    versions = accepted(decided).withColumn("created_by", F.col("employee_id"))
    newest = last_accepted(accepted(decided), "resource_id")
    audit = audit_rows(decided, "version", "resource", F.col("resource_id"), F.col("employee_id"),
                       text("created new version ", F.col("version_number")))
    return finish(
        tables,
        outcomes(decided, F.col("version_id"), "version_number"),
        {
            "resource_versions": TableChange(inserts("resource_versions", versions)),
            "resources": TableChange(updated=updates("resources", newest, "title")),
        },
        audit,
    )


def _add_link(
    tables: GovernanceTables,
    requests: DataFrame,
    command: str,
    link_table: str,
    link_key: str,
    target_table: DataFrame,
    target_col: str,
    missing_code: str,
    duplicate_code: str,
    entity_type: str,
    details_prefix: str,
) -> CommandResult:
    r = batch(requests, command).select(
        "request_id", "requested_at", "resource_id", target_col, "employee_id"
    )
    r = key_flag(r, target_table, target_col, target_col, "_target_ok")
    r = key_flag(r, tables.resources, "resource_id", "resource_id", "_res_ok")
    r = key_flag(r, tables.employees, "employee_id", "employee_id", "_emp_ok")
    r = pair_flag(r, tables[link_table], ("resource_id", target_col), ("resource_id", target_col), "_held")
    passes = F.col("_target_ok") & ~F.col("_held") & F.col("_res_ok") & F.col("_emp_ok")
    r = r.withColumn("_winner", first_passing(passes, "resource_id", target_col))
    decided = r.withColumn(
        "error_code",
        first_failure(
            (~F.col("_target_ok"), missing_code),
            (F.col("_held") | (F.col("request_id") > F.col("_winner")), duplicate_code),
            (~F.col("_res_ok") | ~F.col("_emp_ok"), "PARENT_MISSING"),
        ),
    )
    decided = with_new_ids(decided, tables[link_table], link_key)
    links = accepted(decided).withColumn("assigned_by", F.col("employee_id"))
    audit = audit_rows(decided, "add", entity_type, F.col(target_col), F.col("employee_id"),
                       text(details_prefix, F.col("resource_id")))
    return finish(
        tables,
        outcomes(decided, F.col(link_key)),
        {link_table: TableChange(inserts(link_table, links))},
        audit,
    )


def add_resource_category(tables: GovernanceTables, requests: DataFrame) -> CommandResult:
    """File documents under categories.

    Checks: unknown category (-20015); link already present, before or
    earlier in the batch (-20016); unknown document or employee
    (PARENT_MISSING).  No access check.
    """
    return _add_link(
        tables, requests, "add_resource_category", "resource_category_mapping", "mapping_id",
        tables.resource_categories, "category_id", "-20015", "-20016", "category",
        "added category to resource ",
    )


def add_tag_to_resource(tables: GovernanceTables, requests: DataFrame) -> CommandResult:
    """Tag documents.

    Checks: unknown tag (-20019); link already present, before or earlier
    in the batch (-20020); unknown document or employee (PARENT_MISSING).
    """
    return _add_link(
        tables, requests, "add_tag_to_resource", "resource_tags", "resource_tag_id",
        tables.tags, "tag_id", "-20019", "-20020", "tag", "added tag to resource ",
    )


def remove_resource_category(tables: GovernanceTables, requests: DataFrame) -> CommandResult:
    """Remove document-category links.

    Checks: link gone (NOT_FOUND); a non-NULL unknown employee
    (PARENT_MISSING).  No access check.
    """
    r = batch(requests, "remove_resource_category").select(
        "request_id", "requested_at", "mapping_id", "employee_id"
    )
    r = lookup(r, tables.resource_category_mapping, "mapping_id", "mapping_id",
               {"mapping_id": "_found", "resource_id": "_m_res", "category_id": "_m_cat"})
    r = key_flag(r, tables.employees, "employee_id", "employee_id", "_emp_ok")
    static = first_failure((F.col("employee_id").isNotNull() & ~F.col("_emp_ok"), "PARENT_MISSING"))
    r = r.withColumn("_static", static)
    winner = first_passing(F.col("_found").isNotNull() & F.col("_static").isNull(), "mapping_id")
    decided = r.withColumn("_winner", winner).withColumn(
        "error_code",
        F.when(F.col("_found").isNull() | (F.col("request_id") > F.col("_winner")), F.lit("NOT_FOUND"))
        .otherwise(F.col("_static")),
    )
    decided = settle(decided)
    gone = accepted(decided).select("mapping_id")
    audit = audit_rows(decided, "remove", "category", F.col("_m_cat"), F.col("employee_id"),
                       text("removed category from resource ", F.col("_m_res")))
    return finish(
        tables,
        outcomes(decided, F.col("mapping_id")),
        {"resource_category_mapping": TableChange(deleted=gone)},
        audit,
    )


def create_tag(tables: GovernanceTables, requests: DataFrame) -> CommandResult:
    """Create tags whose names are unique ignoring case.

    Checks: a tag with the same lower-cased name exists or was created
    earlier in the batch (-20021); name missing (NOT_NULL) or over 50
    characters (TOO_LONG).  The name keeps its original case.
    """
    r = batch(requests, "create_tag").select("request_id", "requested_at", "name")
    r = r.withColumn("_lname", F.lower("name"))
    existing = tables.tags.select(F.lower("name").alias("_lname"))
    r = key_flag(r, existing, "_lname", "_lname", "_held")
    passes = ~F.col("_held") & F.col("name").isNotNull() & ~too_long("name", 50)
    r = r.withColumn("_winner", first_passing(passes, "_lname"))
    decided = r.withColumn(
        "error_code",
        first_failure(
            (F.col("_held") | (F.col("request_id") > F.col("_winner")), "-20021"),
            (F.col("name").isNull(), "NOT_NULL"),
            (too_long("name", 50), "TOO_LONG"),
        ),
    )
    decided = with_new_ids(decided, tables.tags, "tag_id")
    audit = audit_rows(decided, "create", "tag", F.col("tag_id"), None,
                       text("created new tag: ", F.col("name")))
    return finish(
        tables,
        outcomes(decided, F.col("tag_id")),
        {"tags": TableChange(inserts("tags", accepted(decided)))},
        audit,
    )


def _usage_requests(tables: GovernanceTables, requests: DataFrame, command: str, cols: list[str]) -> DataFrame:
    r = batch(requests, command).select("request_id", "requested_at", "resource_id", "employee_id", *cols)
    return has_resource_access(r, tables.resource_access, tables.resources, out="_may_use")


def add_comment(tables: GovernanceTables, requests: DataFrame) -> CommandResult:
    """Add comments by owners and grant holders of the document.

    Checks: no grant and not the owner (-20017); empty text (NOT_NULL).
    """
    r = _usage_requests(tables, requests, "add_comment", ["comment_text"])
    decided = r.withColumn(
        "error_code",
        first_failure((~F.col("_may_use"), "-20017"), (F.col("comment_text").isNull(), "NOT_NULL")),
    )
    decided = with_new_ids(decided, tables.resource_comments, "comment_id")
    audit = audit_rows(decided, "add", "comment", F.col("comment_id"), F.col("employee_id"),
                       text("added comment to resource ", F.col("resource_id")))
    return finish(
        tables,
        outcomes(decided, F.col("comment_id")),
        {"resource_comments": TableChange(inserts("resource_comments", accepted(decided)))},
        audit,
    )


def update_comment(tables: GovernanceTables, requests: DataFrame) -> CommandResult:
    """Edit comments by their authors; the latest edit per comment wins.

    Checks: unknown comment (NOT_FOUND); requester NULL or not the author
    (-20018); empty text (NOT_NULL).
    """
    r = batch(requests, "update_comment").select(
        "request_id", "requested_at", "comment_id", "employee_id", "comment_text"
    )
    r = lookup(r, tables.resource_comments, "comment_id", "comment_id",
               {"comment_id": "_found", "employee_id": "_author"})
    decided = r.withColumn(
        "error_code",
        first_failure(
            (F.col("_found").isNull(), "NOT_FOUND"),
            (F.col("employee_id").isNull() | (F.col("employee_id") != F.col("_author")), "-20018"),
            (F.col("comment_text").isNull(), "NOT_NULL"),
        ),
    )
    decided = settle(decided)
    final = updates("resource_comments", last_accepted(accepted(decided), "comment_id"), "comment_text")
    audit = audit_rows(decided, "update", "comment", F.col("comment_id"), F.col("employee_id"),
                       F.lit("comment updated"))
    return finish(tables, outcomes(decided, F.col("comment_id")), {"resource_comments": TableChange(updated=final)}, audit)


def attach_file(tables: GovernanceTables, requests: DataFrame) -> CommandResult:
    """Attach files to documents, for owners and grant holders.

    Checks: no grant and not the owner (-20017); name or size missing
    (NOT_NULL); name over 255 or type over 100 characters (TOO_LONG).  The
    given size is stored as is.
    """
    r = _usage_requests(tables, requests, "attach_file",
                        ["file_name", "file_size", "file_type", "file_content"])
    decided = r.withColumn(
        "error_code",
        first_failure(
            (~F.col("_may_use"), "-20017"),
            (F.col("file_name").isNull() | F.col("file_size").isNull(), "NOT_NULL"),
            (too_long("file_name", 255) | too_long("file_type", 100), "TOO_LONG"),
        ),
    )
    decided = with_new_ids(decided, tables.resource_files, "file_id")
    files = accepted(decided).withColumn("uploaded_by", F.col("employee_id"))
    audit = audit_rows(decided, "attach", "file", F.col("file_id"), F.col("employee_id"),
                       text("attached file to resource ", F.col("resource_id")))
    return finish(
        tables,
        outcomes(decided, F.col("file_id")),
        {"resource_files": TableChange(inserts("resource_files", files))},
        audit,
    )


def create_category(tables: GovernanceTables, requests: DataFrame) -> CommandResult:
    """Create document categories; repeated names are allowed.

    Checks: name missing (NOT_NULL); name over 100 or description over 500
    characters (TOO_LONG).
    """
    r = batch(requests, "create_category").select("request_id", "requested_at", "name", "description")
    decided = r.withColumn(
        "error_code",
        first_failure(
            (F.col("name").isNull(), "NOT_NULL"),
            (too_long("name", 100) | too_long("description", 500), "TOO_LONG"),
        ),
    )
    decided = with_new_ids(decided, tables.resource_categories, "category_id")
    audit = audit_rows(decided, "create", "category", F.col("category_id"), None,
                       text("created new category: ", F.col("name")))
    return finish(
        tables,
        outcomes(decided, F.col("category_id")),
        {"resource_categories": TableChange(inserts("resource_categories", accepted(decided)))},
        audit,
    )


def update_category(tables: GovernanceTables, requests: DataFrame) -> CommandResult:
    """Overwrite category names and descriptions; the latest request per category wins.

    An unknown category id is accepted and changes nothing.  For a known
    one: name missing (NOT_NULL); name over 100 or description over 500
    characters (TOO_LONG).
    """
    r = batch(requests, "update_category").select(
        "request_id", "requested_at", "category_id", "name", "description"
    )
    r = key_flag(r, tables.resource_categories, "category_id", "category_id", "_known")
    decided = r.withColumn(
        "error_code",
        first_failure(
            (F.col("_known") & F.col("name").isNull(), "NOT_NULL"),
            (F.col("_known") & (too_long("name", 100) | too_long("description", 500)), "TOO_LONG"),
        ),
    )
    decided = settle(decided)
    newest = last_accepted(accepted(decided).where("_known"), "category_id")
    final = updates("resource_categories", newest, "name", "description")
    audit = audit_rows(decided, "update", "category", F.col("category_id"), None, F.lit("category updated"))
    return finish(tables, outcomes(decided, F.col("category_id")), {"resource_categories": TableChange(updated=final)}, audit)


def delete_category(tables: GovernanceTables, requests: DataFrame) -> CommandResult:
    """Delete categories no document is filed under.

    Check: the category is in use (-20022).  Unknown ids are accepted and
    change nothing.
    """
    r = batch(requests, "delete_category").select("request_id", "requested_at", "category_id")
    r = key_flag(r, tables.resource_category_mapping, "category_id", "category_id", "_in_use")
    decided = settle(r.withColumn("error_code", first_failure((F.col("_in_use"), "-20022"))))
    gone = accepted(decided).where(F.col("category_id").isNotNull()).select("category_id")
    audit = audit_rows(decided, "delete", "category", F.col("category_id"), None, F.lit("category deleted"))
    return finish(
        tables,
        outcomes(decided, F.col("category_id")),
        {"resource_categories": TableChange(deleted=gone)},
        audit,
    )
