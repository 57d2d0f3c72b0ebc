"""Declared table rules on hand-made rows."""

import datetime as dt
import os

from pyspark.sql import functions as F

from grantwise.operators.constraints import check_constraints, recheck_constraints
from grantwise.plans import stored
from grantwise.plans.store import with_changes
from grantwise.sources.schemas import SCHEMAS
from grantwise.sources.tables import GovernanceTables, empty_strings_to_null, load_tables


def _bundle(spark, **rows):
    frames = {}
    for name in SCHEMAS:
        if name == "requests":
            continue
        frames[name] = empty_strings_to_null(spark.createDataFrame(rows.get(name, []), SCHEMAS[name]))
    return GovernanceTables(frames)


def test_each_rule_is_reported(spark):
    ts = dt.datetime(2024, 1, 1)
    t = _bundle(
        spark,
        departments=[(1, "Head office", None, None), (2, "x" * 101, None, 1), (3, "Orphan", None, 77)],
        employees=[(10, "Ann", "Lee", 1, 1, ts, None), (10, "Ann", "Lee", 1, 1, ts, None),
                   (11, "", "Roe", 5, 1, ts, None)],
        resources=[(100, "Handbook", 10, ts, None)],
        resource_comments=[(1, 100, 10, "", ts, None), (2, 100, 99, "fine", ts, None)],
        tags=[(1, "draft"), (2, "draft"), (3, "Draft")],
    )
    got = {tuple(r) for r in check_constraints(t).collect()}
    assert got == {
        ("departments", 2, "name", "TOO_LONG"),
        ("departments", 3, "parent_id", "PARENT_MISSING"),
        ("employees", 10, "employee_id", "DUPLICATE_KEY"),
        ("employees", 11, "first_name", "NOT_NULL"),
        ("employees", 11, "department_id", "PARENT_MISSING"),
        ("resource_comments", 1, "comment_text", "NOT_NULL"),
        ("resource_comments", 2, "employee_id", "PARENT_MISSING"),
        ("tags", 1, "name", "DUPLICATE_KEY"),
        ("tags", 2, "name", "DUPLICATE_KEY"),
    }


def test_checking_changed_rows_gives_the_full_report(spark, data_dir):
    before = load_tables(spark, os.path.join(data_dir, "odd"))
    people, tags, grants = before.employees, before.tags, before.resource_access
    found = check_constraints(before).checkpoint()
    missing = found.where("table_name = 'resource_access' and column_name = 'employee_id'")
    # A cited employee who was missing appears, others vanish; names and tags start and stop to break rules.
    cited = grants.join(missing.select(F.col("row_id").alias("access_id")), "access_id").select("employee_id").distinct().checkpoint()
    lost = F.coalesce(F.col("employee_id") % 5 == 0, F.lit(False))
    added = people.where(~lost).limit(1).drop("employee_id").crossJoin(cited).select(*people.columns)
    renamed = F.when(F.col("tag_id") % 4 == 0, F.lit("same")).when(F.col("tag_id") % 4 == 1, F.col("tag_id").cast("string"))
    after = before.replace(
        employees=people.where(~lost).withColumn(
            "first_name", F.when(F.col("employee_id") % 5 == 1, F.lit("x" * 51)).otherwise(F.col("first_name"))
        ).unionByName(added),
        tags=tags.withColumn("name", F.coalesce(renamed, "name")),
    )
    changed = {
        "employees": people.where("employee_id % 5 < 2").select("employee_id").unionByName(cited),
        "tags": tags.where("tag_id % 4 < 2").select("tag_id"),
    }
    reports = found, check_constraints(after), recheck_constraints(before, after, changed, found)
    old, new, got = ({tuple(r) for r in df.collect()} for df in reports)
    assert got == new
    assert old - new and new - old
    assert recheck_constraints(before, before, {}, found) is found


def test_report_after_the_feed_is_that_of_the_changed_tables(spark, data_dir, tmp_path, monkeypatch):
    folders = []

    def folder(spark, name):
        folders.append(str(tmp_path / f"{name}-{len(folders)}"))
        return folders[-1]

    monkeypatch.setattr(stored._batches, "fresh_folder", folder)
    path = os.path.join(data_dir, "odd")
    got = {tuple(r) for r in stored.constraint_violations_after_feed(spark, path).collect()}
    (changes,) = [f for f in folders if "feed-changes" in f]
    assert got == {tuple(r) for r in check_constraints(with_changes(load_tables(spark, path), changes)).collect()}
