"""Typed ingestion and the approximate aggregates' error bounds."""

import math
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from grantwise.operators.approx import approx_distinct_access_by_department, approx_grant_count_quantiles
from grantwise.sources.ingest import ingest_governance_tables, ingest_stats
from grantwise.sources.tables import SchemaMismatch, load_tables, read_table


def test_ingest_normalises_and_counts(spark, sf001):
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    written = {r["table_name"]: (r["row_count"], r["emptied_strings"])
               for r in ingest_governance_tables(spark, sf001, target).collect()}
    stats = {r["table_name"]: (r["row_count"], r["emptied_strings"]) for r in ingest_stats(spark, sf001).collect()}
    assert written == stats
    comments = pd.read_parquet(os.path.join(sf001, "resource_comments.parquet"))
    assert written["resource_comments"] == (len(comments), int((comments["comment_text"] == "").sum()))
    snap = spark.read.parquet(os.path.join(target, "resource_comments.parquet"))
    assert snap.where("comment_text = ''").count() == 0
    assert snap.count() == len(comments)


def test_mistyped_or_missing_column_fails(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([(1, "x")], "tag_id string, name string").write.parquet(os.path.join(folder, "tags.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, folder, "tags")
    spark.createDataFrame([(1,)], "department_id long").write.parquet(os.path.join(folder, "departments.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, folder, "departments")


def test_distinct_estimates_within_five_percent(spark, sf001):
    t = load_tables(spark, sf001)
    est = {r["department_id"]: r for r in approx_distinct_access_by_department(
        t.departments, t.employees, t.resource_access).collect()}
    exact = (
        t.resource_access.join(t.employees.select("employee_id", "department_id"), "employee_id")
        .join(t.departments.select("department_id"), "department_id")
        .groupBy("department_id")
        .agg(F.countDistinct("employee_id").alias("g"), F.countDistinct("resource_id").alias("r"))
        .collect()
    )
    assert len(exact) == len(est)
    for row in exact:
        e = est[row["department_id"]]
        assert abs(e["distinct_grantees"] - row["g"]) <= 0.05 * row["g"]
        assert abs(e["distinct_resources"] - row["r"]) <= 0.05 * row["r"]


def test_quantiles_are_values_within_rank_bound(spark, sf001):
    t = load_tables(spark, sf001)
    got = {r["q"]: r["access_count"] for r in approx_grant_count_quantiles(t.employees, t.resource_access).collect()}
    emps = pd.read_parquet(os.path.join(sf001, "employees.parquet"))["employee_id"]
    held = pd.read_parquet(os.path.join(sf001, "resource_access.parquet")).groupby("employee_id").size()
    values = sorted(int(held.get(e, 0)) for e in emps)
    n = len(values)
    for q, v in got.items():
        target = math.ceil(q * n)
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert ranks, v
        assert any(abs(r - target) <= 0.01 * n for r in ranks)
