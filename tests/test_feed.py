"""The whole feed, all commands mixed, against the one-at-a-time model."""

import os
import tempfile

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from grantwise.plans import replay
from grantwise.plans.feed_reports import feed_changes_by_row, notify_document_owners
from grantwise.plans.replay import apply_command_requests_job, apply_feed
from grantwise.plans.store import load_store, merge_changes
from grantwise.sources.tables import load_requests, load_tables
from tests.sequential_model import Model
from tests.test_commands import TABLES


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def feed_result(spark, small):
    return apply_feed(load_tables(spark, small), load_requests(spark, small, normalize=False))


def test_feed_matches_model(small, feed_result):
    frames = {t: pd.read_parquet(os.path.join(small, f"{t}.parquet")) for t in TABLES}
    requests = pd.read_parquet(os.path.join(small, "requests.parquet"))
    model = Model(frames)
    expected = {k: v[:2] for k, v in model.apply(requests, isolate_departments=False).items()}
    got = {r["request_id"]: (r["status"], r["error_code"]) for r in feed_result.outcomes.collect()}
    assert got == expected
    final = feed_result.tables
    assert {r["access_id"] for r in final.resource_access.select("access_id").collect()} == set(model.grants)
    assert {r["restriction_id"] for r in final.access_restrictions.select("restriction_id").collect()} == set(model.restr)
    assert {r["employee_id"] for r in final.employees.select("employee_id").collect()} == set(model.emp)
    assert {r["resource_id"] for r in final.resources.select("resource_id").collect()} == set(model.res)
    assert {r["mapping_id"] for r in final.resource_category_mapping.select("mapping_id").collect()} == set(model.mapping)
    flags = {r["employee_id"]: r["allow_access"] for r in final.employees.collect()}
    assert flags == {k: v["allow_access"] for k, v in model.emp.items()}


def test_audit_has_one_row_per_logged_acceptance(feed_result):
    accepted = feed_result.outcomes.where(
        "status = 'accepted' AND command NOT IN ('revoke_granted_access', 'restrict_access')").count()
    audit = feed_result.audit
    assert audit.count() == accepted
    assert audit.select("log_id").distinct().count() == accepted
    assert audit.where("action_type IS NULL OR entity_type IS NULL OR details IS NULL").count() == 0


def rows_of(tables):
    return {name: sorted(map(repr, rows.collect())) for name, rows in tables.items()}


def test_job_saves_the_tables_and_resumes(spark, small, feed_result, monkeypatch):
    """A job stopped between deciding and merging goes on with what it had decided."""
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def stopped(*args):
        raise InterruptedError

    with monkeypatch.context() as broken:
        broken.setattr(replay, "merge_changes", stopped)
        with pytest.raises(InterruptedError):
            apply_command_requests_job(spark, small, target)
    with monkeypatch.context() as broken:
        broken.setattr(replay, "apply_feed", stopped)  # nothing may be decided again
        outcomes = {tuple(r) for r in apply_command_requests_job(spark, small, target).collect()}
        assert outcomes == {tuple(r) for r in apply_command_requests_job(spark, small, target).collect()}
    assert outcomes == {tuple(r) for r in feed_result.outcomes.collect()}
    given = load_tables(spark, small)
    expected = rows_of(feed_result.tables)
    assert rows_of(load_store(spark, os.path.join(target, "tables"), given)) == expected
    merge_changes(given, os.path.join(target, "changes"), os.path.join(target, "tables"))  # as after a stop while merging
    assert rows_of(load_store(spark, os.path.join(target, "tables"), given)) == expected


def test_outcome_summary_counts_every_request(feed_result):
    from grantwise.plans.replay import feed_outcome_summary

    rows = feed_outcome_summary(feed_result.outcomes).collect()
    assert sum(r["requests"] for r in rows) == feed_result.outcomes.count()
    assert all(r["error_code"] is None for r in rows if r["status"] == "accepted")
    assert {r["error_code"] for r in rows if r["status"] == "invalid"} <= {"UNKNOWN_COMMAND"}


def test_feed_changes_turn_the_given_tables_into_the_final_ones(spark, small, feed_result):
    given = load_tables(spark, small)
    changes = feed_changes_by_row(given, feed_result).toPandas()
    for name, change in feed_result.changes.items():
        key = change.inserted.columns[0]
        old, new = ({r[key]: r.asDict() for r in tables[name].collect()} for tables in (given, feed_result.tables))
        mine = changes[changes["table_name"] == name]
        assert set(mine.loc[mine["change"] == "deleted", "row_id"]) == set(old) - set(new), name
        assert len(mine[mine["change"] == "inserted"]) == len(set(new) - set(old)), name
        updated = {i: sorted(c for c in old[i] if old[i][c] != new[i][c]) for i in set(old) & set(new) if old[i] != new[i]}
        rows = mine[mine["change"] == "updated"]
        assert {i: list(c) for i, c in zip(rows["row_id"], rows["changed_columns"])} == updated, name


def test_owners_hear_what_others_did(spark, small, feed_result):
    notices = notify_document_owners(load_tables(spark, small), feed_result).toPandas()
    requests = pd.read_parquet(os.path.join(small, "requests.parquet")).drop_duplicates("request_id").set_index("request_id")
    accepted = {r["request_id"] for r in feed_result.outcomes.where("status = 'accepted'").collect()}
    owners = {r["resource_id"]: r["owner_id"] for r in load_tables(spark, small).resources.collect()}
    assert set(notices["request_id"]) <= accepted and notices["request_id"].is_unique
    about = {"grant_resource_access": "granted_by", "create_resource_version": "employee_id", "add_comment": "employee_id"}
    for command, actor in about.items():
        rows = requests[(requests["command"] == command) & requests.index.isin(accepted)]
        expected = {i for i, r in rows.iterrows() if r["resource_id"] in owners and owners[r["resource_id"]] != r[actor]}
        assert set(notices.loc[notices["command"] == command, "request_id"]) >= expected
    revoked = notices[notices["command"].str.startswith("revoke_")]
    grants = {r["access_id"]: r["resource_id"] for r in load_tables(spark, small).resource_access.collect()}
    assert all(r.resource_id == grants[requests.loc[r.request_id, "access_id"]] for r in revoked.itertuples())
