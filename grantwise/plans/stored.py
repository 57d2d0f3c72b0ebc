"""Every query as a job over tables stored under one folder.

Each function takes a SparkSession and the folder holding
``<table>.parquet`` files and returns the lazy result DataFrame.  Nothing is
collected; the caller decides whether to write, count or show it.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from grantwise.operators import approx, audits, checks, constraints, hierarchy, history, lookups, reports, reviews
from grantwise.operators.commands import access as _access
from grantwise.operators.commands import catalog as _catalog
from grantwise.operators.commands import organization as _org
from grantwise.operators.search import search_resources as _search
from grantwise.plans import batches as _batches
from grantwise.plans import feed as _feed
from grantwise.plans import feed_reports as _feed_reports
from grantwise.plans import publish as _publish
from grantwise.plans import replay as _replay
from grantwise.plans import store as _store
from grantwise.sources import ingest as _ingest
from grantwise.streaming import apply as _stream_apply
from grantwise.streaming import feed as _stream_feed
from grantwise.sources.tables import load_requests, load_tables

# Text searched for by the stored-table search job: licence wording in any
# document version or title.
DEFAULT_SEARCH_TEXT = "license"


def employee_access_view(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return reports.employee_access_view(t.employees, t.departments, t.resource_access)


def resource_access_view(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return reports.resource_access_view(t.resources, t.employees, t.departments, t.resource_access)


def grants_issued_by_employee(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return reports.grants_issued_by_employee(t.employees, t.departments, t.resource_access)


def cross_department_grants(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return reports.cross_department_grants(t.employees, t.departments, t.resource_access)


def employees_with_many_grants(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return reports.employees_with_many_grants(t.employees, t.departments, t.resource_access)


def opted_out_employees_by_department(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return reports.opted_out_employees_by_department(t.employees, t.departments)


def manager_team_access(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return reports.manager_team_access(t.employees, t.departments, t.resource_access)


def get_department_info(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return lookups.get_department_info(t.departments, t.employees)


def get_employees_list(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return lookups.get_employees_list(t.employees, t.departments)


def get_employee_details(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return lookups.get_employee_details(t.employees, t.departments, t.resources, t.resource_access)


def get_categories_list(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return lookups.get_categories_list(t.resource_categories, t.resource_category_mapping)


def get_category_resources(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return lookups.get_category_resources(
        t.resource_categories, t.resource_category_mapping, t.resources, t.employees
    )


def get_employee_resources(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return lookups.get_employee_resources(t.employees, t.resources)


def get_shared_resources(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return lookups.get_shared_resources(t.employees, t.resource_access, t.resources)


def get_resource_versions(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return lookups.get_resource_versions(t.resources, t.resource_versions, t.employees)


def search_resources(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return _search(
        t.resources,
        t.employees,
        t.resource_versions,
        t.resource_category_mapping,
        t.resource_tags,
        search_text=DEFAULT_SEARCH_TEXT,
    )


def validate_department(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return checks.validate_department(load_requests(spark, path), t.departments)


def validate_employee(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return checks.validate_employee(load_requests(spark, path), t.employees)


def validate_resource(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return checks.validate_resource(load_requests(spark, path), t.resources)


def can_manage_access(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return checks.grant_request_managers(load_requests(spark, path), t.employees, t.departments)


def has_resource_access(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return checks.usage_request_access(load_requests(spark, path), t.resource_access, t.resources)


def department_tree(spark: SparkSession, path: str) -> DataFrame:
    return hierarchy.department_tree(load_tables(spark, path).departments)


def department_subtree_access(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return hierarchy.department_subtree_access(t.departments, t.employees, t.resource_access)


def manager_assignment_issues(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return audits.manager_assignment_issues(t.departments, t.employees)


def grant_rule_audit(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return audits.grant_rule_audit(
        t.resource_access, t.resources, t.employees, t.departments, t.access_restrictions
    )


def manager_flag_mismatch(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return audits.manager_flag_mismatch(t.resource_access, t.employees, t.departments)


def duplicate_links(spark: SparkSession, path: str) -> DataFrame:
    tables = load_tables(spark, path)
    _replay.write_deduplicated_links(tables, _batches.fresh_folder(spark, "links"))
    return audits.duplicate_links(tables)


def access_review_queue(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return reviews.access_review_queue(t.resource_access, t.employees, t.access_restrictions, t.resources, t.departments)


def access_peer_comparison(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return reviews.access_peer_comparison(t.employees, t.departments, t.resources, t.resource_access)


def answer_employee_lookups(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return lookups.answer_employee_lookups(load_requests(spark, path), t.employees, t.resources, t.resource_access)


def backfill_audit_log(spark: SparkSession, path: str) -> DataFrame:
    entries = history.backfill_audit_log(load_tables(spark, path))
    return _batches.write_table(entries, _batches.fresh_folder(spark, "backfilled-audit"))


def removal_blockers(spark: SparkSession, path: str) -> DataFrame:
    return reviews.removal_blockers(load_tables(spark, path), load_requests(spark, path))


def document_catalog(spark: SparkSession, path: str) -> DataFrame:
    catalog = reviews.document_catalog(load_tables(spark, path, normalize=False))  # texts as stored
    return _batches.write_table(catalog, _batches.fresh_folder(spark, "catalog"))


def version_number_anomalies(spark: SparkSession, path: str) -> DataFrame:
    return audits.version_number_anomalies(load_tables(spark, path).resource_versions)


def resource_title_drift(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return audits.resource_title_drift(t.resources, t.resource_versions)


def effective_access(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return audits.effective_access(t.resources, t.resource_access)


def opted_out_grant_holders(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return audits.opted_out_grant_holders(t.employees, t.resource_access)


def approx_distinct_access_by_department(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return approx.approx_distinct_access_by_department(t.departments, t.employees, t.resource_access)


def approx_grant_count_quantiles(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return approx.approx_grant_count_quantiles(t.employees, t.resource_access)


def check_constraints(spark: SparkSession, path: str) -> DataFrame:
    report = constraints.check_constraints(load_tables(spark, path))
    return _batches.write_table(report, _batches.fresh_folder(spark, "violations"))


# Command batches: each job applies the feed's requests of one command to the
# stored tables, saves what that changes and returns the outcome rows.


COMMAND_JOBS = {
    "grant_resource_access": _access.grant_resource_access,
    "revoke_resource_access": _access.revoke_resource_access,
    "revoke_granted_access": _access.revoke_granted_access,
    "add_access_restriction": _access.add_access_restriction,
    "remove_access_restriction": _access.remove_access_restriction,
    "restrict_access": _access.restrict_access,
    "update_access_setting": _access.update_access_setting,
    "create_resource_version": _catalog.create_resource_version,
    "add_resource_category": _catalog.add_resource_category,
    "remove_resource_category": _catalog.remove_resource_category,
    "add_tag_to_resource": _catalog.add_tag_to_resource,
    "create_tag": _catalog.create_tag,
    "add_comment": _catalog.add_comment,
    "update_comment": _catalog.update_comment,
    "attach_file": _catalog.attach_file,
    "create_category": _catalog.create_category,
    "update_category": _catalog.update_category,
    "delete_category": _catalog.delete_category,
    "add_department": _org.add_department,
    "add_child_department": _org.add_child_department,
    "add_employee": _org.add_employee,
    "remove_employee": _org.remove_employee,
    "add_resource": _org.add_resource,
    "remove_resource": _org.remove_resource,
}


def apply_command(spark: SparkSession, path: str, command: str) -> DataFrame:
    """Apply one command's batch, save it in a fresh folder of the session's checkpoint folder, return the outcomes."""
    tables = load_tables(spark, path)
    result = COMMAND_JOBS[command](tables, load_requests(spark, path))
    return _batches.write_batch(tables, result, _batches.fresh_folder(spark, command))


def grant_resource_access(spark: SparkSession, path: str) -> DataFrame:
    return apply_command(spark, path, "grant_resource_access")


def revoke_resource_access(spark: SparkSession, path: str) -> DataFrame:
    return apply_command(spark, path, "revoke_resource_access")


def revoke_granted_access(spark: SparkSession, path: str) -> DataFrame:
    return apply_command(spark, path, "revoke_granted_access")


def add_access_restriction(spark: SparkSession, path: str) -> DataFrame:
    return apply_command(spark, path, "add_access_restriction")


def remove_access_restriction(spark: SparkSession, path: str) -> DataFrame:
    return apply_command(spark, path, "remove_access_restriction")


def restrict_access(spark: SparkSession, path: str) -> DataFrame:
    return apply_command(spark, path, "restrict_access")


def update_access_setting(spark: SparkSession, path: str) -> DataFrame:
    return apply_command(spark, path, "update_access_setting")


def create_resource_version(spark: SparkSession, path: str) -> DataFrame:
    return apply_command(spark, path, "create_resource_version")


def add_resource_category(spark: SparkSession, path: str) -> DataFrame:
    return apply_command(spark, path, "add_resource_category")


def remove_resource_category(spark: SparkSession, path: str) -> DataFrame:
    return apply_command(spark, path, "remove_resource_category")


def add_tag_to_resource(spark: SparkSession, path: str) -> DataFrame:
    return apply_command(spark, path, "add_tag_to_resource")


def create_tag(spark: SparkSession, path: str) -> DataFrame:
    return apply_command(spark, path, "create_tag")


def add_comment(spark: SparkSession, path: str) -> DataFrame:
    return apply_command(spark, path, "add_comment")


def update_comment(spark: SparkSession, path: str) -> DataFrame:
    return apply_command(spark, path, "update_comment")


def attach_file(spark: SparkSession, path: str) -> DataFrame:
    return apply_command(spark, path, "attach_file")


def create_category(spark: SparkSession, path: str) -> DataFrame:
    return apply_command(spark, path, "create_category")


def update_category(spark: SparkSession, path: str) -> DataFrame:
    return apply_command(spark, path, "update_category")


def delete_category(spark: SparkSession, path: str) -> DataFrame:
    return apply_command(spark, path, "delete_category")


def add_department(spark: SparkSession, path: str) -> DataFrame:
    return apply_command(spark, path, "add_department")


def add_child_department(spark: SparkSession, path: str) -> DataFrame:
    return apply_command(spark, path, "add_child_department")


def add_employee(spark: SparkSession, path: str) -> DataFrame:
    return apply_command(spark, path, "add_employee")


def remove_employee(spark: SparkSession, path: str) -> DataFrame:
    return apply_command(spark, path, "remove_employee")


def add_resource(spark: SparkSession, path: str) -> DataFrame:
    return apply_command(spark, path, "add_resource")


def remove_resource(spark: SparkSession, path: str) -> DataFrame:
    return apply_command(spark, path, "remove_resource")


def write_command_batches(spark: SparkSession, path: str) -> DataFrame:
    """Apply and save the batch of every command on its own; return what each changed."""
    tables, requests = load_tables(spark, path), load_requests(spark, path)

    def saved(command: str) -> DataFrame:
        result = COMMAND_JOBS[command](tables, requests)
        _batches.write_batch(tables, result, _batches.fresh_folder(spark, command))
        return _batches.batch_changes(tables, command, result)

    with ThreadPoolExecutor(max_workers=4) as pool:  # batches are independent
        changes = list(pool.map(saved, COMMAND_JOBS))
    return _batches.count_changes(reduce(DataFrame.unionByName, changes), list(COMMAND_JOBS))


def quarantine_malformed_requests(spark: SparkSession, path: str) -> DataFrame:
    quarantined = _feed.quarantine_malformed_requests(load_requests(spark, path, normalize=False))
    return _batches.write_table(quarantined, _batches.fresh_folder(spark, "quarantine"))


def assign_ids(spark: SparkSession, path: str) -> DataFrame:
    return _feed.assign_resource_ids(load_requests(spark, path), load_tables(spark, path).resources)


def apply_defaults(spark: SparkSession, path: str) -> DataFrame:
    """Rows that each command's batch inserts or updates, with the defaults and times they got."""
    tables, requests = load_tables(spark, path), load_requests(spark, path)

    def saved(command: str) -> DataFrame:
        rows = _batches.written_rows(tables, command, COMMAND_JOBS[command](tables, requests))
        return _batches.write_table(rows, _batches.fresh_folder(spark, f"{command}-rows"))

    with ThreadPoolExecutor(max_workers=4) as pool:  # batches are independent
        return reduce(DataFrame.unionByName, pool.map(saved, COMMAND_JOBS))


def apply_command_requests(spark: SparkSession, path: str) -> DataFrame:
    """Apply the whole feed and save tables, audit rows, outcomes and quarantined requests in a fresh folder."""
    return _replay.apply_command_requests_job(spark, path, _batches.fresh_folder(spark, "feed"))


def audit_log(spark: SparkSession, path: str) -> DataFrame:
    return _replay.apply_feed(load_tables(spark, path), load_requests(spark, path, normalize=False)).audit


def explain_rejected_requests(spark: SparkSession, path: str) -> DataFrame:
    applied = _replay.apply_feed(load_tables(spark, path), load_requests(spark, path, normalize=False))
    return history.explain_rejected_requests(applied.rejections)


def grant_history(spark: SparkSession, path: str) -> DataFrame:
    tables, requests = load_tables(spark, path), load_requests(spark, path, normalize=False)
    periods = _replay.apply_feed(tables, requests).grants
    held = history.grant_history(periods, tables.resource_access, requests)
    return _batches.write_table(held, _batches.fresh_folder(spark, "grant-history"))


def export_feed_changes(spark: SparkSession, path: str) -> DataFrame:
    """Apply the whole feed, save new rows and deleted ids per table, and list what changed."""
    tables = load_tables(spark, path)
    applied = _replay.apply_feed(tables, load_requests(spark, path, normalize=False))
    _store.save_changes(tables, applied.changes, _batches.fresh_folder(spark, "feed-changes"))
    return _feed_reports.feed_changes_by_row(tables, applied)


def constraint_violations_after_feed(spark: SparkSession, path: str) -> DataFrame:
    """Apply the whole feed, save its changes, and bring the report of broken table rules up to date with them."""
    tables = load_tables(spark, path)
    applied = _replay.apply_feed(tables, load_requests(spark, path, normalize=False))
    folder = _batches.fresh_folder(spark, "feed-changes")
    _store.save_changes(tables, applied.changes, folder)
    changed = {name: _store.changed_keys(spark, folder, name) for name in applied.changes if name in constraints.CHECKED_TABLES}
    report = constraints.recheck_constraints(tables, _store.with_changes(tables, folder), changed, check_constraints(spark, path))
    return _batches.write_table(report, _batches.fresh_folder(spark, "violations"))


def notify_document_owners(spark: SparkSession, path: str) -> DataFrame:
    tables = load_tables(spark, path)
    applied = _replay.apply_feed(tables, load_requests(spark, path, normalize=False))
    notices = _feed_reports.notify_document_owners(tables, applied)
    return _batches.write_table(notices, _batches.fresh_folder(spark, "notices"))


def route_grant_requests(spark: SparkSession, path: str) -> DataFrame:
    return reviews.route_grant_requests(load_tables(spark, path), load_requests(spark, path))


def ingest_governance_tables(spark: SparkSession, path: str) -> DataFrame:
    return _ingest.ingest_governance_tables(spark, path, _batches.fresh_folder(spark, "ingested"))


def publish_access_reports(spark: SparkSession, path: str) -> DataFrame:
    """Publish the reports where every run does, so that a complete run takes the place of the one before."""
    return _publish.publish_access_reports(spark, load_tables(spark, path), _batches.shared_folder(spark, "reports"))


def stream_dedupe_requests(spark: SparkSession, path: str) -> DataFrame:
    return _stream_feed.stream_dedupe_requests(spark, os.path.join(path, "requests.parquet"))


def stream_request_counts_hourly(spark: SparkSession, path: str) -> DataFrame:
    return _stream_feed.stream_request_counts_hourly(spark, os.path.join(path, "requests.parquet"))


def stream_command_requests(spark: SparkSession, path: str) -> DataFrame:
    return _stream_apply.stream_command_requests(spark, os.path.join(path, "requests.parquet"), path)


def deduplicated_link_rows(spark: SparkSession, path: str) -> DataFrame:
    return audits.deduplicated_link_rows(load_tables(spark, path))


def feed_outcome_summary(spark: SparkSession, path: str) -> DataFrame:
    applied = _replay.apply_feed(load_tables(spark, path), load_requests(spark, path, normalize=False))
    return _replay.feed_outcome_summary(applied.outcomes)
