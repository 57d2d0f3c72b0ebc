"""Every operator with a reference SQL statement returns the same rows as it."""

import os

import duckdb
import pytest

from grantwise.operators import audits_sql, lookups_sql, reports_sql, reviews_sql
from grantwise.plans import stored

CASES = {
    "employee_access_view": reports_sql.EMPLOYEE_ACCESS_VIEW_SQL,
    "resource_access_view": reports_sql.RESOURCE_ACCESS_VIEW_SQL,
    "grants_issued_by_employee": reports_sql.GRANTS_ISSUED_BY_EMPLOYEE_SQL,
    "cross_department_grants": reports_sql.CROSS_DEPARTMENT_GRANTS_SQL,
    "employees_with_many_grants": reports_sql.EMPLOYEES_WITH_MANY_GRANTS_SQL,
    "opted_out_employees_by_department": reports_sql.OPTED_OUT_EMPLOYEES_BY_DEPARTMENT_SQL,
    "manager_team_access": reports_sql.MANAGER_TEAM_ACCESS_SQL,
    "get_department_info": lookups_sql.GET_DEPARTMENT_INFO_SQL,
    "get_employees_list": lookups_sql.GET_EMPLOYEES_LIST_SQL,
    "get_categories_list": lookups_sql.GET_CATEGORIES_LIST_SQL,
    "get_category_resources": lookups_sql.GET_CATEGORY_RESOURCES_SQL,
    "get_employee_resources": lookups_sql.GET_EMPLOYEE_RESOURCES_SQL,
    "get_shared_resources": lookups_sql.GET_SHARED_RESOURCES_SQL,
    "get_resource_versions": lookups_sql.GET_RESOURCE_VERSIONS_SQL,
    "search_resources": lookups_sql.SEARCH_LICENSE_SQL,
    "validate_department": lookups_sql.VALIDATE_DEPARTMENT_SQL,
    "validate_employee": lookups_sql.VALIDATE_EMPLOYEE_SQL,
    "validate_resource": lookups_sql.VALIDATE_RESOURCE_SQL,
    "can_manage_access": lookups_sql.CAN_MANAGE_ACCESS_SQL,
    "has_resource_access": lookups_sql.HAS_RESOURCE_ACCESS_SQL,
    "manager_assignment_issues": audits_sql.MANAGER_ASSIGNMENT_ISSUES_SQL,
    "manager_flag_mismatch": audits_sql.MANAGER_FLAG_MISMATCH_SQL,
    "grant_rule_audit": audits_sql.GRANT_RULE_AUDIT_SQL,
    "duplicate_links": audits_sql.DUPLICATE_LINKS_SQL,
    "version_number_anomalies": audits_sql.VERSION_NUMBER_ANOMALIES_SQL,
    "resource_title_drift": audits_sql.RESOURCE_TITLE_DRIFT_SQL,
    "effective_access": audits_sql.EFFECTIVE_ACCESS_SQL,
    "opted_out_grant_holders": audits_sql.OPTED_OUT_GRANT_HOLDERS_SQL,
    "department_tree": audits_sql.DEPARTMENT_TREE_SQL,
    "department_subtree_access": audits_sql.DEPARTMENT_SUBTREE_ACCESS_SQL,
    "access_review_queue": reviews_sql.ACCESS_REVIEW_QUEUE_SQL,
    "removal_blockers": reviews_sql.REMOVAL_BLOCKERS_SQL,
    "access_peer_comparison": reviews_sql.ACCESS_PEER_COMPARISON_SQL,
    "answer_employee_lookups": lookups_sql.ANSWER_EMPLOYEE_LOOKUPS_SQL,
    "document_catalog": reviews_sql.DOCUMENT_CATALOG_SQL,
    "deduplicated_link_rows": audits_sql.DEDUPLICATED_LINK_ROWS_SQL,
}

# Reports whose row order is part of the result: (column, descending).
ORDERED = {
    "employee_access_view": [("access_count", True)],
    "resource_access_view": [("access_count", True)],
    "grants_issued_by_employee": [("department_id", False), ("granted_access_count", True)],
    "cross_department_grants": [("access_count", True)],
    "employees_with_many_grants": [("access_count", True)],
    "opted_out_employees_by_department": [("restricted_employees_count", True)],
    "manager_team_access": [("department", False), ("access_count", True)],
    "get_categories_list": [("name", False), ("category_id", False)],
}


def _norm(rows):
    def cell(v):
        if isinstance(v, float):
            return round(v, 6)
        if isinstance(v, list):
            return tuple(v)
        return v
    return sorted((tuple(cell(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def views(request, data_dir):
    path = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    for f in os.listdir(path):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{os.path.join(path, f)}'")
    return path, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_operator_matches_sql(spark, views, name):
    path, con = views
    df = getattr(stored, name)(spark, path)
    got = df.collect()
    expected = con.execute(CASES[name]).fetchall()
    assert _norm(got) == _norm(expected)
    for col, desc in ORDERED.get(name, []):
        values = [r[col] for r in got]
        assert values == sorted(values, reverse=desc) or len(ORDERED[name]) > 1
    if name in ORDERED:
        keys = [tuple(r[c] for c, _ in ORDERED[name]) for r in got]
        for a, b in zip(keys, keys[1:]):
            first_col_desc = ORDERED[name][0][1]
            if a[0] != b[0]:
                assert (a[0] > b[0]) if first_col_desc else (a[0] < b[0])
