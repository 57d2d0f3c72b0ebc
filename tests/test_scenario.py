"""A small organisation built, used and partly taken down again by one feed over empty tables."""

import datetime as dt

import pytest
from grantwise.plans.replay import apply_feed
from grantwise.sources.schemas import GOVERNANCE_TABLES, SCHEMAS
from grantwise.sources.tables import GovernanceTables

START = dt.datetime(2025, 3, 4, 8)


def _feed(spark, *calls):
    """Requests numbered from 1, each (command, parameters)."""
    rows = []
    for number, (command, values) in enumerate(calls, start=1):
        row = dict.fromkeys(SCHEMAS["requests"].fieldNames())
        row |= {"request_id": number, "requested_at": START + dt.timedelta(hours=number), "command": command} | values
        rows.append(tuple(row.values()))
    return spark.createDataFrame(rows, SCHEMAS["requests"])


@pytest.fixture(scope="module")
def applied(spark):
    calls = [
        ("add_department", {"name": "Harbour office"}),
        *[("add_child_department", {"name": f"Pier {n}", "parent_id": n}) for n in range(1, 7)],
        ("add_employee", {"first_name": "Ines", "last_name": "Moreau", "department_id": 7}),
        ("add_employee", {"first_name": "Tom", "last_name": "Okoro", "department_id": 1}),
        ("add_resource", {"title": "Tide tables", "owner_id": 1}),
        ("remove_employee", {"employee_id": 2}),
        ("add_resource", {"title": "Mooring plan", "owner_id": 2}),
        ("update_access_setting", {"employee_id": 2, "allow_access": 0}),
        ("restrict_access", {"employee_id": 2, "restrict_all": 1}),
        ("create_tag", {"name": ""}),
        ("create_category", {"name": ""}),
        ("add_department", {"name": ""}),
    ]
    empty = GovernanceTables({t: spark.createDataFrame([], SCHEMAS[t]) for t in GOVERNANCE_TABLES})
    return apply_feed(empty, _feed(spark, *calls))


def test_outcomes(applied):
    errors = {r["request_id"]: r["error_code"] for r in applied.outcomes.collect()}
    assert {k: v for k, v in errors.items() if v} == {
        12: "-20002", 13: "-20002", 14: "-20030", 15: "NOT_NULL", 16: "NOT_NULL", 17: "NOT_NULL",
    }


def test_a_chain_of_new_departments_settles_at_once(applied):
    parents = {r["department_id"]: r["parent_id"] for r in applied.tables.departments.collect()}
    assert parents == {1: None, 2: 1, 3: 2, 4: 3, 5: 4, 6: 5, 7: 6}
    assert applied.rounds <= 4
