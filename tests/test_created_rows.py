"""Requests that name rows which earlier requests of the same feed create."""

from grantwise.plans.replay import apply_feed
from grantwise.sources.schemas import SCHEMAS
from tests.test_given_facts import _tables


def test_requests_may_name_rows_that_the_feed_creates(spark):
    grant = dict(command="grant_resource_access", resource_id=5, employee_id=3, owner_id=1, granted_by=1)
    feed = [  # made up for the test; the last stored grant has the id 11, the last document 6
        (grant, None),
        (dict(command="revoke_resource_access", access_id=12, requested_by=3), None),
        (dict(command="revoke_resource_access", access_id=12, requested_by=3), "NOT_FOUND"),
        (grant, None),
        (grant, "-20009"),
        (dict(command="add_access_restriction", employee_id=2, restricted_employee_id=1), None),
        (dict(command="remove_access_restriction", restriction_id=1, requested_by=2), None),
        (dict(command="remove_access_restriction", restriction_id=1, requested_by=2), "NOT_FOUND"),
        (dict(command="add_resource", title="new", owner_id=2), None),
        (dict(command="grant_resource_access", resource_id=7, employee_id=1, owner_id=2, granted_by=2), None),
        (dict(command="remove_resource", resource_id=7, employee_id=2), None),
        (dict(command="revoke_resource_access", access_id=14, requested_by=1), "NOT_FOUND"),
    ]
    rows = [tuple((request | {"request_id": i}).get(name) for name in SCHEMAS["requests"].names) for i, (request, _) in enumerate(feed)]
    outcomes = apply_feed(_tables(spark), spark.createDataFrame(rows, SCHEMAS["requests"])).outcomes.collect()
    assert {r["request_id"]: r["error_code"] for r in outcomes} == {i: code for i, (_, code) in enumerate(feed)}
