"""What applying a feed stores on its way: texts once, and effects only of requests that are not settled."""

import datetime

import pytest

from grantwise.plans import decisions, replay
from grantwise.plans.decisions import KEY
from grantwise.sources.schemas import SCHEMAS
from tests.test_given_facts import _tables


@pytest.fixture(scope="module")
def applied(spark):
    """The outcomes of nine restrictions and one repeated, given twice, and all tables stored for them."""
    pairs = [(e, t) for e in (1, 2, 3) for t in (1, 2, 3)] + [(1, 2)]
    at = datetime.datetime(2024, 1, 1)
    calls = [  # made up for the test
        dict(request_id=i, command="add_access_restriction", employee_id=e, restricted_employee_id=t, requested_at=at)
        for i, (e, t) in enumerate(pairs, 1)
    ]
    rows = [tuple(call.get(f.name) for f in SCHEMAS["requests"]) for call in calls * 2]
    stored, materialize = [], decisions.materialize

    def kept(df):
        stored.append(materialize(df))
        return stored[-1]

    with pytest.MonkeyPatch.context() as patch:
        for module in (decisions, replay):
            patch.setattr(module, "materialize", kept)
        outcomes = replay.apply_feed(_tables(spark), spark.createDataFrame(rows, SCHEMAS["requests"])).outcomes.collect()
    return sorted((r["request_id"], r["error_code"]) for r in outcomes), stored


def test_texts_are_stored_once(applied):
    outcomes, stored = applied
    assert outcomes == [(i, None) for i in range(1, 10)] + [(10, "-20012")]
    assert len([df for df in stored if "comment_text" in df.columns]) == 1


def test_effects_of_settled_requests_are_not_worked_out_again(applied):
    effects = [df for df in applied[1] if df.columns[:8] == ["at", *KEY, "n", "v", "w"]]
    assert max(df.count() for df in effects) == 10  # the repeated one too, until it is decided again
    assert effects[-1].count() == 0
