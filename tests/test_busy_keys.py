"""Facts as of each request, where one key has very many requests and where none has."""

from grantwise.plans import decisions
from grantwise.plans.decisions import BEGIN, KEY, _busy_shares, _facts_as_of

SPLITS = [float("-inf"), 100.0, 200.0, float("inf")]


def _feed(spark):
    """Employee 1 is asked about by every request and changed by every tenth, the others by one request each."""
    key = "'employee' AS kind, 0L AS k2, '' AS name"
    asks = spark.range(300).selectExpr("id AS request_id", "explode(map('employee', 1L, 'owner', id + 2)) AS (ask, k1)").selectExpr(
        "request_id", "ask", "k1", key.split(", ")[0], *key.split(", ")[1:])
    values = ["named_struct('a', {0}, 'b', CAST(NULL AS bigint), 'c', CAST(NULL AS bigint)) AS v", "named_struct('f', int({0} % 2)) AS w"]
    changes = spark.range(0, 300, 10).selectExpr("id AS at", "1L AS k1", *key.split(", "), "1L AS n", *[x.format("id") for x in values])
    given = spark.range(2, 302).selectExpr(f"{BEGIN} AS at", "id AS k1", *key.split(", "), "1L AS n", *[x.format("id") for x in values])
    return changes.unionByName(given), asks


def _found(facts):
    return {r["request_id"]: r["facts"] for r in facts.collect()}


def test_a_busy_key_cut_into_ranges_gives_the_same_facts(spark, monkeypatch):
    changes, asks = _feed(spark)
    monkeypatch.setattr(decisions, "RANGE_ROWS", 50)
    busy = _busy_shares(changes, asks)
    assert busy == [asks.where("k1 = 1").select(decisions._share()).first()[0]]
    cut = _found(_facts_as_of(changes, asks, SPLITS, busy))
    assert cut == _found(_facts_as_of(changes, asks, SPLITS, []))
    assert cut[205]["employee"]["n"] == 21 and cut[205]["employee"]["v"]["a"] == 200 and cut[205]["owner"]["v"]["a"] == 207


def test_a_long_feed_without_busy_keys_is_passed_over_once(spark):
    changes, asks = _feed(spark)
    assert _busy_shares(changes, asks) == []
    plan = _facts_as_of(changes.select("at", *KEY, "n", "v", "w"), asks, SPLITS, [])._jdf.queryExecution().optimizedPlan().toString()
    assert len([line for line in plan.splitlines() if "Window [" in line]) == 1
