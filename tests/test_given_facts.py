"""What the given tables say about the keys that requests ask about."""

from pyspark.sql import functions as F

from grantwise.plans.decisions import KEY, _given_facts
from grantwise.sources.schemas import GOVERNANCE_TABLES, SCHEMAS
from grantwise.sources.tables import GovernanceTables


def _tables(spark):
    rows = {
        "employees": [dict(employee_id=e, first_name="a", last_name="b", department_id=1, allow_access=1) for e in (1, 2, 3)],
        "departments": [dict(department_id=1, name="d", manager_id=3)],
        "resources": [dict(resource_id=5, title="t", owner_id=1), dict(resource_id=6, title="u", owner_id=2)],
        "resource_access": [
            dict(access_id=10, resource_id=5, employee_id=2, granted_by=1), dict(access_id=11, resource_id=6, employee_id=1, granted_by=1),
        ],
        "resource_tags": [dict(resource_tag_id=7, resource_id=5, tag_id=8, assigned_by=1)],
        "resource_comments": [dict(comment_id=9, resource_id=5, employee_id=None, comment_text="c")],
    }
    return GovernanceTables({
        name: spark.createDataFrame([tuple(r.get(f.name) for f in SCHEMAS[name]) for r in rows.get(name, [])], SCHEMAS[name])
        for name in GOVERNANCE_TABLES
    })


def test_only_asked_keys_become_facts_each_counted_over_all_tables(spark):
    tables = _tables(spark)
    asked = [
        ("cites", 1, 0), ("cites", 1, 0), ("cites", 3, 0), ("children", 5, 0),
        ("held", 5, 2), ("held", 5, 1), ("grant", 11, 0), ("employee", 2, 0),
    ]
    asks = spark.createDataFrame(asked, "kind string, k1 long, k2 long").withColumn("name", F.lit(""))
    facts = {(r["kind"], r["k1"], r["k2"]): r for r in _given_facts(tables, asks.select(*KEY)).collect()}
    assert {key: r["n"] for key, r in facts.items()} == {
        ("cites", 1, 0): 5, ("children", 5, 0): 2, ("held", 5, 2): 1, ("grant", 11, 0): 1, ("employee", 2, 0): 1,
    }
    assert tuple(facts["grant", 11, 0]["v"]) == (6, 1, 1)
    assert facts["employee", 2, 0]["v"]["a"] == 3 and facts["employee", 2, 0]["w"]["f"] == 1


def test_all_asked_keys_are_joined_once_not_for_every_table(spark):
    asks = spark.range(100).selectExpr("if(id % 2 = 0, 'resource', 'tag') AS kind", "id AS k1", "0L AS k2", "'' AS name")
    plan = _given_facts(_tables(spark), asks.select(*KEY))._jdf.queryExecution().optimizedPlan().toString()
    assert len([line for line in plan.splitlines() if "Join" in line and "kind#" in line]) == 1
