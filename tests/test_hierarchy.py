"""Hierarchy climbing on hand-made departments: deep chains, cycles, dangling parents."""

from grantwise.operators.hierarchy import department_subtree_access, department_tree

DEPT_SCHEMA = "department_id long, name string, manager_id long, parent_id long"


def _tree(spark, rows):
    df = spark.createDataFrame(rows, DEPT_SCHEMA)
    return {r["department_id"]: (r["root_id"], r["depth"], r["path"]) for r in department_tree(df).collect()}


def test_roots_paths_and_depths(spark):
    got = _tree(spark, [(1, "a", None, None), (2, "b", None, 1), (3, "c", None, 2), (4, "d", None, None)])
    assert got == {1: (1, 0, [1]), 2: (1, 1, [1, 2]), 3: (1, 2, [1, 2, 3]), 4: (4, 0, [4])}


def test_deep_chain_resolves(spark):
    n = 70
    rows = [(1, "root", None, None)] + [(i, f"d{i}", None, i - 1) for i in range(2, n + 1)]
    got = _tree(spark, rows)
    assert got[n] == (1, n - 1, list(range(1, n + 1)))
    assert all(got[i][1] == i - 1 for i in range(1, n + 1))


def test_cycles_and_dangling_parents_give_nulls(spark):
    rows = [
        (1, "root", None, None),
        (2, "self", None, 2),
        (3, "loop a", None, 4),
        (4, "loop b", None, 3),
        (5, "under loop", None, 3),
        (6, "orphan", None, 99),
        (7, "under orphan", None, 6),
        (8, "fine", None, 1),
    ]
    got = _tree(spark, rows)
    for d in (2, 3, 4, 5, 6, 7):
        assert got[d] == (None, None, None)
    assert got[8] == (1, 1, [1, 8])


def test_subtree_counts_each_department_once_on_cycles(spark):
    depts = spark.createDataFrame(
        [(1, "root", None, None), (2, "child", None, 1), (3, "loop a", None, 4), (4, "loop b", None, 3),
         (5, "orphan", None, 99)],
        DEPT_SCHEMA,
    )
    emps = spark.createDataFrame(
        [(10, "a", "x", 2, 1, None, None), (11, "b", "y", 1, 1, None, None), (12, "c", "z", 3, 1, None, None),
         (13, "d", "w", None, 1, None, None), (14, "e", "v", 42, 1, None, None)],
        "employee_id long, first_name string, last_name string, department_id long, allow_access int,"
        " created_at timestamp_ntz, updated_at timestamp_ntz",
    )
    grants = spark.createDataFrame(
        [(1, 1, 10, 11, None, 0), (2, 1, 10, 11, None, 0), (3, 2, 12, 11, None, 1), (4, 2, 13, 11, None, 0)],
        "access_id long, resource_id long, employee_id long, granted_by long, granted_at timestamp_ntz,"
        " is_manager_granted int",
    )
    got = {r["department_id"]: tuple(r)[1:] for r in department_subtree_access(depts, emps, grants).collect()}
    assert got[1] == (2, 2, 2)
    assert got[2] == (1, 1, 2)
    assert got[3] == (2, 1, 1)
    assert got[4] == (2, 1, 1)
    assert got[5] == (1, 0, 0)
