"""Sequence-style ids, feed quarantine and defaults."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from grantwise.functions.ids import assign_sequence, id_ranges
from grantwise.operators.changes import apply_defaults
from grantwise.sources.schemas import ALWAYS, DEFAULTS, NOW, SCHEMAS


def test_ids_are_consecutive_across_ranges(spark):
    """Also for ids that lie far apart, as those made from times do, which still give few ranges."""
    ids = [5, 7, 8, 100, 101, 250] + [10**15 + i * 10**12 for i in range(94)]
    df = spark.createDataFrame([(i, i % 2) for i in ids], "request_id long, kind int").repartition(3)
    splits = id_ranges(df, "request_id", rows=16)
    assert 5 <= len(splits) <= 8
    got = assign_sequence(df, "request_id", "new_id", 40, splits).orderBy("request_id").collect()
    assert [r["new_id"] for r in got] == list(range(41, 141))
    for kind in (0, 1):
        numbered = assign_sequence(df, "request_id", "new_id", 0, splits, within="kind").where(f"kind = {kind}")
        expected = sum(i % 2 == kind for i in ids)
        assert [r["new_id"] for r in numbered.orderBy("request_id").collect()] == list(range(1, expected + 1))


def _request(rid, command):
    row = {f.name: None for f in SCHEMAS["requests"].fields}
    row.update(request_id=rid, command=command, requested_at=dt.datetime(2025, 7, 1, 12))
    return tuple(row[f.name] for f in SCHEMAS["requests"].fields)


def test_defaults_fill_and_stamp(spark):
    now = dt.datetime(2025, 8, 1, 9)
    df = spark.createDataFrame(
        [(1, None, None, None), (2, 0, dt.datetime(2020, 1, 1), None)],
        "access_id long, is_manager_granted int, granted_at timestamp_ntz, created_at timestamp_ntz",
    )
    got = apply_defaults(df, "resource_access", "insert", F.lit(now)).orderBy("access_id").collect()
    assert (got[0]["is_manager_granted"], got[0]["granted_at"]) == (None, now)
    assert (got[1]["is_manager_granted"], got[1]["granted_at"]) == (0, dt.datetime(2020, 1, 1))
    omitted = apply_defaults(df.drop("is_manager_granted"), "resource_access", "insert", F.lit(now))
    assert [r["is_manager_granted"] for r in omitted.collect()] == [0, 0]


@pytest.mark.parametrize(("mode", "table", "column"), [(m, t, c) for m, tables in DEFAULTS.items() for t, cs in tables.items() for c in cs])
def test_every_declared_default_is_filled(spark, mode, table, column):
    """Each rule fills its column on a row that comes without it; only some replace a given value."""
    now, given = dt.datetime(2025, 8, 1, 9), dt.datetime(2020, 1, 1)
    when, value = DEFAULTS[mode][table][column]
    stamp = now if value is NOW else value
    row = spark.createDataFrame([(1,)], "id long")
    assert apply_defaults(row, table, mode, F.lit(now)).first()[column] == stamp
    own = F.lit(given) if value is NOW else F.lit(7)
    kept = apply_defaults(row.withColumn(column, own), table, mode, F.lit(now)).first()[column]
    assert kept == (stamp if when == ALWAYS else given if value is NOW else 7)
