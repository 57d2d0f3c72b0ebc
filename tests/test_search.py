"""Search filters, alone and combined, against a brute-force scan."""

import datetime as dt
import itertools
import os
import re

import pandas as pd
import pytest

from grantwise.operators.search import search_resources
from grantwise.sources.tables import load_tables


def _like(text, pattern):
    rx = "".join(".*" if ch == "%" else "." if ch == "_" else re.escape(ch) for ch in pattern)
    return text is not None and re.fullmatch(rx, text, re.DOTALL) is not None


def _brute(frames, text=None, category=None, tag=None, owner=None, lo=None, hi=None):
    res, emp, ver = frames["resources"], frames["employees"], frames["resource_versions"]
    maps, tags = frames["resource_category_mapping"], frames["resource_tags"]
    owners = set(emp["employee_id"])
    out = set()
    for r in res.itertuples():
        if r.owner_id not in owners:
            continue
        if owner is not None and r.owner_id != owner:
            continue
        ts = None if pd.isna(r.created_at) else r.created_at
        if lo is not None and (ts is None or ts < lo):
            continue
        if hi is not None and (ts is None or ts > hi):
            continue
        if category is not None and not ((maps["resource_id"] == r.resource_id) & (maps["category_id"] == category)).any():
            continue
        if tag is not None and not ((tags["resource_id"] == r.resource_id) & (tags["tag_id"] == tag)).any():
            continue
        if text:
            pattern = "%" + text.lower() + "%"
            title_ok = _like(None if r.title is None else r.title.lower(), pattern)
            contents = ver.loc[ver["resource_id"] == r.resource_id, "content"]
            if not title_ok and not any(_like(c.lower(), pattern) for c in contents if isinstance(c, str)):
                continue
        out.add(r.resource_id)
    return out


@pytest.fixture(scope="module")
def data(spark, data_dir):
    path = os.path.join(data_dir, "sf0.001")
    names = ["resources", "employees", "resource_versions", "resource_category_mapping", "resource_tags"]
    frames = {n: pd.read_parquet(os.path.join(path, f"{n}.parquet")) for n in names}
    return load_tables(spark, path), frames


def _run(t, **kw):
    df = search_resources(t.resources, t.employees, t.resource_versions, t.resource_category_mapping,
                          t.resource_tags, **kw)
    rows = df.collect()
    stamps = [r["created_at"] for r in rows if r["created_at"] is not None]
    assert stamps == sorted(stamps, reverse=True)
    return {r["resource_id"] for r in rows}


def test_all_filter_combinations(data):
    t, frames = data
    owner = int(frames["resources"]["owner_id"].value_counts().index[0])
    params = {
        "text": "lic_nse",
        "category": int(frames["resource_category_mapping"]["category_id"].mode()[0]),
        "tag": int(frames["resource_tags"]["tag_id"].mode()[0]),
        "owner": owner,
        "lo": dt.datetime(2021, 1, 1),
        "hi": dt.datetime(2025, 6, 30, 23, 59, 59),
    }
    names = {"text": "search_text", "category": "category_id", "tag": "tag_id", "owner": "owner_id",
             "lo": "created_from", "hi": "created_to"}
    for mask in itertools.product([False, True], repeat=6):
        chosen = {k: v for k, on in zip(params, mask) if on for v in [params[k]]}
        got = _run(t, **{names[k]: v for k, v in chosen.items()})
        assert got == _brute(frames, **chosen), chosen


def test_wildcards_backslash_and_old_versions(spark):
    ts = dt.datetime(2024, 1, 1)
    emp = spark.createDataFrame([(1, "Ann", "Lee", None, 1, None, None)],
                                "employee_id long, first_name string, last_name string, department_id long,"
                                " allow_access int, created_at timestamp_ntz, updated_at timestamp_ntz")
    res = spark.createDataFrame(
        [(1, "100% ready", 1, ts, None), (2, r"C:\temp\Report", 1, ts, None), (3, "ПОЛИТИКА доступа", 1, ts, None),
         (4, "plain", 1, ts, None), (5, "a_b", 1, ts, None), (6, "axb", 1, ts, None), (8, "ab", 1, ts, None), (7, "orphan", 99, ts, None)],
        "resource_id long, title string, owner_id long, created_at timestamp_ntz, updated_at timestamp_ntz")
    ver = spark.createDataFrame(
        [(1, 4, "old", "mentions secret plans", 1, ts, 1), (2, 7, "x", "secret", 1, ts, 1)],
        "version_id long, resource_id long, title string, content string, version_number long,"
        " created_at timestamp_ntz, created_by long")
    empty_links = spark.createDataFrame([], "resource_id long, category_id long, tag_id long")

    def find(text):
        return {r["resource_id"] for r in search_resources(res, emp, ver, empty_links, empty_links,
                                                            search_text=text).collect()}

    assert find("%") == {1, 2, 3, 4, 5, 6, 8}
    assert find("0% r") == {1}
    assert find("a_b") == {5, 6}
    assert find("\\temp\\") == {2}
    assert find("политика") == {3}
    assert find("secret") == {4}
    assert find("") == {1, 2, 3, 4, 5, 6, 8}
