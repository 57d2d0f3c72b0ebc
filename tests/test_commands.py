"""Set-based command batches against the one-at-a-time model."""

import os

import pandas as pd
import pytest

from grantwise.plans.stored import COMMAND_JOBS
from grantwise.sources.tables import load_requests, load_tables
from tests.sequential_model import Model

TABLES = [
    "departments", "employees", "resources", "resource_access", "access_restrictions",
    "resource_versions", "resource_categories", "resource_category_mapping", "tags",
    "resource_tags", "resource_comments",
]


def _pandas(path):
    return {t: pd.read_parquet(os.path.join(path, f"{t}.parquet")) for t in TABLES}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, data_dir):
    path = os.path.join(data_dir, request.param)
    return path, _pandas(path), pd.read_parquet(os.path.join(path, "requests.parquet"))


@pytest.mark.parametrize("command", sorted(COMMAND_JOBS))
def test_batch_matches_sequential_model(spark, dataset, command):
    path, frames, requests = dataset
    expected = Model(frames).apply(requests, commands={command})
    result = COMMAND_JOBS[command](load_tables(spark, path), load_requests(spark, path))
    got = {
        r["request_id"]: (r["status"], r["error_code"], r["entity_id"])
        for r in result.outcomes.collect()
    }
    assert len(got) == len(expected)
    diffs = {k: (got.get(k), v) for k, v in expected.items() if got.get(k) != v}
    assert not diffs, list(diffs.items())[:5]
