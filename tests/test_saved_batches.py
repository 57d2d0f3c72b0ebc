"""What the saved command batches report about themselves, and the audit log of stored rows."""

import os

import pandas as pd

from grantwise.plans import stored
from grantwise.operators.changes import TableChange
from grantwise.plans import store as stores
from grantwise.sources.tables import load_tables
from tests.sequential_model import Model
from tests.test_commands import TABLES

INSERTS = ["grant_resource_access", "add_comment", "create_tag", "add_employee", "attach_file", "create_resource_version"]
UPDATES = {
    "update_access_setting": "employees", "create_resource_version": "resources", "update_category": "resource_categories",
    "update_comment": "resource_comments",
}
DELETES = ["revoke_resource_access", "revoke_granted_access", "remove_access_restriction", "remove_resource_category"]


def test_saved_batches_report_their_changes(spark, data_dir):
    path = os.path.join(data_dir, "odd")
    rows = {r["command"]: r.asDict() for r in stored.write_command_batches(spark, path).collect()}
    assert rows.keys() == stored.COMMAND_JOBS.keys()
    frames = {t: pd.read_parquet(os.path.join(path, f"{t}.parquet")) for t in TABLES}
    requests = pd.read_parquet(os.path.join(path, "requests.parquet"))
    for command, row in rows.items():
        statuses = [v[0] for v in Model(frames).apply(requests, commands={command}).values()]
        assert (row["accepted"], row["rejected"]) == (statuses.count("accepted"), statuses.count("rejected")), command
        logged = command not in ("revoke_granted_access", "restrict_access")
        assert row["audit_rows"] == row["accepted"] * logged, command
    assert all(rows[c]["inserted"] == rows[c]["accepted"] and not rows[c]["deleted"] for c in INSERTS)
    assert all(rows[c]["deleted"] == rows[c]["accepted"] and not rows[c]["inserted"] for c in DELETES)
    comments = rows["update_comment"]
    assert bool(comments["accepted"]) == bool(comments["updated"]) and comments["updated"] <= comments["accepted"]


def test_every_stored_row_gets_an_audit_entry(spark, data_dir):
    path = os.path.join(data_dir, "odd")
    log = stored.backfill_audit_log(spark, path).toPandas()
    assert log.groupby("table_name").size().to_dict() == {
        t: n for t in TABLES if (n := len(pd.read_parquet(os.path.join(path, f"{t}.parquet"))))
    }
    assert log[["row_id", "action_type", "entity_type", "details"]].notna().all(axis=None)
    grant = pd.read_parquet(os.path.join(path, "resource_access.parquet")).iloc[0]
    entry = log[(log["table_name"] == "resource_access") & (log["row_id"] == grant["access_id"])].iloc[0]
    assert entry["details"] == f"access granted to resource {grant['resource_id']} for employee {grant['employee_id']}"
    assert entry["performed_by"] == grant["granted_by"]


def test_rows_of_every_command_are_stamped(spark, data_dir):
    path = os.path.join(data_dir, "odd")
    rows = stored.apply_defaults(spark, path).toPandas()
    counts = rows.groupby(["command", "table_name", "mode"]).size().to_dict()
    frames = {t: pd.read_parquet(os.path.join(path, f"{t}.parquet")) for t in TABLES}
    requests = pd.read_parquet(os.path.join(path, "requests.parquet"))
    for command in stored.COMMAND_JOBS:
        accepted = [v[0] for v in Model(frames).apply(requests, commands={command}).values()].count("accepted")
        logged = command not in ("revoke_granted_access", "restrict_access")
        assert counts.get((command, "logs", "insert"), 0) == accepted * logged, command
        if command in INSERTS:
            assert sum(n for (c, t, m), n in counts.items() if c == command and t != "logs" and m == "insert") == accepted, command
        if command in UPDATES:
            assert bool(accepted) == ((command, UPDATES[command], "update") in counts) or command == "update_category"
    stamped = rows[rows["table_name"].isin(["employees", "resources", "resource_comments"])]
    untimed = requests["requested_at"].isna().sum()  # rows of these requests have no time
    assert stamped[stamped["mode"] == "insert"]["created_at"].isna().sum() <= untimed
    assert stamped[stamped["mode"] == "update"]["updated_at"].isna().sum() <= untimed
    assert (rows[(rows["command"] == "add_employee") & (rows["table_name"] == "employees")]["allow_access"] == 1).all()


def test_only_touched_parts_are_written(spark, data_dir, monkeypatch, tmp_path):
    """A small change leaves the files of other parts alone, also if it deletes all rows of a part."""
    monkeypatch.setattr(stores, "PART_IDS", 1000)
    given = load_tables(spark, os.path.join(data_dir, "sf0.01"))
    store, grants = str(tmp_path / "store"), given.resource_access

    def save(name, **change):
        stores.save_changes(stores.load_store(spark, store, given), {"resource_access": TableChange(**change)}, str(tmp_path / name))
        assert stores.merge_changes(given, str(tmp_path / name), store) == ["resource_access"]
        parts = {p.name: {f.name for f in p.glob("*.parquet")} for p in (tmp_path / "store" / "resource_access").glob("part=*")}
        held = stores.load_store(spark, store, given).resource_access.toPandas().set_index("access_id").sort_index()
        return parts, held

    expected = pd.read_parquet(os.path.join(data_dir, "sf0.01", "resource_access.parquet")).set_index("access_id").sort_index()
    ids = expected.index
    first, changed, emptied, new = ids[0], ids[1500], ids[-1500] // 1000, 10**9
    before, _ = save("first", deleted=grants.where(f"access_id = {first}").select("access_id"))
    after, held = save(
        "second",
        inserted=grants.where(f"access_id = {changed}").selectExpr(f"bigint({new}) as access_id", *grants.columns[1:]),
        updated=grants.where(f"access_id = {changed}").selectExpr("access_id", "7 as is_manager_granted"),
        deleted=grants.where(f"access_id div 1000 = {emptied}").select("access_id"),
    )
    touched = {f"part={changed // 1000}", f"part={emptied}", f"part={new // 1000}"}
    assert {part for part in after if after[part] != before.get(part)} == touched
    expected.loc[new] = expected.loc[changed]
    expected.loc[changed, "is_manager_granted"] = 7
    expected = expected.drop([first, *ids[ids // 1000 == emptied]]).sort_index()
    pd.testing.assert_frame_equal(held, expected, check_dtype=False)
