"""A plain-Python model that applies governance requests one at a time.

It is the brute-force statement of the command rules that the set-based
Spark jobs must reproduce: every request sees every earlier accepted
effect.  It runs on small tables collected into memory, in tests only.
"""

from __future__ import annotations

import pandas as pd

KNOWN = {
    "grant_resource_access", "revoke_resource_access", "revoke_granted_access",
    "add_access_restriction", "remove_access_restriction", "restrict_access",
    "create_resource_version", "add_resource_category", "remove_resource_category",
    "add_tag_to_resource", "create_tag", "add_comment", "update_comment", "attach_file",
    "add_department", "add_child_department", "add_employee", "remove_employee",
    "update_access_setting", "create_category", "update_category", "delete_category",
    "add_resource", "remove_resource",
}


def _rows(df: pd.DataFrame):
    out = []
    for rec in df.to_dict("records"):
        out.append({k: (None if (v is None or (not isinstance(v, (str, bytes)) and pd.isna(v)))
                        else (None if v == "" else v)) for k, v in rec.items()})
    return out


def _long(s, n):
    return s is not None and len(s) > n


class Model:
    def __init__(self, tables: dict[str, pd.DataFrame]):
        t = {name: _rows(df) for name, df in tables.items()}
        self.dept = {r["department_id"]: dict(r) for r in t["departments"]}
        self.emp = {r["employee_id"]: dict(r) for r in t["employees"]}
        self.res = {r["resource_id"]: dict(r) for r in t["resources"]}
        self.grants = {r["access_id"]: dict(r) for r in t["resource_access"]}
        self.restr = {r["restriction_id"]: dict(r) for r in t["access_restrictions"]}
        self.versions = {r["version_id"]: dict(r) for r in t["resource_versions"]}
        self.cats = {r["category_id"]: dict(r) for r in t["resource_categories"]}
        self.mapping = {r["mapping_id"]: dict(r) for r in t["resource_category_mapping"]}
        self.tags = {r["tag_id"]: dict(r) for r in t["tags"]}
        self.rtags = {r["resource_tag_id"]: dict(r) for r in t["resource_tags"]}
        self.comments = {r["comment_id"]: dict(r) for r in t["resource_comments"]}
        self.files = {}
        self.seq = {
            "departments": max(self.dept, default=0), "employees": max(self.emp, default=0),
            "resources": max(self.res, default=0), "resource_access": max(self.grants, default=0),
            "access_restrictions": max(self.restr, default=0),
            "resource_versions": max(self.versions, default=0),
            "resource_categories": max(self.cats, default=0),
            "resource_category_mapping": max(self.mapping, default=0),
            "tags": max(self.tags, default=0), "resource_tags": max(self.rtags, default=0),
            "resource_comments": max(self.comments, default=0), "resource_files": 0,
        }

    def _next(self, table):
        self.seq[table] += 1
        return self.seq[table]

    def _mgr_of(self, emp_id):
        e = self.emp.get(emp_id)
        if e is None or e["department_id"] is None:
            return None
        d = self.dept.get(e["department_id"])
        return None if d is None else d["manager_id"]

    def _has_grant(self, res, emp):
        return any(g["resource_id"] == res and g["employee_id"] == emp for g in self.grants.values())

    # Each handler returns (error_code, entity_id).
    def grant_resource_access(self, q):
        res, emp, by = q["resource_id"], q["employee_id"], q["granted_by"]
        if res not in self.res:
            return "-20004", None
        if q["owner_id"] not in self.emp or emp not in self.emp or by not in self.emp:
            return "-20002", None
        is_mgr = by is not None and self._mgr_of(emp) == by
        if not is_mgr and self.res[res]["owner_id"] != by:
            return "-20006", None
        if self.emp[emp]["allow_access"] == 0:
            return "-20007", None
        if not is_mgr and any(r["employee_id"] == emp and r["restricted_employee_id"] == by
                              for r in self.restr.values()):
            return "-20008", None
        if self._has_grant(res, emp):
            return "-20009", None
        i = self._next("resource_access")
        self.grants[i] = dict(access_id=i, resource_id=res, employee_id=emp, granted_by=by,
                              granted_at=q["requested_at"], is_manager_granted=1 if is_mgr else 0)
        return None, i

    def _revoke(self, q, owner_policy):
        g = self.grants.get(q["access_id"])
        if g is None:
            return ("-20033" if owner_policy else "NOT_FOUND"), q["access_id"]
        by = q["requested_by"]
        is_mgr = by is not None and self._mgr_of(g["employee_id"]) == by
        if owner_policy:
            owner = self.res.get(g["resource_id"], {}).get("owner_id")
            if by is None or not (by == owner or is_mgr or by == g["employee_id"]):
                return "-20034", q["access_id"]
            if g["is_manager_granted"] == 1 and not is_mgr:
                return "-20035", q["access_id"]
        else:
            if by is None or (not is_mgr and by != g["granted_by"] and by != g["employee_id"]):
                return "-20010", q["access_id"]
            if g["is_manager_granted"] == 1 and not is_mgr:
                return "-20011", q["access_id"]
        del self.grants[q["access_id"]]
        return None, q["access_id"]

    def revoke_resource_access(self, q):
        return self._revoke(q, False)

    def revoke_granted_access(self, q):
        return self._revoke(q, True)

    def add_access_restriction(self, q):
        e, t = q["employee_id"], q["restricted_employee_id"]
        if e not in self.emp or t not in self.emp:
            return "-20002", None
        if any(r["employee_id"] == e and r["restricted_employee_id"] == t for r in self.restr.values()):
            return "-20012", None
        i = self._next("access_restrictions")
        self.restr[i] = dict(restriction_id=i, employee_id=e, restricted_employee_id=t,
                             created_at=q["requested_at"])
        return None, i

    def remove_access_restriction(self, q):
        r = self.restr.get(q["restriction_id"])
        if r is None:
            return "NOT_FOUND", q["restriction_id"]
        if q["requested_by"] is None or q["requested_by"] != r["employee_id"]:
            return "-20013", q["restriction_id"]
        del self.restr[q["restriction_id"]]
        return None, q["restriction_id"]

    def restrict_access(self, q):
        e, t = q["employee_id"], q["restricted_employee_id"]
        if e not in self.emp:
            return "-20030", e
        if t is not None:
            if t not in self.emp:
                return "-20031", e
            if self._mgr_of(e) == t:
                return "-20032", e
            rows = [k for k, r in self.restr.items()
                    if r["employee_id"] == e and r["restricted_employee_id"] == t]
            if q["restrict_all"] == 1:
                if not rows:
                    i = self._next("access_restrictions")
                    self.restr[i] = dict(restriction_id=i, employee_id=e, restricted_employee_id=t,
                                         created_at=q["requested_at"])
            else:
                for k in rows:
                    del self.restr[k]
        else:
            self.emp[e]["allow_access"] = 0 if q["restrict_all"] == 1 else 1
            self.emp[e]["updated_at"] = q["requested_at"]
        return None, e

    def update_access_setting(self, q):
        e = q["employee_id"]
        if e not in self.emp:
            return "-20002", e
        self.emp[e]["allow_access"] = q["allow_access"]
        self.emp[e]["updated_at"] = q["requested_at"]
        return None, e

    def create_resource_version(self, q):
        r = q["resource_id"]
        if r not in self.res:
            return "-20004", None
        if q["employee_id"] not in self.emp:
            return "PARENT_MISSING", None
        if q["title"] is None:
            return "NOT_NULL", None
        if _long(q["title"], 255):
            return "TOO_LONG", None
        top = max((v["version_number"] for v in self.versions.values() if v["resource_id"] == r), default=0)
        i = self._next("resource_versions")
        self.versions[i] = dict(version_id=i, resource_id=r, version_number=top + 1, title=q["title"])
        self.res[r]["title"] = q["title"]
        self.res[r]["updated_at"] = q["requested_at"]
        self.last_version_number = top + 1
        return None, i

    def _add_link(self, q, store, col, targets, missing, dup, table):
        if q[col] not in targets:
            return missing, None
        if any(v["resource_id"] == q["resource_id"] and v[col] == q[col] for v in store.values()):
            return dup, None
        if q["resource_id"] not in self.res or q["employee_id"] not in self.emp:
            return "PARENT_MISSING", None
        i = self._next(table)
        store[i] = {"resource_id": q["resource_id"], col: q[col], "assigned_by": q["employee_id"]}
        return None, i

    def add_resource_category(self, q):
        return self._add_link(q, self.mapping, "category_id", self.cats, "-20015", "-20016",
                              "resource_category_mapping")

    def add_tag_to_resource(self, q):
        return self._add_link(q, self.rtags, "tag_id", self.tags, "-20019", "-20020", "resource_tags")

    def remove_resource_category(self, q):
        if q["mapping_id"] not in self.mapping:
            return "NOT_FOUND", q["mapping_id"]
        if q["employee_id"] is not None and q["employee_id"] not in self.emp:
            return "PARENT_MISSING", q["mapping_id"]
        del self.mapping[q["mapping_id"]]
        return None, q["mapping_id"]

    def create_tag(self, q):
        n = q["name"]
        if n is not None and any(t["name"].lower() == n.lower() for t in self.tags.values()):
            return "-20021", None
        if n is None:
            return "NOT_NULL", None
        if _long(n, 50):
            return "TOO_LONG", None
        i = self._next("tags")
        self.tags[i] = dict(tag_id=i, name=n)
        return None, i

    def _may_use(self, q):
        r, e = q["resource_id"], q["employee_id"]
        if r is None or e is None:
            return False
        return self._has_grant(r, e) or (r in self.res and self.res[r]["owner_id"] == e)

    def add_comment(self, q):
        if not self._may_use(q):
            return "-20017", None
        if q["comment_text"] is None:
            return "NOT_NULL", None
        i = self._next("resource_comments")
        self.comments[i] = dict(comment_id=i, resource_id=q["resource_id"], employee_id=q["employee_id"])
        return None, i

    def update_comment(self, q):
        c = self.comments.get(q["comment_id"])
        if c is None:
            return "NOT_FOUND", q["comment_id"]
        if q["employee_id"] is None or q["employee_id"] != c["employee_id"]:
            return "-20018", q["comment_id"]
        if q["comment_text"] is None:
            return "NOT_NULL", q["comment_id"]
        return None, q["comment_id"]

    def attach_file(self, q):
        if not self._may_use(q):
            return "-20017", None
        if q["file_name"] is None or q["file_size"] is None:
            return "NOT_NULL", None
        if _long(q["file_name"], 255) or _long(q["file_type"], 100):
            return "TOO_LONG", None
        i = self._next("resource_files")
        self.files[i] = dict(file_id=i)
        return None, i

    def add_department(self, q, parent=None):
        if q["name"] is None:
            return "NOT_NULL", None
        if _long(q["name"], 100):
            return "TOO_LONG", None
        i = self._next("departments")
        self.new_departments.append(dict(department_id=i, name=q["name"], manager_id=q["manager_id"],
                                         parent_id=parent))
        return None, i

    def add_child_department(self, q):
        if q["parent_id"] not in self.dept:
            return "-20014", None
        return self.add_department(q, q["parent_id"])

    def add_employee(self, q):
        if q["department_id"] not in self.dept:
            return "-20001", None
        if q["first_name"] is None or q["last_name"] is None:
            return "NOT_NULL", None
        if _long(q["first_name"], 50) or _long(q["last_name"], 50):
            return "TOO_LONG", None
        i = self._next("employees")
        self.emp[i] = dict(employee_id=i, first_name=q["first_name"], last_name=q["last_name"],
                           department_id=q["department_id"], allow_access=1)
        return None, i

    def remove_employee(self, q):
        e = q["employee_id"]
        if e not in self.emp:
            return "-20002", e
        if any(d["manager_id"] == e for d in self.dept.values()):
            return "-20003", e
        cited = (
            any(r["owner_id"] == e for r in self.res.values())
            or any(g["employee_id"] == e or g["granted_by"] == e for g in self.grants.values())
            or any(r["employee_id"] == e or r["restricted_employee_id"] == e for r in self.restr.values())
            or any(v.get("created_by") == e for v in self.versions.values())
            or any(m["assigned_by"] == e for m in self.mapping.values())
            or any(m["assigned_by"] == e for m in self.rtags.values())
            or any(c["employee_id"] == e for c in self.comments.values())
        )
        if cited:
            return "CHILD_EXISTS", e
        del self.emp[e]
        return None, e

    def create_category(self, q):
        if q["name"] is None:
            return "NOT_NULL", None
        if _long(q["name"], 100) or _long(q["description"], 500):
            return "TOO_LONG", None
        i = self._next("resource_categories")
        self.cats[i] = dict(category_id=i, name=q["name"], description=q["description"])
        return None, i

    def update_category(self, q):
        c = q["category_id"]
        if c not in self.cats:
            return None, c
        if q["name"] is None:
            return "NOT_NULL", c
        if _long(q["name"], 100) or _long(q["description"], 500):
            return "TOO_LONG", c
        self.cats[c].update(name=q["name"], description=q["description"])
        return None, c

    def delete_category(self, q):
        c = q["category_id"]
        if any(m["category_id"] == c for m in self.mapping.values()):
            return "-20022", c
        self.cats.pop(c, None)
        return None, c

    def add_resource(self, q):
        if q["owner_id"] not in self.emp:
            return "-20002", None
        if q["title"] is None:
            return "NOT_NULL", None
        if _long(q["title"], 255):
            return "TOO_LONG", None
        i = self._next("resources")
        self.res[i] = dict(resource_id=i, title=q["title"], owner_id=q["owner_id"])
        return None, i

    def remove_resource(self, q):
        r = q["resource_id"]
        if r not in self.res:
            return "-20004", r
        if q["employee_id"] is None or q["employee_id"] != self.res[r]["owner_id"]:
            return "-20005", r
        if (any(v["resource_id"] == r for v in self.versions.values())
                or any(m["resource_id"] == r for m in self.mapping.values())
                or any(m["resource_id"] == r for m in self.rtags.values())
                or any(c["resource_id"] == r for c in self.comments.values())):
            return "CHILD_EXISTS", r
        for k in [k for k, g in self.grants.items() if g["resource_id"] == r]:
            del self.grants[k]
        del self.res[r]
        return None, r

    def apply(self, requests: pd.DataFrame, commands=None, isolate_departments=True):
        """Outcomes ``{request_id: (status, error_code, entity_id)}`` in request order.

        New departments join the table only after the batch when
        ``isolate_departments`` holds, as parents are looked up in the given
        table.
        """
        self.new_departments = []
        seen = set()
        out = {}
        for q in sorted(_rows(requests), key=lambda r: r["request_id"]):
            if q["request_id"] in seen:
                continue
            seen.add(q["request_id"])
            cmd = q["command"]
            if commands is not None and cmd not in commands:
                continue
            if cmd not in KNOWN:
                out[q["request_id"]] = ("invalid", "UNKNOWN_COMMAND", None)
                continue
            code, entity = getattr(self, cmd)(q)
            out[q["request_id"]] = ("accepted" if code is None else "rejected", code, entity)
            if not isolate_departments:
                for d in self.new_departments:
                    self.dept[d["department_id"]] = d
                self.new_departments = []
        for d in self.new_departments:
            self.dept[d["department_id"]] = d
        return out
