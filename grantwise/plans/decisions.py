"""Decide a mixed command feed as a whole, each request seeing the effects of earlier ones.

Everything a decision depends on is a *fact*: a count under a key, such as "employee
12 exists", "document 5 is granted to employee 12" or "employee 12 is cited by 7
rows", sometimes with values, such as a document's owner.  The given tables set the
facts at the start and accepted requests change them, so the facts as of a request are
running totals and last values, found for all requests at once by one window over the
changes and the questions under each key.

Which requests are accepted is not known beforehand, so deciding is repeated: decisions
give changes, changes give facts, facts give decisions.  The earliest request is decided
by the given tables alone, and every later one is right once all earlier ones are, so the
result of applying requests one at a time is the only one that stays the same.  Only
requests that ask about a key whose changes differ from the round before are decided
again; when no change differs, all are settled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantwise.functions.columns import flag, too_long
from grantwise.functions.ids import RANGE_ROWS, assign_sequence, id_ranges, with_range
from grantwise.plans.feed import distinct_requests
from grantwise.session import materialize
from grantwise.sources.schemas import key_column
from grantwise.sources.tables import GovernanceTables

#: Before every request.
BEGIN = -(1 << 62)

#: The table that each command adds a row to; ``restrict_access`` does so only sometimes.
CREATES = {
    "add_employee": "employees",
    "add_department": "departments",
    "add_child_department": "departments",
    "add_resource": "resources",
    "grant_resource_access": "resource_access",
    "add_access_restriction": "access_restrictions",
    "restrict_access": "access_restrictions",
    "create_resource_version": "resource_versions",
    "create_category": "resource_categories",
    "add_resource_category": "resource_category_mapping",
    "create_tag": "tags",
    "add_tag_to_resource": "resource_tags",
    "add_comment": "resource_comments",
    "attach_file": "resource_files",
}

#: Kinds of facts that tell of single rows by their id, with the table that holds these.
ROWS = {
    "employee": "employees", "department": "departments", "resource": "resources", "grant": "resource_access",
    "restriction": "access_restrictions", "category": "resource_categories", "mapping": "resource_category_mapping",
    "tag": "tags", "comment": "resource_comments",
}

# A key is a kind of fact, one or two ids and, for tag names, a text.  Ids come first, since
# they tell most keys apart.
KEY = ["k1", "k2", "kind", "name"]
_VALUES = "struct<a: bigint, b: bigint, c: bigint>"
_SETTING = "struct<f: int>"
c = F.col


def _fact(kind: str, k1: str, k2: str = "0", n: str = "1", values: tuple = (), setting: str | None = None, name: str = "''") -> str:
    """SQL for a change of ``n`` to a fact, which may also set up to three ids and one setting."""
    ids = ", ".join(f"'{part}', bigint({value})" for part, value in zip("abc", [*values, "NULL", "NULL"]))
    v = f"named_struct({ids})" if values else f"CAST(NULL AS {_VALUES})"
    w = f"named_struct('f', int({setting}))" if setting else f"CAST(NULL AS {_SETTING})"
    return (
        f"named_struct('kind', '{kind}', 'k1', bigint({k1}), 'k2', bigint({k2}), 'name', {name}, 'n', bigint({n}), 'v', {v}, 'w', {w})"
    )


def _array(*facts: str) -> str:
    return f"array({', '.join(facts)})"


def _rows_of(rows: DataFrame, structs: str, *keep: str | Column) -> DataFrame:
    """One row per struct in the SQL array ``structs``; keys with a missing id are left out."""
    return rows.select(*keep, F.expr(f"inline({structs})")).where("k1 is not null and k2 is not null and name is not null")


def _case(arrays: dict[str, str]) -> str:
    return "CASE command " + " ".join(f"WHEN '{command}' THEN {array}" for command, array in arrays.items()) + " END"


# --- what requests ask ----------------------------------------------------------

#: Per command, the facts it is decided by: a name, the kind of fact and the columns with its key.
#: ``s1`` and ``s2`` are ids held by the grant or restriction that the request names.
_REVOKES = (("grant", "grant", "access_id"), ("gone", "gone", "s1"), ("resource", "resource", "s1"), ("employee", "employee", "s2"))
_USES = (("held", "held", "resource_id", "employee_id"), ("gone", "gone", "resource_id"), ("resource", "resource", "resource_id"))
_EMPLOYEE, _RESOURCE = ("employee", "employee", "employee_id"), ("resource", "resource", "resource_id")
_TARGET, _REFUSES = ("target", "employee", "restricted_employee_id"), ("refuses", "refuses", "employee_id", "restricted_employee_id")
ASKS: dict[str, tuple[tuple[str, ...], ...]] = {
    "grant_resource_access": (
        _RESOURCE, ("owner", "employee", "owner_id"), _EMPLOYEE, ("grantor", "employee", "granted_by"),
        ("refuses", "refuses", "employee_id", "granted_by"), ("held", "held", "resource_id", "employee_id"),
    ),
    "revoke_resource_access": _REVOKES,
    "revoke_granted_access": _REVOKES,
    "add_access_restriction": (_EMPLOYEE, _TARGET, _REFUSES),
    "remove_access_restriction": (("restriction", "restriction", "restriction_id"), ("lifted", "lifted", "s1", "s2")),
    "restrict_access": (_EMPLOYEE, _TARGET, _REFUSES),
    "update_access_setting": (_EMPLOYEE,),
    "create_resource_version": (_RESOURCE, _EMPLOYEE),
    "add_resource_category": (
        ("target", "category", "category_id"), ("linked", "filed", "resource_id", "category_id"), _RESOURCE, _EMPLOYEE,
    ),
    "add_tag_to_resource": (("target", "tag", "tag_id"), ("linked", "tagged", "resource_id", "tag_id"), _RESOURCE, _EMPLOYEE),
    "remove_resource_category": (("mapping", "mapping", "mapping_id"), _EMPLOYEE),
    "create_tag": (("named", "tag name", "lower_name"),),
    "add_comment": _USES,
    "attach_file": _USES,
    "update_comment": (("comment", "comment", "comment_id"),),
    "update_category": (("category", "category", "category_id"),),
    "delete_category": (("category", "category", "category_id"), ("used", "category use", "category_id")),
    "add_child_department": (("department", "department", "parent_id"),),
    "add_employee": (("department", "department", "department_id"),),
    "remove_employee": (_EMPLOYEE, ("manages", "manages", "employee_id"), ("cited", "cites", "employee_id")),
    "add_resource": (("owner", "employee", "owner_id"),),
    "remove_resource": (_RESOURCE, ("children", "children", "resource_id")),
}


def _by_command(parts: dict[str, Column]) -> Column:
    chain = None
    for command, value in parts.items():
        hit = c("command") == command
        chain = F.when(hit, value) if chain is None else chain.when(hit, value)
    return chain


def _asks(requests: DataFrame) -> DataFrame:
    """(request_id, ask and its key) for everything the requests are decided by."""

    def key(ask: str, kind: str, k1: str, k2: str = "0") -> str:
        k1, name = ("0", k1) if k1 == "lower_name" else (k1, "''")
        return f"named_struct('ask', '{ask}', 'kind', '{kind}', 'k1', bigint({k1}), 'k2', bigint({k2}), 'name', {name})"

    return _rows_of(requests, _case({command: _array(*[key(*a) for a in asks]) for command, asks in ASKS.items()}), "request_id")


# --- what the given tables say --------------------------------------------------


#: Columns that cite people and documents, by table.
_CITES = {
    "resources": ("owner_id",), "resource_access": ("employee_id", "granted_by"),
    "access_restrictions": ("employee_id", "restricted_employee_id"), "resource_versions": ("created_by",),
    "resource_category_mapping": ("assigned_by",), "resource_tags": ("assigned_by",), "resource_comments": ("employee_id",),
}
_CHILDREN = dict.fromkeys(("resource_versions", "resource_category_mapping", "resource_tags", "resource_comments"), ("resource_id",))


def _given_facts(t: GovernanceTables, asks: DataFrame) -> DataFrame:
    """The facts of the given tables that ``asks`` ask about, one row per key.

    Grants and citations are by far the most facts, so they are looked up by their bare
    ids; only what is asked about is counted and made a fact.
    """

    def asked(kind: str, *ids: str) -> DataFrame:
        return asks.where(c("kind") == kind).select(*[c(key).alias(name) for key, name in zip(("k1", "k2"), ids)])

    def few(kind: str, name: str) -> DataFrame:
        # Stored by themselves, so that Spark knows how few they are and need not shuffle the tables to find them.
        return materialize(asked(kind, name).distinct())

    def counted(kind: str, columns: dict[str, tuple[str, ...]]) -> DataFrame:
        ids = reduce(DataFrame.unionByName, [t[table].select(F.explode(F.array(*names)).alias("id")) for table, names in columns.items()])
        counts = ids.join(few(kind, "id"), "id", "left_semi").groupBy("id").agg(F.count(F.lit(1)).alias("citing"))
        return _rows_of(counts, _array(_fact(kind, "id", n="citing")))

    pair = ["resource_id", "employee_id"]
    grants = t.resource_access.select("access_id", *pair, "granted_by", "is_manager_granted")
    named = grants.join(few("grant", "access_id"), "access_id", "left_semi")
    held = t.resource_access.select(*pair).join(asked("held", *pair), pair, "left_semi")
    employees = t.employees.join(t.departments.select("department_id", "manager_id"), "department_id", "left")
    parts = [
        (employees, [_fact("employee", "employee_id", values=("manager_id",), setting="allow_access")]),
        (t.departments, [_fact("department", "department_id", values=("manager_id",)), _fact("manages", "manager_id")]),
        (t.resources, [_fact("resource", "resource_id", values=("owner_id",))]),
        (t.access_restrictions, [
            _fact("restriction", "restriction_id", values=("employee_id", "restricted_employee_id")),
            _fact("refuses", "employee_id", "restricted_employee_id"),
        ]),
        (t.resource_categories, [_fact("category", "category_id")]),
        (t.resource_category_mapping, [
            _fact("mapping", "mapping_id", values=("resource_id", "category_id", "assigned_by")),
            _fact("filed", "resource_id", "category_id"), _fact("category use", "category_id"),
        ]),
        (t.tags, [_fact("tag", "tag_id"), _fact("tag name", "0", name="lower(name)")]),
        (t.resource_tags, [_fact("tagged", "resource_id", "tag_id")]),
        (t.resource_comments, [_fact("comment", "comment_id", values=("employee_id", "resource_id"))]),
    ]
    # An inner join with distinct keys, since a semi join would be made for every table of the union, with all keys each time.
    others = reduce(DataFrame.unionByName, [_rows_of(rows, _array(*facts)) for rows, facts in parts]).join(
        asks.select(*KEY).distinct(), KEY)
    grant = _fact("grant", "access_id", values=("resource_id", "employee_id", "granted_by"), setting="is_manager_granted")
    found = [
        others, _rows_of(named, _array(grant)), _rows_of(held, _array(_fact("held", *pair))),
        counted("cites", _CITES), counted("children", _CHILDREN),
    ]
    return reduce(DataFrame.unionByName, found).groupBy(*KEY).agg(F.sum("n").alias("n"), F.max("v").alias("v"), F.max("w").alias("w"))


# --- what accepted requests change ----------------------------------------------


def _effects() -> dict[str, str]:
    """Per command, the facts that an accepted request changes.

    ``new_id`` is the id of the row it created, NULL if no request asks about that row;
    ``v`` and ``total`` are what it was decided by.
    """
    restriction = [
        _fact("restriction", "new_id", values=("employee_id", "restricted_employee_id", "request_id")),
        _fact("refuses", "employee_id", "restricted_employee_id"),
        _fact("cites", "employee_id"), _fact("cites", "restricted_employee_id"),
    ]
    lifted = [
        _fact("refuses", "employee_id", "restricted_employee_id", n="-total"),
        _fact("cites", "employee_id", n="-total"), _fact("cites", "restricted_employee_id", n="-total"),
        _fact("lifted", "employee_id", "restricted_employee_id", values=("request_id",)),
    ]
    setting = _array(_fact("employee", "employee_id", n="0", setting="if(restrict_all = 1, 0, 1)"))
    link = [_fact("children", "resource_id"), _fact("cites", "employee_id")]
    revoked = _array(
        _fact("grant", "access_id", n="-1"), _fact("held", "v.a", "v.b", n="-1"),
        _fact("cites", "v.b", n="-1"), _fact("cites", "v.c", n="-1"),
    )
    department = _array(_fact("department", "new_id", values=("manager_id",)), _fact("manages", "manager_id"))
    return {
        "add_department": department,
        "add_child_department": department,
        "add_employee": _array(_fact("employee", "new_id", values=("v.a",), setting="1")),
        "remove_employee": _array(_fact("employee", "employee_id", n="-1")),
        "update_access_setting": _array(_fact("employee", "employee_id", n="0", setting="allow_access")),
        "add_resource": _array(_fact("resource", "new_id", values=("owner_id",)), _fact("cites", "owner_id")),
        "remove_resource": _array(
            _fact("resource", "resource_id", n="-1"), _fact("gone", "resource_id"), _fact("cites", "employee_id", n="-1")),
        "grant_resource_access": _array(
            _fact("grant", "new_id", values=("resource_id", "employee_id", "granted_by"), setting="flag_value"),
            _fact("held", "resource_id", "employee_id"), _fact("cites", "employee_id"), _fact("cites", "granted_by")),
        "revoke_resource_access": revoked,
        "revoke_granted_access": revoked,
        "add_access_restriction": _array(*restriction),
        "remove_access_restriction": _array(
            _fact("restriction", "restriction_id", n="-1"), _fact("refuses", "v.a", "v.b", n="-1"),
            _fact("cites", "v.a", n="-1"), _fact("cites", "v.b", n="-1")),
        "restrict_access": f"""CASE WHEN restricted_employee_id IS NULL THEN {setting}
            WHEN restrict_all = 1 THEN if(creates, {_array(*restriction)}, NULL) ELSE {_array(*lifted)} END""",
        "create_resource_version": _array(*link),
        "create_category": _array(_fact("category", "new_id")),
        "delete_category": f"if(total > 0, {_array(_fact('category', 'category_id', n='-1'))}, NULL)",
        "add_resource_category": _array(
            _fact("mapping", "new_id", values=("resource_id", "category_id", "employee_id")),
            _fact("filed", "resource_id", "category_id"), _fact("category use", "category_id"), *link),
        "remove_resource_category": _array(
            _fact("mapping", "mapping_id", n="-1"), _fact("filed", "v.a", "v.b", n="-1"), _fact("category use", "v.b", n="-1"),
            _fact("children", "v.a", n="-1"), _fact("cites", "v.c", n="-1")),
        "create_tag": _array(_fact("tag", "new_id"), _fact("tag name", "0", name="lower_name")),
        "add_tag_to_resource": _array(_fact("tagged", "resource_id", "tag_id"), *link),
        "add_comment": _array(_fact("comment", "new_id", values=("employee_id", "resource_id")), *link),
    }


# --- the rules ------------------------------------------------------------------


def _there(ask: str) -> Column:
    return F.coalesce(c("facts")[ask]["n"], F.lit(0)) > 0


def _id(ask: str, part: str = "a") -> Column:
    return c("facts")[ask]["v"][part]


def _setting(ask: str) -> Column:
    return c("facts")[ask]["w"]["f"]


def _first(*checks: tuple[Column, str | Column]) -> Column:
    """The code of the first check that fails, else that of the request's texts."""
    chain = None
    for failed, code in checks:
        code = F.lit(code) if isinstance(code, str) else code
        chain = F.when(flag(failed), code) if chain is None else chain.when(flag(failed), code)
    return chain.otherwise(c("text_error")) if chain is not None else c("text_error")


def _text_errors() -> Column:
    """What is wrong with a request's texts, which no other request changes."""

    def check(filled: tuple[str, ...], **limits: int) -> Column:
        missing = reduce(Column.__or__, [c(x).isNull() for x in filled])
        long = reduce(Column.__or__, [too_long(x, limit) for x, limit in limits.items()], F.lit(False))
        return F.when(missing, "NOT_NULL").when(long, "TOO_LONG")

    category = check(("name",), name=100, description=500)
    return _by_command({
        "create_resource_version": check(("title",), title=255),
        "create_tag": check(("name",), name=50),
        "add_comment": check(("comment_text",)),
        "update_comment": check(("comment_text",)),
        "attach_file": check(("file_name", "file_size"), file_name=255, file_type=100),
        "create_category": category,
        "update_category": category,
        "add_department": check(("name",), name=100),
        "add_child_department": check(("name",), name=100),
        "add_employee": check(("first_name", "last_name"), first_name=50, last_name=50),
        "add_resource": check(("title",), title=255),
    })


def _missing_person(*people: tuple[str, str]) -> Column:
    """The code for an unknown employee among ``people`` (ask, who that is), followed by who the first one is."""
    chain = None
    for ask, who in people:
        code = F.lit(f"-20002 {who}")
        chain = F.when(~_there(ask), code) if chain is None else chain.when(~_there(ask), code)
    return chain


def _rules() -> dict[str, Column]:
    """Per command, the error code of a request, NULL if accepted."""
    by = c("requested_by")
    is_manager = flag(_id("employee") == by)
    is_owner = flag(_id("resource") == by)
    grants_manager = flag(_id("employee") == c("granted_by"))
    granted = _there("grant") & ~_there("gone")
    by_manager = flag(_setting("grant") == 1) & ~is_manager
    people = _missing_person(("owner", "owner"), ("employee", "employee"), ("grantor", "grantor"))
    pair = _missing_person(("employee", "employee"), ("target", "restricted employee"))
    owner = _missing_person(("owner", "owner"))
    may_use = ~_there("gone") & (_there("held") | (_there("resource") & flag(_id("resource") == c("employee_id"))))
    target = c("restricted_employee_id").isNotNull()
    lifted = flag(_id("lifted") > F.coalesce(_id("restriction", "c"), F.lit(BEGIN)))
    parents = ~_there("resource") | ~_there("employee")

    def link(missing: str, duplicate: str) -> Column:
        return _first((~_there("target"), missing), (_there("linked"), duplicate), (parents, "PARENT_MISSING"))

    return {
        "grant_resource_access": _first(
            (~_there("resource"), "-20004"), (people.isNotNull(), people),
            (~grants_manager & ~flag(_id("resource") == c("granted_by")), "-20006"), (_setting("employee") == 0, "-20007"),
            (~grants_manager & _there("refuses"), "-20008"), (_there("held"), "-20009")),
        "revoke_resource_access": _first(
            (~granted, "NOT_FOUND"),
            (by.isNull() | (~is_manager & (by != _id("grant", "c")) & (by != _id("grant", "b"))), "-20010"), (by_manager, "-20011")),
        "revoke_granted_access": _first(
            (~granted, "-20033"), (by.isNull() | (~is_owner & ~is_manager & (by != _id("grant", "b"))), "-20034"),
            (by_manager, "-20035")),
        "add_access_restriction": _first((pair.isNotNull(), pair), (_there("refuses"), "-20012")),
        "remove_access_restriction": _first(
            (~_there("restriction") | lifted, "NOT_FOUND"), (by.isNull() | (by != _id("restriction")), "-20013")),
        "restrict_access": _first(
            (~_there("employee"), "-20030"), (target & ~_there("target"), "-20031"),
            (target & (_id("employee") == c("restricted_employee_id")), "-20032")),
        "update_access_setting": _first((~_there("employee"), "-20002")),
        "create_resource_version": _first((~_there("resource"), "-20004"), (~_there("employee"), "PARENT_MISSING")),
        "add_resource_category": link("-20015", "-20016"),
        "add_tag_to_resource": link("-20019", "-20020"),
        "remove_resource_category": _first(
            (~_there("mapping"), "NOT_FOUND"), (c("employee_id").isNotNull() & ~_there("employee"), "PARENT_MISSING")),
        "create_tag": _first((_there("named"), "-20021")),
        "add_comment": _first((~may_use, "-20017")),
        "attach_file": _first((~may_use, "-20017")),
        "update_comment": _first(
            (~_there("comment"), "NOT_FOUND"), (c("employee_id").isNull() | (c("employee_id") != _id("comment")), "-20018")),
        "create_category": _first(),
        "update_category": F.when(_there("category"), c("text_error")),
        "delete_category": _first((_there("used"), "-20022")),
        "add_department": _first(),
        "add_child_department": _first((~_there("department"), "-20014")),
        "add_employee": _first((~_there("department"), "-20001")),
        "remove_employee": _first((~_there("employee"), "-20002"), (_there("manages"), "-20003"), (_there("cited"), "CHILD_EXISTS")),
        "add_resource": _first((owner.isNotNull(), owner)),
        "remove_resource": _first(
            (~_there("resource"), "-20004"), (c("employee_id").isNull() | (c("employee_id") != _id("resource")), "-20005"),
            (_there("children"), "CHILD_EXISTS")),
    }


def _decision() -> list[Column]:
    """The columns that decide a request with its ``facts``."""
    pair = flag(c("restrict_all") == 1) & c("restricted_employee_id").isNotNull() & ~_there("refuses")
    manager = flag(_id("employee") == c("granted_by"))
    named = F.coalesce(*[c("facts")[a]["v"] for a in ("grant", "restriction", "mapping", "department", "comment")])
    total = F.coalesce(c("facts")["refuses"]["n"], c("facts")["category"]["n"], F.lit(0))
    return [
        c("request_id"),
        _by_command(_rules()).alias("code"),
        ((c("command") == "restrict_access") & pair).alias("creates"),
        F.when(c("command") == "grant_resource_access", manager.cast("int")).alias("flag_value"),
        named.alias("v"),
        total.alias("total"),
    ]


# --- rounds ---------------------------------------------------------------------

_IDS = [
    "resource_id", "employee_id", "owner_id", "granted_by", "access_id", "requested_by", "restriction_id",
    "restricted_employee_id", "restrict_all", "allow_access", "department_id", "manager_id", "parent_id", "category_id",
    "mapping_id", "tag_id", "comment_id",
]


def _with_subjects(requests: DataFrame, rows: DataFrame) -> DataFrame:
    """Add s1 and s2: what the grant or restriction named by a request is about, from ``rows`` (subject, subject_id, s1, s2)."""
    return requests.drop("s1", "s2").join(rows, ["subject", "subject_id"], "left")


#: Keys are dealt into so many shares to find those with very many rows.
_SHARES = 1 << 16


def _share() -> Column:
    return F.pmod(F.hash(*KEY), F.lit(_SHARES))


def _busy_shares(changes: DataFrame, asks: DataFrame) -> list[int]:
    """The shares of keys with more than ``RANGE_ROWS`` changes and questions; every key with so many is in one of them."""
    sizes = changes.select(*KEY).unionByName(asks.select(*KEY)).groupBy(_share().alias("share")).count()
    return [r["share"] for r in sizes.where(c("count") > RANGE_ROWS).collect()]


def _facts_as_of(changes: DataFrame, asks: DataFrame, splits: list[float], busy: list[int]) -> DataFrame:
    """(request_id, facts): per request a map from each ask to its total and last values just before the request.

    Keys in ``busy`` shares are cut into ranges of request ids, into which what came
    before is carried.  All others stay whole, which spares them a second pass.
    """
    rows = changes.select("at", F.lit(None).cast("string").alias("ask"), *KEY, "n", "v", "w").unionByName(
        asks.select(c("request_id").alias("at"), "ask", *KEY), allowMissingColumns=True
    )
    if busy:
        is_busy = _share().isin(busy)
        cut = with_range(rows.where(is_busy), "at", splits, "range")
        earlier = Window.partitionBy(*KEY).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
        ends = cut.groupBy(*KEY, "range").agg(
            F.sum("n").alias("n"), *[F.max_by(x, F.when(c(x).isNotNull(), c("at"))).alias(x) for x in "vw"]
        )
        carried = ends.select(
            F.lit(BEGIN).alias("at"), *KEY, "range", F.sum("n").over(earlier).alias("n"),
            *[F.last(x, ignorenulls=True).over(earlier).alias(x) for x in "vw"],
        )
        rows = rows.where(~is_busy).withColumn("range", F.lit(0)).unionByName(cut).unionByName(carried, allowMissingColumns=True)
    else:
        rows = rows.withColumn("range", F.lit(0))
    # A request does not see its own effects, so asks come before the changes of the same request.
    before = Window.partitionBy(*KEY, "range").orderBy("at", c("ask").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    known = F.struct(F.sum("n").over(before).alias("n"), *[F.last(x, ignorenulls=True).over(before).alias(x) for x in "vw"])
    answers = rows.select("at", "ask", known.alias("known")).where("ask is not null")
    return answers.groupBy(c("at").alias("request_id")).agg(F.map_from_entries(F.collect_list(F.struct("ask", "known"))).alias("facts"))


def number_created(accepted: DataFrame, starts: dict[str, int], splits: list[float], keep_table: bool = False) -> DataFrame:
    """Add ``new_id`` to accepted requests: the id of the row each creates, counted on per table in request order.

    With ``keep_table``, ``_table`` tells which table the row is added to.
    """
    table = _by_command({command: F.lit(t) for command, t in CREATES.items()})
    makes = table.isNotNull() & ((c("command") != "restrict_access") | c("creates"))
    named = accepted.withColumn("_table", F.when(makes, table))
    last = F.create_map(*[F.lit(x) for pair in starts.items() for x in pair])
    numbered = assign_sequence(named.where(c("_table").isNotNull()), "request_id", "new_id", 0, splits, within="_table")
    numbered = numbered.withColumn("new_id", c("new_id") + F.element_at(last, c("_table"))).unionByName(
        named.where(c("_table").isNull()), allowMissingColumns=True
    )
    return numbered if keep_table else numbered.drop("_table")


def _released(accepted: DataFrame, document_grants: DataFrame) -> DataFrame:
    """Citations that end when a removed document takes its remaining grants along."""
    removed = accepted.where(c("command") == "remove_resource").select("resource_id", c("request_id").alias("at"))
    grants = document_grants.unionByName(
        accepted.where(c("command") == "grant_resource_access").select(
            c("new_id").alias("access_id"), "resource_id", "employee_id", "granted_by", c("request_id").alias("since"))
    )
    revoked = accepted.where(c("command").isin("revoke_resource_access", "revoke_granted_access")).select(
        "access_id", c("request_id").alias("revoked_at"))
    left = grants.join(removed, "resource_id").where("since < at").join(revoked, "access_id", "left").where(
        "revoked_at is null or revoked_at > at")
    return _rows_of(left, _array(_fact("cites", "employee_id", n="-1"), _fact("cites", "granted_by", n="-1")), "at")


def _last_possible_ids(requests: DataFrame, starts: dict[str, int]) -> dict[str, int]:
    """Each table's last id if every request that may add a row to it did."""
    table = _by_command({command: F.lit(t) for command, t in CREATES.items()})
    adding = {r["table"]: r["count"] for r in requests.groupBy(table.alias("table")).count().collect()}
    return {name: last + adding.get(name, 0) for name, last in starts.items()}


def _asked_new_ids(asked: DataFrame, starts: dict[str, int], ends: dict[str, int]) -> DataFrame:
    """(_table, new_id) of the rows that the feed may create and that ``asked`` (kind, k1) ask about."""
    new = [(kind, table, starts[table], ends[table]) for kind, table in ROWS.items() if ends[table] > starts[table]]
    ranges = asked.sparkSession.createDataFrame(new, "kind string, _table string, first long, last long")
    found = asked.join(F.broadcast(ranges), "kind").where("k1 > first and k1 <= last")
    return materialize(found.select("_table", c("k1").alias("new_id")).distinct())


def decide_feed(tables: GovernanceTables, requests: DataFrame, starts: dict[str, int]) -> tuple[DataFrame, int]:
    """Decide ``requests`` (known commands only, copies count once); ``starts`` holds each table's last id.

    Returns request_id, error_code (NULL if accepted), missing (who an unknown
    employee is), creates, flag_value, v, total and new_id, and the number of rounds.
    """
    spark = requests.sparkSession
    revokes, restores = c("command").startswith("revoke_"), c("command") == "remove_access_restriction"
    # Copies are dropped without the texts, of which only the faults matter here.
    slim = materialize(distinct_requests(requests.select(
        "request_id", "command", *_IDS, F.lower("name").alias("lower_name"), _text_errors().alias("text_error"),
        F.when(revokes, "grant").when(restores, "restriction").alias("subject"),
        F.when(revokes, c("access_id")).when(restores, c("restriction_id")).alias("subject_id"),
    )))
    splits = id_ranges(slim, "request_id")
    ends = _last_possible_ids(slim, starts)

    # What named grants and restrictions are about: given ones now, those the feed creates in each round.
    def subjects(kind: str, rows: DataFrame, key: str, s1: str, s2: str) -> DataFrame:
        return rows.select(F.lit(kind).alias("subject"), c(key).alias("subject_id"), c(s1).alias("s1"), c(s2).alias("s2"))

    naming = slim.where("subject_id is not null")
    named = materialize(naming.select("subject", "subject_id").distinct())
    given_subjects = subjects("grant", tables.resource_access, "access_id", "resource_id", "employee_id").unionByName(
        subjects("restriction", tables.access_restrictions, "restriction_id", "employee_id", "restricted_employee_id")
    ).join(named, ["subject", "subject_id"], "left_semi")

    def created_by_feed(table: str) -> Column:
        return (c("subject_id") > starts[table]) & (c("subject_id") <= ends[table])

    is_late = flag(F.when(c("subject") == "grant", created_by_feed("resource_access")).otherwise(created_by_feed("access_restrictions")))
    late = materialize(naming.where(is_late))
    nobody = F.lit(None).cast("long")
    fixed_asks = materialize(_asks(slim.where("subject_id is null").withColumns({"s1": nobody, "s2": nobody})).unionByName(
        _asks(_with_subjects(naming.where(~is_late), given_subjects))))
    # Late requests ask about ids that the requests creating their grant or restriction ask about too.
    given = materialize(_given_facts(tables, fixed_asks).withColumn("at", F.lit(BEGIN)))

    # Most effects change facts that nobody asks about: how often people and documents are cited
    # matters for their removal only, and few requests name a row that the feed itself creates.
    counted = c("kind").isin("cites", "children")
    removable = materialize(fixed_asks.where(counted).select("kind", "k1").distinct())
    asked_ids = _asked_new_ids(fixed_asks.select("kind", "k1").unionByName(
        late.select(c("subject").alias("kind"), c("subject_id").alias("k1"))), starts, ends)
    asked_tables = [r["_table"] for r in asked_ids.select("_table").distinct().collect()]
    numbering = [command for command, table in CREATES.items() if table in asked_tables]

    # Grants of documents that their owners ask to remove, and the requests that such a removal depends on.
    removals = slim.where(c("command") == "remove_resource")
    asked_removals = removals.select("resource_id", c("employee_id").alias("owner_id"))
    owned = tables.resources.select("resource_id", "owner_id").join(asked_removals, ["resource_id", "owner_id"], "left_semi")
    document_grants = materialize(
        tables.resource_access.join(materialize(owned.select("resource_id")), "resource_id", "left_semi").select(
            "access_id", "resource_id", "employee_id", "granted_by", F.lit(BEGIN).alias("since")))
    removed_ids = materialize(removals.select("resource_id").distinct())
    around_removals = materialize(
        slim.where(c("command") == "grant_resource_access").join(removed_ids, "resource_id", "left_semi").select(*slim.columns)
        .unionByName(slim.where((c("command") == "remove_resource") | revokes))
        .select("request_id", "command", "resource_id", "employee_id", "granted_by", "access_id"))

    # Start as if everything that later requests build on were created: chains of creations then settle at once.
    building = ("add_department", "add_child_department", "add_employee", "add_resource", "create_category", "create_tag")
    nothing = spark.createDataFrame([], f"missing string, creates boolean, flag_value int, v {_VALUES}, total long")
    decisions = slim.select(
        "request_id", F.when(~c("command").isin(*building), "undecided").alias("error_code")
    ).unionByName(nothing, allowMissingColumns=True)
    rounds, decision, again_ids = 0, _decision(), slim.select("request_id")
    while True:
        standing = decisions.where("error_code is null")
        adding = slim.where(c("command").isin(*numbering)).select("request_id", "command").join(standing, "request_id")
        new_ids = materialize(
            number_created(adding, starts, splits, keep_table=True).join(asked_ids, ["_table", "new_id"], "left_semi")
            .select("request_id", "new_id"))
        released = _released(around_removals.join(standing.select("request_id"), "request_id").join(new_ids, "request_id", "left"), document_grants)
        # An effect stays the same unless its request was decided again or the row it creates got another id.
        # What removed documents release depends on other requests too, so it is worked out each time.
        redone = slim
        if rounds:
            renumbered = new_ids.unionByName(last_new_ids).groupBy("request_id", "new_id").count().where("count = 1")
            redone_ids = materialize(again_ids.unionByName(renumbered.select("request_id")).distinct())
            redone = slim.join(redone_ids, "request_id", "left_semi")
        accepted = redone.join(standing, "request_id").join(new_ids, "request_id", "left")
        effects = _rows_of(accepted, _case(_effects()), c("request_id").alias("at")).withColumn("released", F.lit(False))
        fresh = materialize(
            effects.unionByName(released.withColumn("released", F.lit(True)))
            .join(removable.withColumn("asked", F.lit(True)), ["kind", "k1"], "left")
            .where(~counted | c("asked")).select("at", *KEY, "n", "v", "w", "released"))
        asks = fixed_asks
        if not late.isEmpty():
            made = slim.join(new_ids, "request_id").join(standing.select("request_id"), "request_id")
            asks = asks.unionByName(_asks(_with_subjects(late, subjects(
                "grant", made.where("command = 'grant_resource_access'"), "new_id", "resource_id", "employee_id"
            ).unionByName(subjects(
                "restriction", made.where("command in ('add_access_restriction', 'restrict_access')"),
                "new_id", "employee_id", "restricted_employee_id")))))
        again = slim
        if rounds:
            redone_at = redone_ids.select(c("request_id").alias("at"))
            own = changes.where(~c("released"))
            stale = own.join(redone_at, "at", "left_semi").unionByName(changes.where("released"))
            differing = materialize(_differing(stale, fresh))
            if differing.isEmpty():
                break
            touched = asks.join(differing, KEY).where("request_id > since").select("request_id")
            again_ids = materialize(touched.unionByName(late.select("request_id")).distinct())
            again = slim.join(again_ids, "request_id", "left_semi")
            asks = materialize(asks.join(again_ids, "request_id", "left_semi"))
            fresh = materialize(own.join(redone_at, "at", "left_anti").unionByName(fresh))
        changes, last_new_ids = fresh, new_ids
        known = given.unionByName(changes.drop("released"))
        if rounds:
            known = known.join(materialize(asks.select(*KEY).distinct()), KEY, "left_semi")
        rounds += 1
        busy = _busy_shares(changes, asks) if len(splits) > 2 else []  # given facts add one row per key at most
        facts = _facts_as_of(known, asks, splits, busy)
        decided = again.join(facts, "request_id", "left").select(*decision).select(
            "*", F.substring_index("code", " ", 1).alias("error_code"),
            F.when(F.instr("code", " ") > 0, F.regexp_replace("code", "^[^ ]* ", "")).alias("missing"),
        ).drop("code")
        if rounds > 1:
            decided = decided.unionByName(decisions.join(again_ids, "request_id", "left_anti"))
        decisions = materialize(decided)
    created = number_created(slim.select("request_id", "command").join(decisions.where("error_code is null"), "request_id"), starts, splits)
    return materialize(created.drop("command").unionByName(decisions.where("error_code is not null"), allowMissingColumns=True)), rounds


def _differing(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per key whose changes differ, ``since``: the first request at which they do."""
    columns = ["at", *KEY, "n", "v", "w"]
    both = before.select(*columns, F.lit(-1).alias("times")).unionByName(after.select(*columns, F.lit(1).alias("times")))
    differing = both.groupBy(*columns).agg(F.sum("times").alias("times")).where("times <> 0")
    return differing.groupBy(*KEY).agg(F.min("at").alias("since"))


def last_ids(decided: DataFrame, starts: dict[str, int]) -> dict[str, int]:
    """Each table's last id after the feed, of ``decided`` requests with their command; deleted ids stay used."""
    table = _by_command({command: F.lit(t) for command, t in CREATES.items()})
    tops = decided.where("new_id is not null").groupBy(table.alias("table")).agg(F.max("new_id").alias("last")).collect()
    return starts | {r["table"]: r["last"] for r in tops}


def sequence_starts(tables: GovernanceTables) -> dict[str, int]:
    """The last id of every table that receives rows, read in one job."""
    names = [*dict.fromkeys(CREATES.values()), "logs"]
    tops = [tables[name].agg(F.max(key_column(name)).alias("last")).select(F.lit(name).alias("table"), "last") for name in names]
    return {r["table"]: int(r["last"] or 0) for r in reduce(DataFrame.unionByName, tops).collect()}
