"""Declared table rules checked in bulk: keys, foreign keys, not-null and lengths.

Each rule is a set operation over whole tables: duplicate keys by a
``groupBy`` count, dangling foreign keys by an anti join against the
referenced keys, the rest by column predicates.  Empty strings already read
as NULL, so they break not-null rules.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantwise.operators.changes import union_all
from grantwise.sources.schemas import FOREIGN_KEYS, MAX_LENGTH, NOT_NULL, key_column

CHECKED_TABLES: tuple[str, ...] = (
    "departments",
    "employees",
    "resources",
    "resource_access",
    "access_restrictions",
    "resource_versions",
    "resource_categories",
    "resource_category_mapping",
    "tags",
    "resource_tags",
    "resource_comments",
)


def _report(df: DataFrame, table: str, key: str, column: str, violation: str) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"),
        F.col(key).cast("long").alias("row_id"),
        F.lit(column).alias("column_name"),
        F.lit(violation).alias("violation"),
    )


def _column_rules(df: DataFrame, table: str, key: str) -> DataFrame | None:
    """Not-null and length violations of one table in a single pass over it."""
    checks = [
        F.when(F.col(column).isNull(), F.struct(F.lit(column).alias("c"), F.lit("NOT_NULL").alias("v")))
        for column in NOT_NULL.get(table, ())
    ] + [
        F.when(F.char_length(column) > limit, F.struct(F.lit(column).alias("c"), F.lit("TOO_LONG").alias("v")))
        for (t, column), limit in MAX_LENGTH.items()
        if t == table
    ]
    if not checks:
        return None
    found = df.select(
        F.col(key).cast("long").alias("row_id"),
        F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("x"),
    )
    return found.select(
        F.lit(table).alias("table_name"),
        "row_id",
        F.col("x.c").alias("column_name"),
        F.col("x.v").alias("violation"),
    )


def _row_rules(df: DataFrame, table: str, parent_keys: Callable[[str, str], DataFrame]) -> list[DataFrame]:
    """What the rows ``df`` of one table break; ``parent_keys(table, column)`` has the keys that ``column`` may cite."""
    key = key_column(table)
    repeated = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    parts = [_report(repeated, table, key, key, "DUPLICATE_KEY")]
    rules = _column_rules(df, table, key)
    if rules is not None:
        parts.append(rules)
    for (t, column), parent in FOREIGN_KEYS.items():
        if t == table:
            dangling = df.where(F.col(column).isNotNull()).join(parent_keys(parent, column), column, "left_anti")
            parts.append(_report(dangling, table, key, column, "PARENT_MISSING"))
    return parts


def _same_names(tags: DataFrame) -> DataFrame:
    same_name = tags.groupBy("name").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("name")
    return _report(tags.join(same_name, "name", "left_semi"), "tags", "tag_id", "name", "DUPLICATE_KEY")


def check_constraints(tables, checked: tuple[str, ...] = CHECKED_TABLES) -> DataFrame:
    """One row per distinct (table, row id, column, violation) found.

    Per table: one aggregation for duplicate keys, one pass for every
    not-null and length rule, and one anti join per foreign key against the
    referenced table's keys.
    """

    def parent_keys(parent: str, column: str) -> DataFrame:
        return tables[parent].select(F.col(key_column(parent)).alias(column))

    parts = [part for table in checked for part in _row_rules(tables[table], table, parent_keys)]
    return union_all([*parts, _same_names(tables["tags"])]).distinct()


def _with_keys(df: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of ``df`` whose key, its column ``key``, is in ``keys`` (or is not, for an anti join); NULL counts as a key."""
    wanted = keys.select(F.col("key").alias("_wanted"))
    return df.join(wanted, F.col("key").eqNullSafe(F.col("_wanted")), how)


def recheck_constraints(before, after, changed: dict[str, DataFrame], found: DataFrame) -> DataFrame:
    """The violations in the tables ``after`` some changes, from those ``found`` in the tables ``before`` them.

    ``changed`` names the changed tables; each DataFrame's first column has the keys of
    all rows inserted, updated or deleted.  Only these rows are checked, and those
    that cite a key which is new or gone.  The result is that of ``check_constraints``
    on ``after``.
    """

    def keyed(tables, table: str) -> DataFrame:
        return tables[table].withColumn("key", F.col(key_column(table)))

    def together(keys: dict[str, DataFrame]) -> DataFrame:
        """(table, key) of all tables, computed once: everything else is looked up by these few keys."""
        return union_all([df.select(F.lit(table).alias("table"), "key") for table, df in keys.items()]).distinct().checkpoint()

    if not changed:
        return found
    touched = {table: keys.select(F.col(keys.columns[0]).cast("long").alias("key")).distinct() for table, keys in changed.items()}
    moves = {}
    for table, keys in touched.items():
        old, new = (_with_keys(keyed(tables, table).select("key"), keys) for tables in (before, after))
        moves[table] = _with_keys(old, new, "left_anti").unionByName(_with_keys(new, old, "left_anti"))
    moved = together(moves)

    affected = dict(touched)
    for (table, column), parent in FOREIGN_KEYS.items():
        if table in CHECKED_TABLES and parent in touched:
            cited = moved.where(F.col("table") == parent).select(F.col("key").alias(column))
            citing = keyed(after, table).join(cited, column, "left_semi").select("key")
            affected[table] = affected[table].unionByName(citing) if table in affected else citing
    if "tags" in touched:
        names = union_all([_with_keys(keyed(tables, "tags"), touched["tags"]).select("name") for tables in (before, after)])
        affected["tags"] = affected["tags"].unionByName(keyed(after, "tags").join(names, "name", "left_semi").select("key"))
    settled = together(affected)

    parts = []
    for table in [t for t in CHECKED_TABLES if t in affected]:
        again = _with_keys(keyed(after, table), settled.where(F.col("table") == table)).drop("key")

        def cited_keys(parent: str, column: str, again: DataFrame = again) -> DataFrame:
            # Narrowed to the few keys in question, so that the parent's keys are not shuffled.
            return after[parent].select(F.col(key_column(parent)).alias(column)).join(again.select(column), column, "left_semi")

        parts += _row_rules(again, table, cited_keys)
        if table == "tags":
            parts.append(_same_names(again))
    same_row = (F.col("table_name") == F.col("table")) & F.col("row_id").eqNullSafe(F.col("key"))
    return union_all([found.join(settled, same_row, "left_anti"), *parts]).distinct()
