"""Secret scanning over every stored version of a text, each content scanned once.

Versions are addressed by the SHA-256 of their content (a blob).  A ledger
holds what each rule, at its version, found in each blob.  A scan looks up
which blob and rule-version pairs the ledger lacks, searches only those, adds
them to the ledger, and joins the findings back to every path with that
content.  Renames, copies and reverts are never scanned again, and a changed
rule is run again on its own.

All work is done by Spark SQL functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantwise.llm.corpus import stored

#: Paths that share one blob are spread over so many keys when findings are joined back.
SPREAD = 32


@dataclass(frozen=True)
class Rule:
    """A kind of secret: all leftmost non-overlapping matches whose ``group`` is long enough."""

    kind: str
    version: int
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


#: In the order in which spans that start together are listed.
ASSIGN = Rule(
    "assign",
    1,
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    group=2,
    min_length=6,
)
ACCESS = Rule("access", 1, r"AKIA[A-Z0-9]{16,}")
HEX = Rule("hex", 1, r"[0-9a-f]{24,}")
PRIVATE_KEY = Rule("private_key", 1, r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----")
RULES = (ASSIGN, ACCESS, HEX, PRIVATE_KEY)

LEDGER_SCHEMA = "blob string, rule string, kind string, first long, last long"


def _matches(text: Column, rule: Rule) -> Column:
    """Array of (gap before the match, its length, length of the tested group), in order."""
    whole = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    group = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    gaps = F.split(text, rule.pattern, -1)
    found = F.zip_with(
        F.slice(gaps, 1, F.size(whole)),
        F.arrays_zip(whole.alias("w"), group.alias("g")),
        lambda gap, m: F.struct(
            F.length(gap).alias("gap"), F.length(m["w"]).alias("size"), F.length(m["g"]).alias("tested")
        ),
    )
    return F.when(F.regexp_like(text, F.lit(rule.pattern)), found)


def scan_blobs(blobs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """New ledger rows for ``blobs`` (blob, text, seen: rule keys the ledger already has).

    A pair without findings gets one row with null positions, which marks it as scanned.
    Positions count code points; the last one is exclusive.
    """
    per_rule = [
        F.struct(
            F.lit(r.key).alias("rule"),
            F.lit(r.kind).alias("kind"),
            F.lit(r.min_length).alias("least"),
            _matches(F.col("text"), r).alias("found"),
        )
        for r in rules
    ]
    unseen = [F.when(~F.array_contains("seen", r.key), s) for r, s in zip(rules, per_rule, strict=True)]
    pairs = blobs.select("blob", F.explode(F.array_compact(F.array(*unseen))).alias("p"))
    found = pairs.select(
        "blob", "p.rule", "p.kind", "p.least", F.posexplode_outer("p.found").alias("nth", "m")
    )
    so_far = Window.partitionBy("blob", "rule").orderBy("nth")
    last = F.sum(F.col("m.gap") + F.col("m.size")).over(so_far)
    positions = found.where("nth is not null").select(
        "blob", "rule", "kind", "least", "m", last.cast("long").alias("last")
    )
    kept = positions.where("m.tested >= least").select(
        "blob", "rule", "kind", (F.col("last") - F.col("m.size")).alias("first"), "last"
    )
    scanned = found.where("nth is null or nth = 0").select(
        "blob", "rule", "kind", F.lit(None).cast("long").alias("first"), F.lit(None).cast("long").alias("last")
    )
    return kept.unionByName(scanned)


def update_ledger(versions: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Ledger rows that ``versions`` (version_id, blob, text) adds: only unseen blob and rule-version pairs."""
    first_holder = versions.groupBy("blob").agg(F.min("version_id").alias("holder"))
    if ledger is None:
        todo = first_holder.withColumn("seen", F.array().cast("array<string>"))
    else:
        known = ledger.groupBy("blob").agg(F.collect_set("rule").alias("seen"))
        todo = first_holder.join(known, "blob", "left").withColumn(
            "seen", F.coalesce("seen", F.array().cast("array<string>"))
        )
        todo = todo.where(F.size(F.array_except(F.array(*[F.lit(r.key) for r in rules]), "seen")) > 0)
    todo = todo.withColumnRenamed("blob", "held")
    # A blob that only versions without an id hold has a null holder.
    holds = (F.col("blob") == F.col("held")) & F.col("version_id").eqNullSafe(F.col("holder"))
    return scan_blobs(versions.join(todo, holds), rules).distinct()


def findings_by_version(versions: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per version (version_id, blob): spans, an array of (first, nth kind, kind, last) in order.

    Only the given rule versions count.  Versions without findings have an empty array.
    """
    order = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (r.kind, i)])
    spans = (
        ledger.where(F.col("first").isNotNull() & F.col("rule").isin([r.key for r in rules]))
        .groupBy("blob")
        .agg(F.sort_array(F.collect_set(F.struct("first", order[F.col("kind")].alias("nth"), "kind", "last"))).alias("spans"))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    )
    spread = versions.select("version_id", "blob", F.pmod(F.hash("version_id"), F.lit(SPREAD)).alias("part"))
    return spread.join(spans, ["blob", "part"], "left").select(
        "version_id", "blob", F.coalesce("spans", F.filter(spans_of_nothing(), lambda s: F.lit(False))).alias("spans")
    )


def spans_of_nothing() -> Column:
    return F.array(
        F.struct(F.lit(0).cast("long").alias("first"), F.lit(0).alias("nth"), F.lit("").alias("kind"), F.lit(0).cast("long").alias("last"))
    )


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["first"], s["last"])), ",")


def scan_documents(docs: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """Secrets of every row of ``docs`` (doc_id, text).

    Returns doc_id, the number of assignments, access keys and hex strings,
    the SHA-256 of those spans' listing, and the listing of all spans as
    ``kind:start:end``.  A null text counts as empty; a text without secrets has
    an empty listing.  Rows with equal texts have equal findings.
    """
    text = F.coalesce("text", F.lit(""))
    versions = docs.select(F.col("doc_id").alias("version_id"), F.sha2(text.cast("binary"), 256).alias("blob"), text.alias("text"))
    fresh = stored(update_ledger(versions, ledger))
    whole = fresh if ledger is None else ledger.unionByName(fresh)
    found = findings_by_version(versions, whole)

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("spans", lambda s: s["kind"].isin(ASSIGN.kind, ACCESS.kind, HEX.kind))
    return found.select(
        F.col("version_id").alias("doc_id"),
        count(ASSIGN.kind).alias("n_assign"),
        count(ACCESS.kind).alias("n_access"),
        count(HEX.kind).alias("n_hex"),
        F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )
