"""Judging web addresses by allow and block rules.

A rule names a host and the start of a path; it fits the host itself and all
its subdomains.  Each address is expanded into the host-suffix and path-prefix
expressions that a rule could be written as.  They are joined to the rules on
the first digits of their SHA-256, which keeps the join key short; a hit counts
once the whole digest agrees, and the longest rule that fits decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
#: Hexadecimal digits of a digest that serve as the join key.
SHORT_DIGITS = 8
#: Up to this many rules (about 100 MB) are sent to every executor; more are shuffled.
BROADCAST_RULES = 500_000
#: Parts into which every key is split when rules are shuffled, as most addresses may share a host.
SALTS = 64

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """(host, path) of an address: what follows its first ``://`` up to the path, and the path up to ``?`` or ``#``.

    Only A-Z are lower-cased, and only in the host.  Both are empty for null
    and for addresses without ``://``.
    """
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    parts = "^([^/?#]*)([^?#]*)"
    return F.translate(F.regexp_extract(rest, parts, 1), UPPER, LOWER), F.regexp_extract(rest, parts, 2)


def _labels(host: Column) -> Column:
    return F.char_length(host) - F.char_length(F.replace(host, F.lit("."), F.lit(""))) + 1


def _prepared(rules: DataFrame) -> DataFrame:
    """(short, candidates): per short digest the rules behind it, each once; a rule both allowed and blocked blocks."""
    host = F.translate("host", UPPER, LOWER)
    rule = F.concat(host, F.col("path"))
    return (
        rules.where(F.col("host").isNotNull() & F.col("path").isNotNull())
        .groupBy(rule.alias("rule"), F.char_length("host").alias("host_length"))
        .agg(F.max("action").alias("action"))
        .select(F.sha2("rule", 256).alias("digest"), F.char_length("rule").alias("length"), "host_length", "rule", "action")
        .groupBy(F.substring("digest", 1, SHORT_DIGITS).alias("short"))
        .agg(F.collect_list(F.struct("digest", "length", "host_length", "rule", "action")).alias("candidates"))
    )


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = ALLOW) -> DataFrame:
    """One row per row of ``pages`` (page_id, url): page_id, host, path, rule, verdict.

    ``rules`` has action (``allow`` or ``block``), host and path; rows without a
    host or path are no rules.  The longest fitting rule wins, counted in
    characters of host and path together, then the one with the longer host.
    ``rule`` is its host and path in one, null if none fits, and then the
    verdict is ``otherwise``.  Repeated rows are judged once each; an address
    that is null or has no host can only get ``otherwise``.
    """
    spark = pages.sparkSession
    # What is compared depends on the rules alone: how many labels their hosts have and how long their paths are.
    shapes = [
        tuple(r)
        for r in rules.select(_labels(F.col("host")).alias("labels"), F.char_length("path").alias("length"))
        .where("labels is not null and length is not null")
        .distinct()
        .collect()
    ]
    host, path = url_parts(F.col("url"))
    expressions = [
        F.when(
            (_labels(F.col("host")) >= labels) & (F.char_length("path") >= length),
            F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, length)),
        )
        for labels, length in sorted(shapes)
    ]
    # A row is known by its id, its address and its part of the input, so copies never meet in one task.
    row = ["page_id", "host", "path", "part"]
    expanded = (
        pages.select("page_id", host.alias("host"), path.alias("path"), F.spark_partition_id().alias("part"))
        .select(*row, F.posexplode_outer(F.array_compact(F.array(F.lit(None).cast("string"), *expressions))))
        .select(*row, (F.coalesce("pos", F.lit(0)) == 0).alias("first"), F.sha2("col", 256).alias("full"))
        .withColumn("short", F.substring("full", 1, SHORT_DIGITS))
    )
    known = _prepared(rules)
    if rules.count() <= BROADCAST_RULES:
        met = expanded.join(F.broadcast(known), "short", "left")
    else:
        salted = known.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        met = expanded.withColumn("salt", F.pmod(F.xxhash64(*row), F.lit(SALTS)).cast("int")).join(
            salted, ["short", "salt"], "left"
        )
    confirmed = F.filter("candidates", lambda c: c["digest"] == F.col("full"))
    fitting = F.transform(confirmed, lambda c: F.struct(c["length"], c["host_length"], c["rule"], c["action"]))
    return (
        met.withColumn("fitting", F.get(fitting, F.lit(0)))
        .groupBy(*row)
        .agg(F.max("fitting").alias("best"), F.count_if("first").alias("copies"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select(
            "page_id", "host", "path", F.col("best.rule").alias("rule"),
            F.coalesce("best.action", F.lit(otherwise)).alias("verdict"),
        )
    )
