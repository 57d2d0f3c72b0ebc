"""Exact de-duplication that keeps frequent texts out of the shuffle.

Texts are compared by the SHA-256 of their white-space-normalised form.  A
Misra-Gries pass finds the digests that may hold a large share of all rows.
Their exact counts are verified, and the few winners are broadcast, so their
copies are decided where they are read.  All other digests, none of which is
frequent, go through an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantwise.llm.corpus import FREQUENT_SHARE, rows_once, stored

#: White space that never tells two texts apart: space, tab, line feed, vertical
#: tab, form feed and carriage return.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_digest(text: Column) -> Column:
    """SHA-256 (lowercase hex) of the text with each run of white space as one space."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ").cast("binary"), 256)


def exact_duplicates(docs: DataFrame, frequent_share: float = FREQUENT_SHARE) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, keep_id, group_size, kept, text_sha256.

    ``keep_id`` is the smallest doc_id among equal texts.  A null text counts as
    empty, so all null and empty texts form one group.  Rows that repeat a
    doc_id with the same text are counted in ``group_size`` and share its
    decision.  An empty table gives an empty result.
    """
    digests = stored(docs.select("doc_id", text_digest(F.col("text")).alias("text_sha256")))
    group = [F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")]

    candidates = digests.stat.freqItems(["text_sha256"], frequent_share).select(
        F.explode("text_sha256_freqItems").alias("text_sha256")
    )
    least = frequent_share * digests.count()
    frequent = stored(
        digests.join(F.broadcast(candidates), "text_sha256", "left_semi")
        .groupBy("text_sha256")
        .agg(*group)
        .where(F.col("group_size") >= least)
    )

    copies_of_frequent = digests.join(F.broadcast(frequent), "text_sha256")
    same_text = Window.partitionBy("text_sha256")
    others = digests.join(F.broadcast(frequent), "text_sha256", "left_anti").select(
        "*", F.min("doc_id").over(same_text).alias("keep_id"), F.count(F.lit(1)).over(same_text).alias("group_size")
    )
    return copies_of_frequent.unionByName(others).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text another row with a smaller doc_id holds.

    Of rows that repeat an id and its text one stays; rows without an id all stay.
    """
    dropped = exact_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    return rows_once(docs).join(dropped, "doc_id", "left_anti").select(docs.columns)
