"""Helpers shared by the corpus operators: reading, splitting, sampling, storing."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantwise.session import checkpoint_dir


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(os.path.join(path, "documents.parquet"))


def read_labels(spark: SparkSession, path: str, label: str) -> DataFrame:
    """(doc_id, label) of the labelled documents, one row per document."""
    labels = spark.read.parquet(os.path.join(path, "labels.parquet"))
    return labels.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to one fold of a split that depends on its id alone."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(folds)) == fold, F.lit(False))


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet into the session's shared checkpoint folder and read it back.

    The result has a short plan, survives lost executors and is compressed by column.
    """
    spark = df.sparkSession
    location = os.path.join(checkpoint_dir(spark), f"table-{uuid.uuid4().hex}")
    df.write.parquet(location)
    return spark.read.schema(df.schema).parquet(location)


#: Stands for a missing document id where ids are kept as plain numbers.
NO_ID = -(1 << 63)


def rows_once(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each doc_id and text; only rows of repeated ids are shuffled, rows without id all stay."""
    repeated = stored(docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id"))
    once = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(repeated, "doc_id", "left_anti").unionByName(once)


def drawn(doc_id: Column, wanted: int, size: int) -> Column:
    """Whether a document is among about ``wanted`` of ``size``, by the whole 64-bit hash of its id."""
    if size <= wanted:
        return F.lit(True)
    return F.xxhash64(doc_id, F.lit("sample")) < F.lit((wanted << 64) // size - (1 << 63))


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    """(doc_id, text, label) of about ``per_label`` documents for each label value.

    Documents are chosen by a hash of their id, so the sample is the same in every
    run.  Its size is bounded, which is what allows the chosen ids to be broadcast.
    """
    known = labels.where(F.col("label").isNotNull())
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    chosen = F.lit(False)
    for value, size in sizes.items():
        chosen = chosen | ((F.col("label") == F.lit(value)) & drawn(F.col("doc_id"), per_label, size))
    return docs.select("doc_id", "text").join(F.broadcast(known.where(chosen)), "doc_id")


#: A group is frequent when it holds at least this share of all rows. At most
#: 1 / FREQUENT_SHARE groups can be, which bounds what is broadcast.
FREQUENT_SHARE = 0.002


def join_to_groups(rows: DataFrame, groups: DataFrame, key: str, total: int) -> DataFrame:
    """Inner join of ``rows`` to the one row per ``key`` in ``groups``, which has ``group_size``.

    Groups that hold a large share of the ``total`` rows are broadcast, so no
    task gets one of them whole; the others are shuffled.
    """
    frequent = F.broadcast(groups.where(F.col("group_size") >= FREQUENT_SHARE * total))
    others = rows.join(frequent, key, "left_anti").join(groups, key)
    return rows.join(frequent, key).unionByName(others)
