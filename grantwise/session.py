"""Session settings the jobs rely on.

Jobs that iterate (hierarchy climbing, fixpoint decisions) cut their lineage
with reliable checkpoints in the shared folder named by the cluster's
``spark.checkpoint.dir``.  The library reads that setting and never invents a
machine-local folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, taken from the SparkContext or the conf."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; iterative jobs need a shared checkpoint folder"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and return it with a short plan."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder by column and return it as read back.

    For wide rows of which later steps need a few columns each.
    """
    location = os.path.join(checkpoint_dir(df.sparkSession), "grantwise-tables", uuid.uuid4().hex)
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)
