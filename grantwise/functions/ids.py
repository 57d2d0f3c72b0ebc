"""Sequence-style id assignment without a single-partition window.

New rows get consecutive ids ``start + 1, start + 2, ...`` in the order of a
unique column (the request id).  That column is cut into ranges that hold about
equally many rows, however sparse or uneven its values are; a ``row_number``
per range plus the rows of all earlier ranges gives each row its rank, so no
task sorts much more than ``RANGE_ROWS`` rows.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a range, about.
RANGE_ROWS = 1 << 20


def next_id(table: DataFrame, key: str) -> int:
    """The highest id in ``table`` (0 when empty): the sequence's last value."""
    value = table.agg(F.max(key)).first()[0]
    return int(value or 0)


def id_ranges(df: DataFrame, column: str, rows: int | None = None) -> list[float]:
    """Bounds, infinite at both ends, of ranges of ``column`` with about ``rows`` rows each, by approximate quantiles."""
    ranges = -(-df.count() // (rows or RANGE_ROWS))
    if ranges < 2:
        return [float("-inf"), float("inf")]
    shares = [i / ranges for i in range(1, ranges)]
    inner = df.select(F.col(column).cast("double").alias("id")).approxQuantile("id", shares, 0.1 / ranges)
    return [float("-inf"), *sorted(set(inner)), float("inf")]


def with_range(df: DataFrame, column: str, splits: list[float], out: str) -> DataFrame:
    """Add ``out``, the number of the range that the row's ``column`` falls into."""
    if len(splits) < 3:
        return df.withColumn(out, F.lit(0))
    as_double = df.withColumn("_as_double", F.col(column).cast("double"))
    found = Bucketizer(splits=splits, inputCol="_as_double", outputCol=out).transform(as_double)
    return found.drop("_as_double").withColumn(out, F.col(out).cast("int"))


def assign_sequence(
    df: DataFrame, order_col: str, id_col: str, start: int, splits: list[float] | None = None, within: str | None = None
) -> DataFrame:
    """Add ``id_col`` numbering the rows of ``df`` from ``start + 1`` by ``order_col``.

    ``order_col`` must be unique and non-null.  With ``within``, each value of
    that column has its own numbers.  ``splits`` are the bounds found by
    ``id_ranges``, if known already.
    """
    splits = splits or id_ranges(df, order_col)
    groups = [within] if within else []
    ranged = with_range(df, order_col, splits, "_range")
    in_range = Window.partitionBy(*groups, "_range").orderBy(order_col)
    ranked = ranged.withColumn("_rank", F.row_number().over(in_range))
    if len(splits) < 3:
        return ranked.withColumn(id_col, F.lit(start) + F.col("_rank").cast("long")).drop("_range", "_rank")
    earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranged.groupBy(*groups, "_range").count()
    before = sizes.select(*groups, "_range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    return (
        ranked.join(before, [*groups, "_range"])
        .withColumn(id_col, F.lit(start) + F.col("_before") + F.col("_rank"))
        .drop("_range", "_rank", "_before")
    )
