"""Gapless numbers for the rows of a large table.

A single ordered window over all rows would run in one task.  Here rows are
dealt into hash buckets, numbered within their bucket, and moved up by the
number of rows in the buckets before it, which is a sum over bucket counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_ROWS = 200_000


def numbered(df: DataFrame, within: Sequence[str], order: Sequence[str], rows: int, name: str) -> DataFrame:
    """Adds ``name``: 0, 1, 2, ... among the rows that agree in ``within``.

    ``order`` names columns that tell rows apart; rows equal in all of them are
    interchangeable.  ``rows`` is the table's size or an estimate of it.  ``df``
    is read twice, so it should be a stored table.
    """
    keys = list(within)
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(1 + rows // BUCKET_ROWS)))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = dealt.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select(*keys, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy(*keys, "_bucket").orderBy(*order))
    return (
        dealt.withColumn("_place", place)
        .join(starts, [*keys, "_bucket"])
        .withColumn(name, F.col("_start") + F.col("_place") - 1)
        .drop("_bucket", "_place", "_start")
    )
