"""Newest value per key.

``latest_per_key`` keeps, for every key, the row with the greatest order
value.  Like ``first_per_key`` it is a ``row_number() == 1`` window, which
Spark limits per group before and after the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: Sequence[str], order_col: str) -> DataFrame:
    w = Window.partitionBy(*key).orderBy(F.col(order_col).desc_nulls_last())
    return df.withColumn("_latest_rank", F.row_number().over(w)).filter("_latest_rank = 1").drop(
        "_latest_rank"
    )
