"""Instruments that are often held together.

Counting common holders takes every pair of instruments that a customer holds.
A customer's holdings are dealt into groups of bounded size, and every two groups
are paired in a row of their own, so a customer who holds nearly everything is
spread over many tasks.  Counts are summed up before they are shuffled; there are
never more than pairs of instruments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portfolake.plans.portfolio import net_positions, trade_totals

GROUP = 200


def common_holders(held: DataFrame, group: int = GROUP) -> DataFrame:
    """a, b and n_common for instruments a < b; ``held`` has each customer and instrument once."""
    sizes = held.groupBy("customer_id").agg(F.ceil(F.count(F.lit(1)) / group).cast("int").alias("groups"))
    dealt = held.join(sizes, "customer_id").withColumn("g", F.pmod(F.xxhash64("instrument_id"), F.col("groups")).cast("int"))
    groups = dealt.groupBy("customer_id", "groups", "g").agg(F.collect_list("instrument_id").alias("ids"))
    # Each group goes to every group from itself on, and is met there by that one.
    left = groups.withColumn("h", F.explode(F.sequence("g", F.col("groups") - 1))).select(
        "customer_id", "g", "h", F.col("ids").alias("left")
    )
    right = groups.withColumn("first", F.explode(F.sequence(F.lit(0), "g"))).select(
        "customer_id", F.col("first").alias("g"), F.col("g").alias("h"), F.col("ids").alias("right")
    )
    met = left.join(right, ["customer_id", "g", "h"])
    pairs = met.select("g", "h", F.explode("left").alias("x"), "right").select("g", "h", "x", F.explode("right").alias("y"))
    # Within one group each pair comes in both orders.
    pairs = pairs.filter("g < h OR x < y")
    return pairs.groupBy(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).agg(F.count(F.lit(1)).alias("n_common"))


def also_held(trades: DataFrame, top: int = 10) -> DataFrame:
    """For every instrument the ``top`` others with the greatest share of common holders.

    The share is the number of customers who hold both, of those who hold one of
    them.  Shares are compared as decimals of 19 places, which tell any two
    fractions apart up to three billion holders; equal ones are ranked by
    n_common, then by other_id.
    """
    held = net_positions(trade_totals(trades)).filter("current_qty > 0").select("customer_id", "instrument_id")
    holders = held.groupBy("instrument_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = common_holders(held)
    for side in ("a", "b"):
        pairs = pairs.join(holders.select(F.col("instrument_id").alias(side), F.col("n").alias(f"n_{side}")), side)
    either = F.col("n_a") + F.col("n_b") - F.col("n_common")
    share = F.col("n_common").cast("decimal(19,0)") / either.cast("decimal(18,0)")
    sides = F.array(
        F.struct(F.col("a").alias("instrument_id"), F.col("b").alias("other_id")),
        F.struct(F.col("b").alias("instrument_id"), F.col("a").alias("other_id")),
    )
    both = pairs.select(F.explode(sides).alias("s"), "n_common", (F.col("n_common") / either).alias("jaccard"), share.alias("share"))
    order = Window.partitionBy("instrument_id").orderBy(F.desc("share"), F.desc("n_common"), "other_id")
    ranked = both.select("s.*", "n_common", "jaccard", "share").withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= top).select("instrument_id", "rank", "other_id", "n_common", "jaccard")
