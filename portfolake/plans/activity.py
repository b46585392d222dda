"""Trading activity: daily, monthly and intraday aggregates, cohorts.

All of these count only trades whose execution_time is a well-formed
``yyyy-MM-dd HH:mm:ss.SSSSSS`` text; ``trade_date`` is its first ten
characters.  Every aggregate is a single hash aggregation with map-side
partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portfolake.functions.columns import (
    amount_sum,
    is_buy,
    is_sell,
    notional,
    qty_sum,
    side_amount,
    trade_date,
    well_formed_execution_time,
)

MONTHS = [f"{m:02d}" for m in range(1, 13)]


def dated_trades(trades: DataFrame) -> DataFrame:
    return trades.filter(well_formed_execution_time()).withColumn("trade_date", trade_date())


def turnover() -> "F.Column":
    """Sum of size x price over rows whose direction is exactly BUY or SELL."""
    return amount_sum(side_amount(is_buy() | is_sell(), notional()))


def daily_instrument_volume(trades: DataFrame) -> DataFrame:
    return (
        dated_trades(trades)
        .groupBy("instrument_id", "trade_date")
        .agg(
            F.count(F.lit(1)).alias("n_trades"),
            F.countDistinct("customer_id").alias("n_customers"),
            qty_sum(side_amount(is_buy(), F.col("execution_size"))).alias("buy_qty"),
            qty_sum(side_amount(is_sell(), F.col("execution_size"))).alias("sell_qty"),
            turnover().alias("turnover"),
        )
    )


def daily_active_customers(trades: DataFrame) -> DataFrame:
    return (
        dated_trades(trades)
        .groupBy("trade_date")
        .agg(
            F.countDistinct("customer_id").alias("n_customers"),
            F.count(F.lit(1)).alias("n_trades"),
            turnover().alias("turnover"),
        )
    )


def monthly_customer_turnover(trades: DataFrame, year: str = "2020") -> DataFrame:
    """One column per calendar month of ``year`` for the customers that traded in it."""
    in_span = dated_trades(trades).filter(F.substring("trade_date", 1, 4) == year)
    d = in_span.withColumn("_month", F.substring("trade_date", 6, 2))
    amount = side_amount(is_buy() | is_sell(), notional())
    months = [
        amount_sum(F.when(F.col("_month") == m, amount).otherwise(F.lit(0))).alias(f"m{m}")
        for m in MONTHS
    ]
    in_year = amount_sum(amount)
    return d.groupBy("customer_id").agg(*months, in_year.alias("total"))


def top_instruments_by_turnover(trades: DataFrame, top: int = 10) -> DataFrame:
    per = (
        dated_trades(trades)
        .withColumn("month", F.substring("trade_date", 1, 7))
        .groupBy("month", "instrument_id")
        .agg(turnover().alias("turnover"))
    )
    w = Window.partitionBy("month").orderBy(F.col("turnover").desc(), F.col("instrument_id").asc())
    return (
        per.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= top)
        .select("month", F.col("rank").cast("int"), "instrument_id", "turnover")
    )


def trade_hour_profile(trades: DataFrame, instruments: DataFrame) -> DataFrame:
    d = dated_trades(trades).withColumn("hour", F.substring("execution_time", 12, 2).cast("int"))
    d = d.join(instruments.select("instrument_id", "instrument_type"), "instrument_id", "left")
    return d.groupBy("instrument_type", "hour").agg(
        F.count(F.lit(1)).alias("n_trades"), turnover().alias("turnover")
    )


def customer_cohorts(trades: DataFrame) -> DataFrame:
    """Customers by month of first trade, counted in every month they trade.

    Per customer and month first (partial aggregation), so the join that
    attaches the cohort carries one row per customer-month, not per trade.
    """
    monthly = (
        dated_trades(trades)
        .withColumn("activity_month", F.substring("trade_date", 1, 7))
        .groupBy("customer_id", "activity_month")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    cohort = monthly.groupBy("customer_id").agg(F.min("activity_month").alias("cohort_month"))
    return (
        monthly.join(cohort, "customer_id")
        .groupBy("cohort_month", "activity_month")
        .agg(F.count(F.lit(1)).alias("n_customers"), F.sum("n").cast("bigint").alias("n_trades"))
    )
