"""Roll-ups of the performance report for the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portfolake.functions.columns import amount_sum
from portfolake.plans.portfolio import (
    CURRENCY_COLUMNS,
    PERFORMANCE_COLUMNS,
    portfolio_totals,
    with_instrument_attrs,
    with_return_and_roi,
)


def customer_portfolio_summary(performance: DataFrame) -> DataFrame:
    out = performance.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_types"),
        amount_sum(F.col("total_buys")).alias("total_buys"),
        amount_sum(F.col("total_sells")).alias("total_sells"),
        amount_sum(F.col("current_value")).alias("current_value"),
    )
    return with_return_and_roi(out).select(
        "customer_id", "n_types", "total_buys", "total_sells", "current_value", "return", "roi"
    )


def performance_by_attribute(valued: DataFrame, instruments: DataFrame, attr: str) -> DataFrame:
    """Kept positions rolled up by one instrument attribute, exactly as stored."""
    d = with_instrument_attrs(valued, instruments, attr)
    out = d.groupBy(attr).agg(
        F.countDistinct("customer_id").alias("n_customers"),
        F.count(F.lit(1)).alias("n_positions"),
        amount_sum(F.col("total_buys")).alias("total_buys"),
        amount_sum(F.col("total_sells")).alias("total_sells"),
        amount_sum(F.col("current_value")).alias("current_value"),
    )
    return with_return_and_roi(out)


def performance_rollup(performance: DataFrame) -> DataFrame:
    """Customer-and-type rows, per-type subtotals and a grand total in one ROLLUP pass."""
    out = performance.rollup("instrument_type", "customer_id").agg(
        F.grouping_id().alias("_g"),
        amount_sum(F.col("total_buys")).alias("total_buys"),
        amount_sum(F.col("total_sells")).alias("total_sells"),
        amount_sum(F.col("current_value")).alias("current_value"),
    )
    level = (
        F.when(F.col("_g") == 0, F.lit("customer_type"))
        .when(F.col("_g") == 1, F.lit("type"))
        .otherwise(F.lit("total"))
    )
    return with_return_and_roi(out.withColumn("level", level)).select(
        "level", "customer_id", "instrument_type", "total_buys", "total_sells", "current_value", "return", "roi"
    )


def currency_exposure(in_currency: DataFrame) -> DataFrame:
    """Value per preferred currency; rows repeated by a repeated prefix digit count once."""
    rows = in_currency.select(*PERFORMANCE_COLUMNS, *CURRENCY_COLUMNS).distinct()
    return rows.groupBy("fav_currency").agg(
        F.countDistinct("customer_id").alias("n_customers"),
        amount_sum(F.col("current_value")).alias("current_value"),
        F.sum("current_value_fav_currency").cast("decimal(38,6)").alias("current_value_fav_currency"),
    )


def top_customers_by_value(performance: DataFrame, top: int = 100) -> DataFrame:
    """Global top-k: Spark plans ``orderBy().limit()`` as a per-partition top-k and a merge."""
    summary = portfolio_totals(performance, ["customer_id"]).filter(F.col("current_value").isNotNull())
    best = summary.orderBy(F.col("current_value").desc(), F.col("customer_id").asc()).limit(top)
    w = Window.orderBy(F.col("current_value").desc(), F.col("customer_id").asc())
    return best.select(
        F.row_number().over(w).cast("int").alias("rank"), "customer_id", "current_value", "return"
    )


def customer_type_mix(performance: DataFrame) -> DataFrame:
    valued = performance.filter(F.col("current_value").isNotNull())
    totals = valued.groupBy("customer_id").agg(F.sum("current_value").alias("_total"))
    return (
        valued.join(totals, "customer_id")
        .filter(F.col("_total") != 0)
        .select(
            "customer_id",
            "instrument_type",
            "current_value",
            (F.col("current_value").cast("double") / F.col("_total").cast("double")).alias("share"),
        )
    )


def portfolio_concentration(valued: DataFrame) -> DataFrame:
    """Largest share and Herfindahl index of each customer's positive position values."""
    pos = valued.filter(F.col("current_value") > 0).withColumn("_v", F.col("current_value").cast("double"))
    out = pos.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_positions"),
        amount_sum(F.col("current_value")).alias("total_value"),
        F.max("_v").alias("_max"),
        F.sum(F.col("_v") * F.col("_v")).alias("_sq"),
    )
    total = F.col("total_value").cast("double")
    return out.select(
        "customer_id",
        "n_positions",
        "total_value",
        (F.col("_max") / total).alias("max_share"),
        (F.col("_sq") / (total * total)).alias("hhi"),
    )


__all__ = [
    "customer_portfolio_summary",
    "performance_by_attribute",
    "performance_rollup",
    "currency_exposure",
    "top_customers_by_value",
    "customer_type_mix",
    "portfolio_concentration",
    "portfolio_totals",
]
