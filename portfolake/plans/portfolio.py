"""Positions, valuation and the performance reports.

The trade path aggregates before it joins: trades are reduced to one row per
customer and instrument in a single pass (partial aggregation on the map
side, so a customer holding a large share of all trades adds only one row
per map task and instrument to the shuffle), oversold pairs are dropped,
positions are valued at the newest price, then rolled up per customer and
instrument type.  All arithmetic is exact decimal; ROI is a double.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portfolake.functions.columns import (
    amount_sum,
    is_buy,
    is_sell,
    last_digit,
    notional,
    qty_sum,
    roi,
    side_amount,
    total_return,
    valued,
)
from portfolake.operators.joins import broadcast_if_small
from portfolake.operators.latest import latest_per_key
from portfolake.schemas import AMOUNT_SUM, QTY_SUM

PERFORMANCE_COLUMNS = [
    "customer_id",
    "instrument_type",
    "qty_buys",
    "qty_sells",
    "total_buys",
    "total_sells",
    "current_value",
    "return",
    "roi",
]
CURRENCY_COLUMNS = ["fav_currency", "currency_usd_price", "current_value_fav_currency"]


def trade_totals(trades: DataFrame, by=("customer_id", "instrument_id")) -> DataFrame:
    """Bought and sold quantity and amount per group, one pass over the trades.

    Only the exact directions 'BUY' and 'SELL' count; any other direction adds
    0 but still forms its group.
    """
    return trades.groupBy(*by).agg(
        qty_sum(side_amount(is_buy(), F.col("execution_size"))).alias("qty_buys"),
        qty_sum(side_amount(is_sell(), F.col("execution_size"))).alias("qty_sells"),
        amount_sum(side_amount(is_buy(), notional())).alias("total_buys"),
        amount_sum(side_amount(is_sell(), notional())).alias("total_sells"),
    )


def net_positions(totals: DataFrame) -> DataFrame:
    """Pairs that sold no more than they bought, with their current quantity.

    An oversold pair is dropped whole, buys included; a closed pair stays.
    """
    return totals.filter(F.col("qty_sells") <= F.col("qty_buys")).withColumn(
        "current_qty", (F.col("qty_buys") - F.col("qty_sells")).cast(QTY_SUM)
    )


def oversold_pairs(totals: DataFrame) -> DataFrame:
    return totals.filter(F.col("qty_sells") > F.col("qty_buys")).withColumn(
        "excess_qty", (F.col("qty_sells") - F.col("qty_buys")).cast(QTY_SUM)
    )


def latest_prices(prices: DataFrame) -> DataFrame:
    """Newest stored price per instrument by date text."""
    return latest_per_key(prices, ["instrument_id"], "date").select(
        "instrument_id", "date", F.col("price").alias("latest_price")
    )


def latest_rates(currencies: DataFrame) -> DataFrame:
    """Newest stored rate per currency by date text."""
    return latest_per_key(currencies, ["currency"], "date").select(
        "currency", "date", F.col("price").alias("latest_price")
    )


def mark_to_market(positions: DataFrame, latest: DataFrame) -> DataFrame:
    """Values each position at its instrument's newest price; unpriced stays null."""
    return positions.join(
        latest.select("instrument_id", "latest_price"), on="instrument_id", how="left"
    ).withColumn("current_value", valued(F.col("current_qty"), F.col("latest_price")))


def with_instrument_attrs(df: DataFrame, instruments: DataFrame, *attrs: str) -> DataFrame:
    return df.join(instruments.select("instrument_id", *attrs), on="instrument_id", how="left")


def rollup_measures(grouped) -> DataFrame:
    """Sums of the four trade totals and current value (null when all are null)."""
    return grouped.agg(
        qty_sum(F.col("qty_buys")).alias("qty_buys"),
        qty_sum(F.col("qty_sells")).alias("qty_sells"),
        amount_sum(F.col("total_buys")).alias("total_buys"),
        amount_sum(F.col("total_sells")).alias("total_sells"),
        amount_sum(F.col("current_value")).alias("current_value"),
    )


def with_return_and_roi(df: DataFrame) -> DataFrame:
    cv, ts, tb = F.col("current_value"), F.col("total_sells"), F.col("total_buys")
    return df.withColumn("return", total_return(cv, ts, tb)).withColumn("roi", roi(cv, ts, tb))


def valued_positions(trades: DataFrame, prices: DataFrame) -> DataFrame:
    return mark_to_market(net_positions(trade_totals(trades)), latest_prices(prices))


def performance_by_type(valued: DataFrame, instruments: DataFrame) -> DataFrame:
    """One row per customer and instrument type, unsorted."""
    typed = with_instrument_attrs(valued, instruments, "instrument_type")
    out = rollup_measures(typed.groupBy("customer_id", "instrument_type"))
    return with_return_and_roi(out).select(*PERFORMANCE_COLUMNS)


def order_report(df: DataFrame) -> DataFrame:
    """Ascending customer, then instrument type with nulls last."""
    return df.orderBy(F.col("customer_id").asc(), F.col("instrument_type").asc_nulls_last())


def portfolio_performance(
    trades: DataFrame, prices: DataFrame, instruments: DataFrame, ordered: bool = True
) -> DataFrame:
    out = performance_by_type(valued_positions(trades, prices), instruments)
    return order_report(out) if ordered else out


def preferred_currencies(customers: DataFrame, prefixes: DataFrame, rates: DataFrame) -> DataFrame:
    """Each customer joined to every prefixes row of its last digit, with the newest rate.

    ``prefixes`` is a hand-kept lookup, broadcast after a row-count check.  The
    newest rates (one row per currency) come out of their own shuffle stage,
    whose measured size lets adaptive execution broadcast them; counting them
    up front would parse every payload body twice.
    """
    lookup = broadcast_if_small(
        prefixes.select("last_digit", F.col("currency").alias("fav_currency"))
    )
    latest = latest_rates(rates).select(
        F.col("currency").alias("fav_currency"), F.col("latest_price").alias("latest_rate")
    )
    return (
        customers.withColumn("last_digit", last_digit("customer_id"))
        .join(lookup, on="last_digit", how="left")
        .join(latest, on="fav_currency", how="left")
    )


def portfolio_in_currency(
    performance: DataFrame, prefixes: DataFrame, rates: DataFrame, ordered: bool = True
) -> DataFrame:
    """Adds the preferred currency, its newest rate and the converted current value.

    Only current_value is converted, by multiplication; decimal(38,12) x
    decimal(18,8) is rounded half up to 6 places.  No implicit rate of 1.
    """
    with_ccy = preferred_currencies(performance, prefixes, rates)
    out = with_ccy.select(
        *PERFORMANCE_COLUMNS,
        "fav_currency",
        F.col("latest_rate").alias("currency_usd_price"),
        (F.col("current_value") * F.col("latest_rate")).cast("decimal(38,6)").alias(
            "current_value_fav_currency"
        ),
    )
    return order_report(out) if ordered else out


def portfolio_totals(performance: DataFrame, by: list[str]) -> DataFrame:
    """Sums of total_buys, total_sells and current_value per group, with return and ROI."""
    out = performance.groupBy(*by).agg(
        amount_sum(F.col("total_buys")).alias("total_buys"),
        amount_sum(F.col("total_sells")).alias("total_sells"),
        amount_sum(F.col("current_value")).alias("current_value"),
    )
    return with_return_and_roi(out)


__all__ = [
    "AMOUNT_SUM",
    "trade_totals",
    "net_positions",
    "oversold_pairs",
    "latest_prices",
    "latest_rates",
    "mark_to_market",
    "performance_by_type",
    "portfolio_performance",
    "preferred_currencies",
    "portfolio_in_currency",
    "portfolio_totals",
]
