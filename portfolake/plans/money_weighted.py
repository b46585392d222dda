"""The yearly interest rate that a customer's purchases would have needed to bring the same result.

Money in and out counts with the time that it was invested, so, unlike the
time-weighted return, the rate shows how well a customer timed the trades.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portfolake.functions.columns import (
    amount_sum,
    is_buy,
    is_sell,
    notional,
    side_amount,
    signed_size,
    valued,
    well_formed_execution_time,
)
from portfolake.plans.timeseries import dated_prices

DAYS_A_YEAR = 365
HIGHEST_RATE = 1000.0
#: Logarithms of 1 + rate that are closer than this are the same.
CLOSE = 1e-12


def _excludes_zero(weights: np.ndarray, years: np.ndarray, low: float, high: float) -> bool:
    """Whether the sum of weights x e^(s x years) keeps its sign for all s from low to high.

    Positive and negative terms both grow with s, which bounds the sum.
    """
    at_low, at_high = np.exp(low * years), np.exp(high * years)
    gains, losses = np.maximum(weights, 0), np.maximum(-weights, 0)
    return gains @ at_low > losses @ at_high or gains @ at_high < losses @ at_low


def _only_root(weights: np.ndarray, years: np.ndarray, a: float, b: float) -> float:
    """The root between ``a`` and ``b`` of a sum that only rises or only falls there and changes its sign.

    Newton's steps are taken as long as they stay between the ends, which close in on the root.
    """
    slopes = weights * years
    at_a = weights @ np.exp(a * years)
    if at_a == 0:
        return a
    s = (a + b) / 2
    while abs(b - a) >= CLOSE:
        terms = np.exp(s * years)
        value, slope = weights @ terms, slopes @ terms
        if value == 0:
            return s
        a, b = (s, b) if (value > 0) == (at_a > 0) else (a, s)
        following = s - value / slope if slope else a
        if not min(a, b) < following < max(a, b):
            following = (a + b) / 2
        if abs(following - s) < CLOSE / 2:
            return following
        s = following
    return s


def _first_root(weights: np.ndarray, years: np.ndarray, start: float, end: float) -> float | None:
    """The root nearest to ``start`` on the way to ``end``."""
    open_parts = [(start, end)]
    while open_parts:
        a, b = open_parts.pop()
        low, high = min(a, b), max(a, b)
        if _excludes_zero(weights, years, low, high):
            continue
        if high - low < CLOSE:
            return (a + b) / 2
        middle = (a + b) / 2
        if _excludes_zero(weights * years, years, low, high):
            # The sum only rises or only falls here, so its ends tell whether there is a root.
            if (weights @ np.exp(a * years)) * (weights @ np.exp(b * years)) <= 0:
                return _only_root(weights, years, a, b)
        else:
            open_parts += [(middle, b), (a, middle)]
    return None


def balancing_rate(flows: np.ndarray, days: np.ndarray) -> float | None:
    """The rate nearest to 0, up to ``HIGHEST_RATE``, at which flows with interest for so many days sum up to 0.

    Null if no rate does or every rate.
    """
    days, place = np.unique(days, return_inverse=True)
    flows = np.bincount(place, flows)
    days, flows = days[flows != 0], flows[flows != 0]
    if len(flows) < 2 or (flows > 0).all() or (flows < 0).all():
        return None
    if flows.sum() == 0:
        return 0.0
    # Interest for the days that all flows have in common changes no root.
    years = (days - days.min()) / DAYS_A_YEAR
    weights = flows / np.abs(flows).max()
    latest = abs(weights[0])
    # Below this, interest on older flows is too little to make up for the latest one.
    lowest = min(0.0, math.log(latest / np.abs(weights).sum()) / years[1])
    roots = [_first_root(weights, years, 0.0, end) for end in (lowest, math.log1p(HIGHEST_RATE))]
    rates = [math.expm1(s) for s in roots if s is not None]
    return min(rates, key=abs) if rates else None


def _with_rates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rates = []
        for flows in batch["flows"]:
            days, amounts = (flows.values.field(c).to_numpy(zero_copy_only=False) for c in ("days", "amount"))
            rates.append(balancing_rate(amounts, days))
        columns = ["customer_id", "market_value", "total_buys", "total_sells"]
        yield pa.RecordBatch.from_arrays(
            [*(batch[c] for c in columns), pa.array(rates, pa.float64())], names=[*columns, "annual_return"]
        )


def money_weighted_return(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Market value, purchases, sales and yearly money-weighted return of every customer on the last price date.

    Pairs that sold more than they bought are left out, as are trades after that
    date or without a readable one.  A customer's flows are summed up by day
    before they come together, so there are never more than days traded.
    """
    dated = dated_prices(prices)
    latest = dated.groupBy("instrument_id").agg(F.max_by("price", "day").alias("price"))
    last = dated.agg(F.max("day").alias("last_day"))
    day = F.when(well_formed_execution_time(), F.try_to_date(F.substring("execution_time", 1, 10), "yyyy-MM-dd"))
    by_day = trades.groupBy("customer_id", "instrument_id", day.alias("day")).agg(
        F.sum(signed_size()).alias("change"),
        amount_sum(side_amount(is_buy(), notional())).alias("bought"),
        amount_sum(side_amount(is_sell(), notional())).alias("sold"),
    )
    pair = Window.partitionBy("customer_id", "instrument_id")
    sound = by_day.withColumn("held", F.sum("change").over(pair)).filter("held >= 0")
    # One row, so this join only adds a column.
    counted = sound.join(F.broadcast(last), F.col("day") <= F.col("last_day"))
    # A position is the sum of its changes, so its value is the sum of theirs.
    value = valued(F.col("change"), F.col("price"))
    daily = (
        counted.join(latest, "instrument_id", "left")
        .groupBy("customer_id", F.datediff("last_day", "day").alias("days"))
        .agg(*[amount_sum(F.coalesce(c, F.lit(0))).alias(n) for c, n in (
            (value, "value"), (F.col("bought"), "bought"), (F.col("sold"), "sold"))])
    )
    worth = F.sum("value").cast("decimal(38,12)")
    flow = F.struct("days", (F.col("sold") - F.col("bought")).cast("double").alias("amount"))
    customers = daily.groupBy("customer_id").agg(
        worth.alias("market_value"),
        amount_sum(F.col("bought")).alias("total_buys"),
        amount_sum(F.col("sold")).alias("total_sells"),
        F.concat(
            F.array(F.struct(F.lit(0).alias("days"), worth.cast("double").alias("amount"))),
            F.array_sort(F.collect_list(flow)),
        ).alias("flows"),
    )
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in customers.schema if f.name != "flows")
    return customers.mapInArrow(_with_rates, f"{schema}, annual_return double")
