"""Account statements: every month's positions, and what exchange rates added to a year's return.

Trades are summed up per position and month first.  What a position was at a
month's end holds until the next month with trades, so each sum is repeated for
the months that it covers, at most as many as the year has, and meets the
month's price by equality.  Only then are positions brought together per
customer, as the statement lists them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portfolake.functions.columns import is_buy, is_sell, notional, side_amount, signed_size, valued, well_formed_execution_time
from portfolake.plans.portfolio import oversold_pairs, trade_totals
from portfolake.plans.timeseries import dated_prices
from portfolake.schemas import AMOUNT_SUM, QTY_SUM

PAIR = ["customer_id", "instrument_id"]


def _covering(df: DataFrame, key: list[str], last: Column) -> DataFrame:
    """Repeats every row for the months from its own to the one before the key's next row, or to ``last``."""
    following = F.lead("month").over(Window.partitionBy(*key).orderBy("month"))
    until = df.withColumn("_until", F.least(F.coalesce(following - 1, last), last)).filter("month <= _until")
    return until.withColumn("month", F.explode(F.sequence("month", "_until"))).drop("_until")


def _month(day: Column) -> Column:
    return (F.year(day) * 12 + F.month(day) - 1).cast("int")


def _counted(trades: DataFrame) -> DataFrame:
    """Trades with a proper time, with their ``day``, without pairs that sold more than they bought."""
    oversold = oversold_pairs(trade_totals(trades)).select(*PAIR)
    day = F.when(well_formed_execution_time(), F.try_to_date(F.substring("execution_time", 1, 10), "yyyy-MM-dd"))
    return trades.join(oversold, PAIR, "left_anti").withColumn("day", day).filter("day IS NOT NULL")


def _once(column: str) -> Column:
    """The value in the month that a row stems from, null in the months that repeat it."""
    return F.when(F.col("month") == F.col("since"), F.col(column))


def monthly_statements(trades: DataFrame, prices: DataFrame, year: int = 2020) -> DataFrame:
    """One row per customer and month of ``year`` from the customer's first trade on.

    Trades without a proper time, those without a customer and pairs that sold
    more than they bought don't count.  Positions without a price are listed with
    a null value, which adds nothing to the closing value.

    Trades are shuffled once, by position, and positions once, by customer: all
    later steps find their rows together.
    """
    first, last = F.lit(12 * year), F.lit(12 * year + 11)
    day = F.when(well_formed_execution_time(), F.try_to_date(F.substring("execution_time", 1, 10), "yyyy-MM-dd"))
    size = F.when(F.col("customer_id").isNotNull(), F.col("execution_size")).alias("execution_size")
    monthly = (
        trades.select(*PAIR, _month(day).alias("month"), "direction", size, "execution_price")
        .repartition(*PAIR)
        .groupBy(*PAIR, "month")
        .agg(
            F.sum(signed_size()).alias("change"),
            F.sum(side_amount(is_buy(), notional())).alias("bought"),
            F.sum(side_amount(is_sell(), notional())).alias("sold"),
        )
    )
    pair = Window.partitionBy(*PAIR)
    oversold = F.coalesce(F.col("total") < 0, F.lit(False)) & F.col("instrument_id").isNotNull()
    counted = monthly.withColumn("total", F.sum("change").over(pair)).filter(~oversold & (F.col("month") <= last))
    running = pair.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = counted.select(
        *PAIR, "month", F.col("month").alias("since"), F.sum("change").over(running).cast(QTY_SUM).alias("quantity"), "bought", "sold"
    )
    # Months in which a position was closed stay for what was bought and sold.
    held = _covering(held, PAIR, last).filter("quantity <> 0 OR month = since")
    closes = dated_prices(prices).groupBy("instrument_id", _month(F.col("day")).alias("month")).agg(F.max_by("price", "day").alias("price"))
    positions = held.join(_covering(closes, ["instrument_id"], last), ["instrument_id", "month"], "left").select(
        *PAIR, "month", "quantity", "price", _once("bought").alias("bought"), _once("sold").alias("sold")
    )
    positions = positions.repartition("customer_id").withColumn("value", valued(F.col("quantity"), F.col("price")))
    listed = F.when(F.col("quantity") != 0, F.struct("instrument_id", "quantity", "price", "value"))
    totals = positions.groupBy("customer_id", "month").agg(
        F.array_sort(F.collect_list(listed)).alias("positions"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("decimal(37,12)").alias(n) for n, c in (("closing_value", "value"), ("bought", "bought"), ("sold", "sold"))],
    )

    before = F.lag("closing_value", 1, 0).over(Window.partitionBy("customer_id").orderBy("month"))
    totals = totals.withColumns({"opening_value": before.cast("decimal(37,12)"), "since": F.col("month")})
    # Only months without any position or trade are missing, so what they repeat is empty but for the flows.
    filled = _covering(totals, ["customer_id"], last).filter(F.col("month") >= first)
    filled = filled.withColumns({c: F.coalesce(_once(c), F.lit(0)).cast("decimal(37,12)") for c in ("opening_value", "bought", "sold")})
    gain = (F.col("closing_value") + F.col("sold")).cast("decimal(37,12)") - (F.col("opening_value") + F.col("bought")).cast("decimal(37,12)")
    return filled.select(
        "customer_id",
        F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1).alias("month"),
        *[F.col(c).cast(AMOUNT_SUM).alias(c) for c in ("opening_value", "bought", "sold")],
        gain.cast(AMOUNT_SUM).alias("gain"),
        F.col("closing_value").cast(AMOUNT_SUM).alias("closing_value"),
        "positions",
    )


def currency_effect(trades: DataFrame, prices: DataFrame, preferred: DataFrame, daily_rates: DataFrame) -> DataFrame:
    """Each customer's return in its preferred currencies, split into what prices and what exchange rates brought.

    Trades count up to the last price day, each at the rate of its own day; what
    is held then counts at ``latest_rate``.  ``preferred`` has customer_id,
    fav_currency and latest_rate, ``daily_rates`` currency, date and rate.
    Figures that need a missing rate are null.
    """
    dated = dated_prices(prices)
    latest = dated.groupBy("instrument_id").agg(F.max_by("price", "day").alias("price"))
    counted = _counted(trades).filter(F.col("day") <= dated.select(F.max("day")).scalar())
    held = counted.groupBy(*PAIR).agg(
        F.sum(signed_size()).cast(QTY_SUM).alias("quantity"),
        F.sum(side_amount(is_buy(), notional())).alias("bought"),
        F.sum(side_amount(is_sell(), notional())).alias("sold"),
    )
    value = valued(F.col("quantity"), F.col("price"))
    totals = held.join(latest, "instrument_id", "left").groupBy("customer_id").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("decimal(37,12)").alias(n) for n, c in (("value", value), ("bought", F.col("bought")), ("sold", F.col("sold")))]
    )
    currencies = preferred.filter("fav_currency IS NOT NULL").select("customer_id", "fav_currency", "latest_rate").distinct()
    rates = daily_rates.select(F.col("currency").alias("fav_currency"), F.to_date("date").alias("day"), "rate")
    sides = counted.filter(is_buy() | is_sell()).join(currencies, "customer_id").join(rates, ["fav_currency", "day"], "left")
    amount = (notional() * F.col("rate")).cast(QTY_SUM)

    def in_favourite(side: Column) -> Column:
        missing = F.count_if(side & F.col("rate").isNull()) > 0
        return F.when(~missing, F.coalesce(F.sum(F.when(side, amount)), F.lit(0))).cast(QTY_SUM)

    flows = sides.groupBy("customer_id", "fav_currency").agg(
        F.lit(True).alias("traded"), in_favourite(is_buy()).alias("bought_fav"), in_favourite(is_sell()).alias("sold_fav")
    )
    d = totals.join(currencies, "customer_id").join(flows, ["customer_id", "fav_currency"], "left")
    for c in ("bought_fav", "sold_fav"):
        d = d.withColumn(c, F.when(F.col("traded"), F.col(c)).otherwise(F.lit(0)).cast(QTY_SUM))
    gained = (F.col("value") + F.col("sold")).cast("decimal(37,12)") - F.col("bought")
    d = d.withColumn("value_fav", (F.col("value") * F.col("latest_rate")).cast(QTY_SUM))
    d = d.withColumn("return_fav", (F.col("value_fav") + F.col("sold_fav") - F.col("bought_fav")).cast(QTY_SUM))
    d = d.withColumn("price_effect", (gained * F.col("latest_rate")).cast(QTY_SUM))
    return d.select(
        "customer_id", "fav_currency", "bought_fav", "sold_fav", "value_fav", "return_fav", "price_effect",
        (F.col("return_fav") - F.col("price_effect")).cast(QTY_SUM).alias("currency_effect"),
    )
