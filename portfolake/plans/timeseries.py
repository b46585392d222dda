"""Daily series: positions, prices, rates, portfolio values, drawdowns.

As-of lookups ("the newest price on or before a day") are not range joins
here.  Every price (or rate, or position) is valid from its own date until
the next one of its key; that interval is expanded over the calendar days it
covers and joined by equality on (key, day).  The expansion is bounded by
the number of days in the span per key, the calendar is a small
broadcastable table, and the equi-joins let adaptive execution split skewed
keys.  Windows are partitioned by (customer, instrument) or by instrument,
never by customer alone over raw trades.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portfolake.functions.columns import (
    amount_sum,
    compact_date_as_date,
    execution_wall_clock,
    iso_date_as_date,
    signed_size,
    valued,
    well_formed_execution_time,
)
from portfolake.schemas import AMOUNT_SUM, QTY_SUM

SESSION_GAP_MINUTES = 30


def position_history(trades: DataFrame) -> DataFrame:
    """Per customer, instrument and trading day: net change and running position."""
    daily = (
        trades.filter(well_formed_execution_time())
        .withColumn("trade_date", F.substring("execution_time", 1, 10))
        .groupBy("customer_id", "instrument_id", "trade_date")
        .agg(F.sum(signed_size()).cast(QTY_SUM).alias("net_change"))
    )
    w = Window.partitionBy("customer_id", "instrument_id").orderBy("trade_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.withColumn("position_qty", F.sum("net_change").over(w).cast(QTY_SUM))


def dated_prices(prices: DataFrame) -> DataFrame:
    """Stored prices whose date is a real calendar day written yyyyMMdd, with ``day``."""
    return prices.withColumn("day", compact_date_as_date("date")).filter(F.col("day").isNotNull())


def instrument_daily_returns(prices: DataFrame) -> DataFrame:
    w = Window.partitionBy("instrument_id").orderBy("day")
    d = dated_prices(prices)
    d = d.withColumn("prev_date", F.lag("date").over(w)).withColumn("prev_price", F.lag("price").over(w))
    return d.filter(F.col("prev_date").isNotNull()).select(
        "instrument_id",
        "date",
        "prev_date",
        "price",
        "prev_price",
        F.when(
            F.col("prev_price") != 0,
            F.col("price").cast("double") / F.col("prev_price").cast("double") - F.lit(1.0),
        ).alias("daily_return"),
    )


def instrument_volatility(returns: DataFrame, min_returns: int = 20, periods: int = 252) -> DataFrame:
    r = returns.filter(F.col("daily_return").isNotNull())
    out = r.groupBy("instrument_id").agg(
        F.count(F.lit(1)).alias("n_returns"),
        F.avg("daily_return").alias("mean_return"),
        F.stddev_samp("daily_return").alias("volatility"),
    )
    return out.filter(F.col("n_returns") >= min_returns).withColumn(
        "annualised_volatility", F.col("volatility") * F.lit(float(periods) ** 0.5)
    )


def _valid_until(df: DataFrame, key: list[str], day: str, last_day: Column) -> DataFrame:
    """Adds ``_until``: the day before the key's next ``day``, or ``last_day``."""
    w = Window.partitionBy(*key).orderBy(day)
    nxt = F.lead(day).over(w)
    return df.withColumn("_until", F.coalesce(F.date_sub(nxt, 1), last_day))


def _expand_days(df: DataFrame, start: str, until: str, name: str = "on_day") -> DataFrame:
    """One row per calendar day from ``start`` to ``until`` inclusive (none if empty)."""
    return df.filter(F.col(until) >= F.col(start)).withColumn(
        name, F.explode(F.sequence(F.col(start), F.col(until)))
    )


def fx_rates_filled(currencies: DataFrame, end_day: str = "2020-12-30") -> DataFrame:
    """A rate for every calendar day from a currency's first stored day to ``end_day``."""
    d = currencies.withColumn("day", iso_date_as_date("date")).filter(F.col("day").isNotNull())
    d = _valid_until(d, ["currency"], "day", F.to_date(F.lit(end_day)))
    d = d.withColumn("_until", F.least(F.col("_until"), F.to_date(F.lit(end_day))))
    out = _expand_days(d, "day", "_until")
    return out.select(
        "currency",
        F.date_format("on_day", "yyyy-MM-dd").alias("date"),
        F.col("price").alias("rate"),
        F.col("date").alias("source_date"),
        (F.col("on_day") != F.col("day")).alias("filled"),
    )


def cross_rates(currencies: DataFrame) -> DataFrame:
    """Every ordered pair of currencies quoted on the same date, through the common base.

    The pairs per date are the output itself; a date holds one row per
    currency code, so the self join on date is bounded by the number of codes.
    """
    r = currencies.filter(F.col("price") != 0).select("date", "currency", "price")
    a = r.select("date", F.col("currency").alias("from_currency"), F.col("price").alias("_pa"))
    b = r.select("date", F.col("currency").alias("to_currency"), F.col("price").alias("_pb"))
    return (
        a.join(b, "date")
        .filter(F.col("from_currency") != F.col("to_currency"))
        .select(
            "date",
            "from_currency",
            "to_currency",
            (F.col("_pb").cast("double") / F.col("_pa").cast("double")).alias("rate"),
        )
    )


def trade_price_deviation(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Execution price against the instrument's latest close strictly before the trade day."""
    t = trades.filter(well_formed_execution_time()).withColumn(
        "trade_day", F.try_to_date(F.substring("execution_time", 1, 10), "yyyy-MM-dd")
    )
    last_trade_day = t.select(F.max("trade_day")).scalar()
    p = dated_prices(prices).withColumn("_from", F.date_add("day", 1))
    w = Window.partitionBy("instrument_id").orderBy("day")
    p = p.withColumn("_until", F.coalesce(F.lead("day").over(w), last_trade_day))
    ref = _expand_days(p, "_from", "_until", "trade_day").select(
        "instrument_id", "trade_day", F.col("date").alias("ref_date"), F.col("price").alias("ref_price")
    )
    return (
        t.join(ref, ["instrument_id", "trade_day"])
        .filter(F.col("ref_price") != 0)
        .select(
            "customer_id",
            "execution_time",
            "instrument_id",
            "execution_price",
            "ref_date",
            "ref_price",
            (F.col("execution_price").cast("double") / F.col("ref_price").cast("double") - F.lit(1.0)).alias(
                "deviation"
            ),
        )
    )


def _price_days(dated: DataFrame) -> Column:
    """``days``, the distinct price days in order, and ``before``: how many of them
    lie before each calendar day from the first one to the day after the last.

    A single value with one entry per day, whatever the number of instruments.
    """
    days = dated.agg(F.array_sort(F.collect_set("day")).alias("days")).filter(F.size("days") > 0)
    span = F.sequence(F.element_at("days", 1), F.date_add(F.element_at("days", -1), 1))
    before = F.transform(span, lambda d: F.size(F.filter("days", lambda x: x < d)))
    return days.select(F.struct("days", before.alias("before"))).scalar()


def _price_day_number(day: Column, calendar: Column) -> Column:
    """The number, from 0, of the first price day on or after ``day``; null for null."""
    first = F.element_at(calendar["days"], 1)
    place = F.least(F.greatest(F.datediff(day, first), F.lit(0)), F.size(calendar["before"]) - 1)
    return F.when(day.isNotNull(), F.get(calendar["before"], place))


def daily_portfolio_value(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Market value of every customer on every price day from its first trade day on.

    A position holds from its trade day to the next one, so the positions of a
    pair cover all days from its first trade on.  Each instrument's prices form
    one array with an entry per price day, the newest price carried forward.  A
    position meets that array once and takes the days that it covers along to its
    customer, as one row.  Only there it becomes a row per day, which is summed up
    in place: the days of all positions are never shuffled, and the result lies by
    customer_id, as windows and joins by customer need it.  Closed positions and
    those without a price add nothing but keep the customer's days.
    """
    dated = dated_prices(prices)
    calendar = _price_days(dated)
    n_days = F.size(calendar["days"])

    by_day = Window.partitionBy("instrument_id").orderBy("_day")
    steps = dated.select("instrument_id", "price", _price_day_number(F.col("day"), calendar).alias("_day"))
    steps = steps.withColumn("_n", F.coalesce(F.lead("_day").over(by_day), n_days) - F.col("_day"))
    steps = steps.groupBy("instrument_id").agg(F.array_sort(F.collect_list(F.struct("_day", "_n", "price"))).alias("_s"))
    unpriced = F.array_repeat(F.lit(None).cast("decimal(18,6)"), F.element_at("_s", 1)["_day"])
    series = F.concat(unpriced, F.flatten(F.transform("_s", lambda x: F.array_repeat(x["price"], x["_n"]))))
    series = steps.select("instrument_id", series.alias("_prices"))

    day = F.when(well_formed_execution_time(), F.try_to_date(F.substring("execution_time", 1, 10), "yyyy-MM-dd"))
    # These few rows grow into one per day held: a stated number of partitions keeps them spread.
    partitions = int(trades.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sizes = trades.select("customer_id", "instrument_id", day.alias("day"), signed_size().alias("_size"))
    sizes = sizes.repartition(partitions, "customer_id", "instrument_id")
    changes = sizes.groupBy("customer_id", "instrument_id", "day").agg(F.sum("_size").alias("_change"))
    pair = Window.partitionBy("customer_id", "instrument_id").orderBy("day")
    in_all = F.sum("_change").over(pair.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    sound = changes.withColumn("_total", in_all).filter((F.col("_total") >= 0) & F.col("day").isNotNull())
    running = F.sum("_change").over(pair.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    held = sound.select(
        "customer_id",
        "instrument_id",
        running.cast(QTY_SUM).alias("_qty"),
        _price_day_number(F.col("day"), calendar).alias("_from"),
        F.lead("day").over(pair).alias("_next"),
    )
    held = held.withColumn(
        "_n", F.coalesce(_price_day_number(F.col("_next"), calendar), n_days) - F.col("_from")
    ).filter(F.col("_n") > 0)

    unknown = F.array_repeat(F.lit(None).cast("decimal(18,6)"), F.col("_n"))
    priced = F.when(F.col("_qty") != 0, F.slice("_prices", F.col("_from") + 1, F.col("_n")))
    covered = held.join(series, "instrument_id", "left").select(
        "customer_id", "_from", "_qty", F.coalesce(priced, unknown).alias("_covered")
    )
    daily = covered.repartition(partitions, "customer_id").select(
        "customer_id", "_from", "_qty", F.posexplode("_covered").alias("_k", "_price")
    )
    value = F.when(F.col("_qty") != 0, valued(F.col("_qty"), F.col("_price")))
    sums = daily.groupBy("customer_id", (F.col("_from") + F.col("_k")).alias("_day")).agg(
        F.sum(value).alias("_value"), F.count(value).alias("n_positions")
    )
    return sums.select(
        "customer_id",
        F.date_format(F.get(calendar["days"], F.col("_day")), "yyyyMMdd").alias("date"),
        F.coalesce(F.col("_value"), F.lit(0)).cast(AMOUNT_SUM).alias("market_value"),
        "n_positions",
    )


def daily_value_in_currency(
    daily_values: DataFrame, preferred: DataFrame, filled_rates: DataFrame
) -> DataFrame:
    pref = preferred.filter(F.col("fav_currency").isNotNull()).select("customer_id", "fav_currency")
    rates = filled_rates.select(
        F.col("currency").alias("fav_currency"), F.col("date").alias("_iso"), "rate"
    )
    d = daily_values.join(pref, "customer_id").withColumn(
        "_iso", F.date_format(F.to_date("date", "yyyyMMdd"), "yyyy-MM-dd")
    )
    # One row per currency code and day of the span, whatever the number of customers.
    return d.join(F.broadcast(rates), ["fav_currency", "_iso"], "left").select(
        "customer_id",
        "date",
        "fav_currency",
        "market_value",
        "rate",
        (F.col("market_value") * F.col("rate")).cast("decimal(38,6)").alias("value_fav_currency"),
    )


def portfolio_drawdown(daily_values: DataFrame) -> DataFrame:
    """Worst fall from a running peak per customer, with its days.

    One window carries the peak and its first day along, and one aggregation
    picks the worst fall.  Days are negated so that the greatest is the earliest.
    """
    w = Window.partitionBy("customer_id").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    day = (-F.col("date").cast("int")).alias("day")
    d = daily_values.withColumn("_peak", F.max(F.struct("market_value", day)).over(w))
    peak = F.col("_peak.market_value")
    fall = (peak - F.col("market_value")).cast("double") / peak.cast("double")
    worst = F.max(F.struct(fall.alias("fall"), day, F.col("_peak").alias("peak"))).alias("_worst")
    return d.filter(peak > 0).groupBy("customer_id").agg(worst).select(
        "customer_id",
        F.col("_worst.fall").alias("max_drawdown"),
        (-F.col("_worst.peak.day")).cast("string").alias("peak_date"),
        (-F.col("_worst.day")).cast("string").alias("trough_date"),
        F.col("_worst.peak.market_value").alias("peak_value"),
    )


def sessions_within_days(trades: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Runs of a customer's trades of one day with at most ``gap_minutes`` between neighbours.

    Trades are shuffled once, by customer and day, so one very active customer is
    spread over many tasks.  ``merged_sessions`` joins what goes on past midnight.
    """
    counts = (F.col("direction") == "BUY") | (F.col("direction") == "SELL")
    # Size and price travel apart, as their product takes more room than both.
    timed = trades.filter(well_formed_execution_time()).select(
        "customer_id",
        execution_wall_clock().alias("ts"),
        F.when(counts, F.col("execution_size")).otherwise(F.lit(0)).alias("_size"),
        F.when(counts, F.col("execution_price")).otherwise(F.lit(0)).alias("_price"),
    )
    t = timed.filter(F.col("ts").isNotNull()).withColumn("day", F.to_date("ts"))
    by_time = Window.partitionBy("customer_id", "day").orderBy("ts")
    since_last = F.timestamp_diff("MICROSECOND", F.lag("ts").over(by_time), F.col("ts"))
    opens = since_last.isNull() | (since_last > gap_minutes * 60_000_000)
    t = t.withColumn("_opened", F.when(opens, F.col("ts")))
    so_far = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        t.withColumn("_opened", F.max("_opened").over(so_far))
        .groupBy("customer_id", "day", "_opened")
        .agg(
            F.max("ts").alias("session_end"),
            F.count(F.lit(1)).alias("n_trades"),
            F.sum(F.col("_size") * F.col("_price")).cast(AMOUNT_SUM).alias("turnover"),
        )
        .select(
            "customer_id",
            F.col("_opened").cast("timestamp").alias("session_start"),
            F.col("session_end").cast("timestamp").alias("session_end"),
            "n_trades",
            "turnover",
        )
    )


def merged_sessions(parts: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Joins sessions of one customer that overlap or lie at most ``gap_minutes`` apart.

    Within a session no two neighbouring trades are further apart than that, so a
    trade that falls into it belongs to it, whichever part it comes from.
    """
    by_start = Window.partitionBy("customer_id").orderBy("session_start")
    before = by_start.rowsBetween(Window.unboundedPreceding, -1)
    so_far = by_start.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    gap = F.timestamp_diff("MICROSECOND", F.max("session_end").over(before), F.col("session_start"))
    opens = gap.isNull() | (gap > gap_minutes * 60_000_000)
    marked = parts.withColumn("opened", F.when(opens, F.col("session_start")))
    return (
        marked.withColumn("opened", F.max("opened").over(so_far))
        .groupBy("customer_id", F.col("opened").alias("session_start"))
        .agg(
            F.max("session_end").alias("session_end"),
            F.sum("n_trades").alias("n_trades"),
            amount_sum(F.col("turnover")).alias("turnover"),
        )
    )


def customer_sessions(trades: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Runs of a customer's trades with at most ``gap_minutes`` between neighbours, across midnight too."""
    return merged_sessions(sessions_within_days(trades, gap_minutes), gap_minutes)


def time_weighted_return(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Monthly time-weighted return per customer.

    Between consecutive price days the sub-period return is
    ``(value_today - net_flow) / value_before - 1``, where the net flow is what
    the customer paid for buys minus what sells brought in since the previous
    price day (flows on days without prices count on the next price day).
    Sub-periods whose opening value is not positive are skipped.  Months chain
    the growth factors ``1 + r`` exactly, signs and total losses included.  Positions and
    values are those of ``daily_portfolio_value`` (oversold pairs left out).
    """
    values = daily_portfolio_value(trades, prices).withColumn("day", F.to_date("date", "yyyyMMdd"))
    amount = F.col("execution_size") * F.col("execution_price")
    flow = F.when(F.col("direction") == "BUY", amount).when(F.col("direction") == "SELL", -amount).otherwise(F.lit(0))
    day = F.when(well_formed_execution_time(), F.try_to_date(F.substring("execution_time", 1, 10), "yyyy-MM-dd"))
    by_pair = trades.groupBy("customer_id", "instrument_id", day.alias("trade_day")).agg(
        F.sum(flow).alias("_flow"), F.sum(signed_size()).alias("_change")
    )
    in_all = F.sum("_change").over(Window.partitionBy("customer_id", "instrument_id"))
    flows = by_pair.withColumn("_total", in_all).filter((F.col("_total") >= 0) & F.col("trade_day").isNotNull())
    calendar = dated_prices(prices).select("day").distinct()
    w = Window.orderBy("day")
    # The calendar holds one row per price day of the span, so a global order is small.
    buckets = calendar.withColumn("_from", F.coalesce(F.date_add(F.lag("day").over(w), 1), F.col("day")))
    buckets = _expand_days(buckets, "_from", "day", "trade_day").select("trade_day", "day")
    flows = flows.join(F.broadcast(buckets), "trade_day").groupBy("customer_id", "day").agg(
        F.sum("_flow").alias("_flow")
    )
    # One row per customer, so that the daily values stay where they are.
    flows = flows.groupBy("customer_id").agg(F.map_from_entries(F.collect_list(F.struct("day", "_flow"))).alias("_flows"))
    wc = Window.partitionBy("customer_id").orderBy("day")
    v = values.join(flows, "customer_id", "left").select(
        "customer_id", "day", "market_value", F.try_element_at("_flows", "day").alias("_flow")
    ).withColumn("_prev", F.lag("market_value").over(wc))
    r = (
        (F.col("market_value") - F.coalesce(F.col("_flow"), F.lit(0))).cast("double")
        / F.col("_prev").cast("double")
        - F.lit(1.0)
    )
    v = v.withColumn("_r", F.when(F.col("_prev") > 0, r)).withColumn("month", F.date_format("day", "yyyy-MM"))
    valid = v.filter(F.col("_r").isNotNull())
    growth = F.lit(1.0) + F.col("_r")
    return valid.groupBy("customer_id", "month").agg(
        (F.product(growth) - F.lit(1.0)).alias("twr"),
        F.count(F.lit(1)).alias("n_periods"),
        F.min_by("_prev", "day").cast(AMOUNT_SUM).alias("start_value"),
        F.max_by("market_value", "day").alias("end_value"),
    )
