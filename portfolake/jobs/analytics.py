"""Lot accounting, approximate statistics and sampling over the stored trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portfolake.jobs.common import computed_once, landed, stored_instruments, stored_tables
from portfolake.plans import holdings, loads, lots, money_weighted, retention, risk, sketches, timeseries


def fifo_realized_pnl(spark: SparkSession, source_dir: str) -> DataFrame:
    """Realised profit per position by first-in-first-out lot matching, and what stays open."""
    return lots.fifo_realized_pnl(stored_tables(spark, source_dir).trades)


def capital_gains_statement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sale with the lots it consumed: cost, proceeds and gain in the customer's preferred currency."""
    s = stored_tables(spark, source_dir, used_often=("trades",))
    rates = computed_once(timeseries.fx_rates_filled(s.currencies), "daily-rates")
    return lots.capital_gains(s.trades, s.prefixes, rates)


def average_cost_basis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Moving average cost and realised profit per position, trade by trade."""
    return lots.average_cost_basis(stored_tables(spark, source_dir, used_often=("trades",)).trades)


def approx_distinct_customers_per_instrument(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct customers per instrument (HyperLogLog++)."""
    return sketches.distinct_customers_per_instrument(stored_tables(spark, source_dir).trades)


def approx_trade_size_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile notional per instrument type."""
    s = stored_tables(spark, source_dir)
    return sketches.trade_size_quantiles(s.trades, s.instruments)


def approx_heavy_hitter_instruments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Instruments with at least one percent of all stored trades."""
    return sketches.heavy_hitter_instruments(stored_tables(spark, source_dir).trades)


def approx_customer_similarity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer pairs holding nearly the same instruments, via MinHash banding."""
    sets = sketches.instrument_sets(stored_tables(spark, source_dir).trades)
    return sketches.customers_of_similar_sets(computed_once(sets, "instrument-sets"))


def stratified_trade_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """A reproducible one percent sample of stored trades, independent within every type."""
    s = stored_tables(spark, source_dir)
    return sketches.stratified_sample(s.trades, s.instruments)


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """K-means behavioural segments of customers from what they trade and what they hold."""
    from portfolake.plans import behaviour

    s = stored_tables(spark, source_dir, used_often=("trades",))
    return behaviour.customer_segments(s.trades, s.prices, s.instruments)


def trade_anomaly_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stored trade scored for unusual size, price and hour, with a review flag."""
    from portfolake.plans import behaviour

    return behaviour.trade_anomaly_flags(stored_tables(spark, source_dir, used_often=("trades",)).trades)


def time_weighted_return(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly time-weighted return per customer, neutral to the timing of flows."""
    s = stored_tables(spark, source_dir, used_often=("prices", "trades"))
    return timeseries.time_weighted_return(s.trades, s.prices)


def money_weighted_return(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly return per customer that counts money for as long as it was invested."""
    s = stored_tables(spark, source_dir, used_often=("prices",))
    return money_weighted.money_weighted_return(s.trades, s.prices)


def portfolio_value_at_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-day value at risk and expected shortfall of every customer, from the year's daily returns."""
    s = stored_tables(spark, source_dir, used_often=("prices",))
    return risk.value_at_risk(s.trades, s.prices)


def also_held_instruments(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every instrument, the ten others that its holders most often hold too."""
    return holdings.also_held(stored_tables(spark, source_dir).trades)


def inactive_customer_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each customer is to make no trade in the last quarter of 2020, as seen before it."""
    trades = loads.stored_trades(landed(spark, source_dir, "trades"), stored_instruments(spark, source_dir), keep_provenance=True)
    return retention.inactivity_scores(computed_once(trades.select("customer_id", "execution_time", "landed_at"), "landed-times"))
