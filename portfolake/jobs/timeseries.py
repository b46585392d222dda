"""Daily series jobs: positions, prices, rates and portfolio values over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portfolake.jobs.common import computed_once, stored_tables
from portfolake.plans import portfolio as pf
from portfolake.plans import statements
from portfolake.plans import timeseries as ts

AS_OF_TRADES_BEFORE = "2020-07-01"
AS_OF_LAST_PRICE_DATE = "20200630"


def position_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer, instrument and trading day: the day's net change and the running position."""
    return ts.position_history(stored_tables(spark, source_dir).trades)


def instrument_daily_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return of every instrument between consecutive stored price dates."""
    return ts.instrument_daily_returns(stored_tables(spark, source_dir).prices)


def instrument_volatility(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean, sample standard deviation and annualised volatility of daily returns."""
    return ts.instrument_volatility(ts.instrument_daily_returns(stored_tables(spark, source_dir).prices))


def fx_rates_filled(spark: SparkSession, source_dir: str) -> DataFrame:
    """A gap-free daily rate series per currency, last stored rate carried forward."""
    return ts.fx_rates_filled(stored_tables(spark, source_dir).currencies)


def cross_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cross rates between every two currencies quoted on the same date."""
    return ts.cross_rates(stored_tables(spark, source_dir).currencies)


def trade_price_deviation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every trade's price against the instrument's previous close."""
    s = stored_tables(spark, source_dir)
    return ts.trade_price_deviation(s.trades, s.prices)


def daily_portfolio_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's market value on every price date."""
    s = stored_tables(spark, source_dir, used_often=("prices",))
    return ts.daily_portfolio_value(s.trades, s.prices)


def daily_portfolio_value_in_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily market value converted into the preferred currency at that day's rate."""
    s = stored_tables(spark, source_dir, used_often=("prices", "trades"))
    values = ts.daily_portfolio_value(s.trades, s.prices)
    customers = s.trades.select("customer_id").distinct()
    preferred = pf.preferred_currencies(customers, s.prefixes, s.currencies)
    return ts.daily_value_in_currency(values, preferred, ts.fx_rates_filled(s.currencies))


def portfolio_drawdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Worst peak-to-trough fall of each customer's daily market value."""
    s = stored_tables(spark, source_dir, used_often=("prices",))
    return ts.portfolio_drawdown(ts.daily_portfolio_value(s.trades, s.prices))


def portfolio_performance_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """The performance report as it stood at the end of 30 June 2020."""
    s = stored_tables(spark, source_dir)
    trades = s.trades.filter(
        (F.col("execution_time") != "") & (F.col("execution_time") < AS_OF_TRADES_BEFORE)
    )
    prices = s.prices.filter(F.col("date") <= AS_OF_LAST_PRICE_DATE)
    return pf.portfolio_performance(trades, prices, s.instruments)


def monthly_account_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Opening and closing value, purchases, sales, gain and positions of every customer and month of 2020."""
    s = stored_tables(spark, source_dir)
    return statements.monthly_statements(s.trades, s.prices)


def currency_effect_on_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's return in the preferred currency, split into what prices and what exchange rates brought."""
    s = stored_tables(spark, source_dir, used_often=("trades",))
    rates = computed_once(s.currencies, "rates")
    preferred = pf.preferred_currencies(s.trades.select("customer_id").distinct(), s.prefixes, rates)
    return statements.currency_effect(s.trades, s.prices, preferred, ts.fx_rates_filled(rates))
