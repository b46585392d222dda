"""Time-weighted return, anomaly flags and segments on small made-up trades."""

import math
from decimal import Decimal as D

from portfolake.plans import timeseries

TRADES = (
    "customer_id bigint, execution_time string, direction string, execution_size decimal(18,6), "
    "execution_price decimal(18,6), instrument_id bigint"
)
PRICES = "date string, price decimal(18,6), instrument_id bigint"


def test_time_weighted_return_ignores_deposits(spark):
    trades = spark.createDataFrame(
        [
            (1, "2020-03-02 10:00:00.000000", "BUY", D(10), D(10), 7),
            (1, "2020-03-03 10:00:00.000000", "BUY", D(5), D(11), 7),
        ],
        TRADES,
    )
    prices = spark.createDataFrame(
        [("20200302", D(10), 7), ("20200303", D(11), 7), ("20200304", D("12.1"), 7)],
        "date string, price decimal(18,6), instrument_id bigint",
    )
    (row,) = timeseries.time_weighted_return(trades, prices).collect()
    # Day 2: (165 - 55) / 100 - 1 = 10%; day 3: 181.5 / 165 - 1 = 10%.
    assert row.month == "2020-03" and row.n_periods == 2
    assert math.isclose(row.twr, 1.1 * 1.1 - 1, rel_tol=1e-12)


def test_daily_values_and_drawdown(spark):
    trades = spark.createDataFrame(
        [
            (1, "2020-03-01 10:00:00.000000", "BUY", D(10), D(10), 7),
            (1, "2020-03-04 10:00:00.000000", "SELL", D(5), D(11), 7),
            (1, "2020-03-04 11:00:00.000000", "BUY", D(1), D(11), 8),
            (2, "2020-03-03 10:00:00.000000", "BUY", D(1), D(1), 9),
            (3, "2020-03-03 10:00:00.000000", "SELL", D(1), D(1), 7),
            (4, "2020-03-09 10:00:00.000000", "BUY", D(1), D(1), 7),
        ],
        TRADES,
    )
    # Instrument 8 is first priced on the last day, 9 never; no price is dated the 4th.
    prices = spark.createDataFrame(
        [("20200302", D(10), 7), ("20200303", D(8), 7), ("20200305", D(12), 7), ("20200306", D(3), 8)],
        "date string, price decimal(18,6), instrument_id bigint",
    )
    values = timeseries.daily_portfolio_value(trades, prices)
    assert sorted(tuple(r) for r in values.collect()) == [
        (1, "20200302", D(100), 1),
        (1, "20200303", D(80), 1),
        (1, "20200305", D(60), 1),
        (1, "20200306", D(63), 2),
        (2, "20200303", D(0), 0),
        (2, "20200305", D(0), 0),
        (2, "20200306", D(0), 0),
    ]
    (worst,) = timeseries.portfolio_drawdown(values).collect()
    assert tuple(worst) == (1, 0.4, "20200302", "20200305", D(100))


def test_daily_values_of_empty_tables(spark):
    trades = spark.createDataFrame([], TRADES)
    prices = spark.createDataFrame([], "date string, price decimal(18,6), instrument_id bigint")
    assert timeseries.daily_portfolio_value(trades, prices).count() == 0


def test_daily_values_of_positions_are_not_shuffled(spark):
    trades = spark.createDataFrame([(1, "2020-01-02 10:00:00.000000", "BUY", D(3), D(10), 7)], TRADES)
    prices = spark.createDataFrame([("20200102", D(10), 7), ("20200103", D(12), 7)], PRICES)
    rates = spark.createDataFrame([("EUR", "2020-01-03", D(2))], "currency string, date string, rate decimal(18,8)")
    preferred = spark.createDataFrame([(1, "EUR")], "customer_id bigint, fav_currency string")
    values = timeseries.daily_portfolio_value(trades, prices)
    converted = timeseries.daily_value_in_currency(values, preferred, rates)
    assert [r.value_fav_currency for r in converted.orderBy("date").collect()] == [None, D(72)]
    for result in (values, converted, timeseries.portfolio_drawdown(values), timeseries.time_weighted_return(trades, prices)):
        plan = result._jdf.queryExecution().executedPlan().toString()
        # What is done with the days of positions stands above the step that lists them.
        assert "hashpartitioning" not in plan[: plan.index("posexplode")]
