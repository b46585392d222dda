"""Money-weighted returns against closed forms, known roots and daily values."""

import numpy as np
import pytest

from portfolake.jobs import analytics, timeseries
from portfolake.plans.money_weighted import balancing_rate, money_weighted_return


def rate(*flows):
    amounts, days = np.array(flows, float).T
    return balancing_rate(amounts, days.astype(int))


def test_known_rates():
    assert rate((110, 0), (-100, 365)) == pytest.approx(0.1)
    assert rate((50, 0), (-100, 73)) == pytest.approx(0.5**5 - 1)
    assert rate((100, 0), (-100, 9)) == 0
    # 1.1 and 1.2 both solve 100 x^2 - 230 x + 132 = 0, as do 0.8 and 1.1 the second one.
    assert rate((-132, 0), (230, 365), (-100, 730)) == pytest.approx(0.1)
    assert rate((-88, 0), (190, 365), (-100, 730)) == pytest.approx(0.1)
    # A root at which the sum only touches 0.
    assert rate((-121, 0), (220, 365), (-100, 730)) == pytest.approx(0.1, abs=1e-5)
    # Positions closed long ago.
    assert rate((0, 0), (120, 400), (-100, 765)) == pytest.approx(0.2)
    for none in [(5, 0)], [(0, 0), (0, 3)], [(5, 0), (5, 3)], [(-5, 0), (-5, 3)], [(5, 3), (-5, 3)], [(1e6, 0), (-1, 365)]:
        assert rate(*none) is None


def test_rates_balance_random_flows():
    pick = np.random.default_rng(5)
    for _ in range(200):
        days = np.sort(pick.choice(366, 12, replace=False))
        flows = np.r_[pick.uniform(0, 2000), pick.normal(-100, 300, 11)]
        found = balancing_rate(flows, days)
        grid = np.expm1(np.linspace(-6, np.log(1001), 20_001))
        sums = np.power(1 + grid[:, None], days / 365) @ flows
        changes = np.flatnonzero(np.sign(sums[1:]) != np.sign(sums[:-1]))
        if len(changes):
            nearest = min(np.abs(grid[changes]).min(), np.abs(grid[changes + 1]).min())
            assert abs(found) <= nearest * 1.01 + 1e-3
        if found is not None and found > -0.999:
            assert np.power(1 + found, days / 365) @ flows == pytest.approx(0, abs=1e-5)


def test_a_rate_takes_few_looks_at_the_flows(monkeypatch):
    looks = []
    exp = np.exp
    monkeypatch.setattr(np, "exp", lambda x: looks.append(1) or exp(x))
    assert rate((900, 0), (-300, 40), (-250, 130), (120, 200), (-400, 300)) is not None
    assert len(looks) < 60


def test_small_tables(spark):
    """Trades made up for the test: an oversold pair, a late trade, an unreadable time and an unpriced instrument."""
    day = "{} 10:00:00.000000".format
    rows = [
        (1, 1, "BUY", 10, 10, day("2020-01-01")), (1, 1, "SELL", 4, 15, day("2020-07-01")),
        (1, 2, "SELL", 1, 99, day("2020-07-01")), (1, 1, "BUY", 1, 99, day("2021-05-01")),
        (1, 1, "BUY", 1, 99, "some day"), (2, 3, "BUY", 1, 5, day("2020-01-01")), (3, 1, "HOLD", 1, 5, day("2020-12-31")),
    ]
    trades = spark.createDataFrame(
        rows, "customer_id bigint, instrument_id bigint, direction string, execution_size int, execution_price int, execution_time string"
    )
    trades = trades.selectExpr(
        "customer_id", "instrument_id", "direction", "execution_time",
        "cast(execution_size as decimal(18,6)) execution_size", "cast(execution_price as decimal(18,6)) execution_price",
    )
    prices = spark.sql("SELECT 1L instrument_id, d date, cast(p AS decimal(18,6)) price FROM VALUES ('20200105', 7), ('20201231', 12) t(d, p)")
    found = {r[0]: tuple(r)[1:] for r in money_weighted_return(trades, prices).collect()}
    assert found[1][:3] == (72, 100, 60) and found[2] == (0, 5, 0, None) and found[3] == (0, 0, 0, None)
    x = 1 + found[1][3]
    assert 72 + 60 * x ** (183 / 365) == pytest.approx(100 * x)


def test_market_values_are_those_of_the_last_price_date(spark, small):
    daily = timeseries.daily_portfolio_value(spark, small)
    last = daily.agg({"date": "max"}).first()[0]
    wanted = {r["customer_id"]: r["market_value"] for r in daily.filter(daily["date"] == last).collect()}
    found = {r["customer_id"]: r["market_value"] for r in analytics.money_weighted_return(spark, small).collect()}
    assert found == wanted
