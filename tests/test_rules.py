"""Semantic rules of the loads and reports, on small tables built here.

All values are made up for the tests.
"""

import datetime as dt
import decimal
from decimal import Decimal as D

from pyspark.sql import functions as F

from portfolake.functions.columns import last_digit, valued
from portfolake.plans import fx, loads, timeseries
from portfolake.plans import portfolio as pf
from portfolake.schemas import PRICES, TRADES

TRADE_SCHEMA = (
    "customer_id bigint, execution_time string, direction string, execution_size decimal(18,6), "
    "execution_price decimal(18,6), instrument_id bigint, source_file string, line_no bigint, landed_at timestamp_ntz"
)
LANDED = dt.datetime(2020, 12, 30, 23, 0, 0)


def instruments(spark):
    rows = [
        (1, "Tech", "DE", "IDX_A", "Stock", "instruments_1.csv", 2),
        (2, "Energy", "US", "IDX_B", "Stock", "instruments_1.csv", 3),
        (3, "Broad", "US", "IDX_B", "ETF", "instruments_1.csv", 4),
        (4, "Tech", "FR", "IDX_C", "Stock", "instruments_1.csv", 5),
        (1, "Other", "XX", "IDX_D", "ETF", "instruments_1.csv", 6),
        (None, "Odd", None, "IDX_E", "Bond", "instruments_1.csv", 7),
    ]
    landed = spark.createDataFrame(
        rows,
        "instrument_id bigint, sector_name string, country_name string, index_name string, "
        "instrument_type string, source_file string, line_no bigint",
    )
    return loads.stored_instruments(landed)


def prices(spark, inst):
    rows = [
        ("20200102", D(10), 1, "prices_20200102.csv", 2),
        ("20201230", D(12), 1, "prices_20201230.csv", 2),
        ("20201230", D(99), 1, "prices_20201230.csv", 3),
        ("20200601", D(50), 2, "prices_20200601.csv", 2),
        ("20201230", D(20), 3, "prices_20201230.csv", 4),
        ("20201230", D(5), 900, "prices_20201230.csv", 5),
    ]
    landed = spark.createDataFrame(rows, "date string, price decimal(18,6), instrument_id bigint, source_file string, line_no bigint")
    return loads.stored_prices(landed, inst)


def trades(spark, inst):
    raw = [
        (10, "t01", "BUY", 10, 10, 1), (10, "t02", "SELL", 4, 11, 1), (10, "t03", "BUY", 2, 40, 2),
        (10, "t03", "BUY", 7, 20, 3), (10, "t04", "BUY", D("0.5"), 16, 3), (21, "t01", "BUY", 1, 10, 1),
        (21, "t02", "SELL", 3, 12, 1), (21, "t03", "BUY", 5, 18, 3), (21, "t04", "SELL", 5, 21, 3),
        (32, "t01", "BUY", 3, 7, 4), (43, "t01", "BUY", 1, 10, 1), (43, "t02", "BUY", 2, 5, 4),
        (59, "t01", "buy", 1, 10, 1), (10, "t05", "BUY", None, None, 1), (10, "t06", "BUY", 1, 1, 900),
        (10, "t07", "BUY", 1, 1, None),
    ]
    rows = [
        (c, t, d, None if s is None else D(s), None if p is None else D(p), i, "trades_1.csv", n + 2, LANDED)
        for n, (c, t, d, s, p, i) in enumerate(raw)
    ]
    return spark.createDataFrame(rows, TRADE_SCHEMA)


def rates(spark):
    body = (
        '{"meta": {"note": "ignored"}, "data": {"2020-12-29": {"USD": 1.2, "GBP": 0.9}, '
        '"2020-12-30": {"USD": 1.25}}}'
    )
    payloads = spark.createDataFrame(
        [(1, dt.datetime(2020, 12, 31), body)], "payload_id bigint, requested_at timestamp, body string"
    )
    return fx.stored_rates(fx.rate_candidates(payloads))


def prefixes(spark):
    return spark.createDataFrame([("0", "USD"), ("1", "GBP"), ("2", "USD"), ("3", "JPY")], "last_digit string, currency string")


def test_golden_report(spark):
    inst = instruments(spark)
    assert inst.count() == 4
    px = prices(spark, inst)
    assert px.count() == 4
    landed = trades(spark, inst)
    validated = loads.validate_trades(landed, inst)
    assert loads.rejects(validated, "trades").count() == 3
    stored = loads.stored_trades(landed, inst)
    assert stored.count() == 12
    perf = pf.portfolio_performance(stored, px, inst)
    out = pf.portfolio_in_currency(perf, prefixes(spark), rates(spark)).collect()
    got = {(r.customer_id, r.instrument_type): r for r in out}
    assert [r.customer_id for r in out] == sorted(r.customer_id for r in out)
    assert len(got) == 6
    r = got[(10, "Stock")]
    assert (r.qty_buys, r.qty_sells, r.total_buys, r.total_sells) == (12, 4, 180, 44)
    assert (r.current_value, r["return"], round(r.roi, 6)) == (172, 36, 20.0)
    assert (r.fav_currency, r.currency_usd_price, r.current_value_fav_currency) == ("USD", D("1.25"), 215)
    r = got[(10, "ETF")]
    assert (r.current_value, r["return"], round(r.roi, 6)) == (10, 2, 25.0)
    r = got[(21, "ETF")]
    assert (r.current_value, r["return"], round(r.roi, 4)) == (0, 15, 16.6667)
    assert r.fav_currency == "GBP" and r.currency_usd_price == D("0.9")
    assert (21, "Stock") not in got  # oversold pair dropped whole
    r = got[(32, "Stock")]
    assert r.current_value is None and r["return"] is None and r.roi is None
    r = got[(43, "Stock")]
    assert (r.current_value, r["return"], round(r.roi, 6)) == (12, -8, -40.0)
    assert r.fav_currency == "JPY" and r.currency_usd_price is None and r.current_value_fav_currency is None
    r = got[(59, "Stock")]
    assert (r.qty_buys, r.total_buys, r.current_value, r.roi) == (0, 0, 0, None)
    assert r.fav_currency is None


def test_first_write_wins_keeps_earliest_row(spark):
    inst = instruments(spark)
    row = inst.filter("instrument_id = 1").first()
    assert row.sector_name == "Tech"


def test_blank_execution_time_is_a_key_value(spark):
    inst = instruments(spark)
    rows = [
        (5, None, "BUY", D(1), D(1), 1, "f.csv", 2, LANDED),
        (5, "", "BUY", D(2), D(1), 1, "f.csv", 3, LANDED),
        (5, None, None, D(3), D(1), 1, "f.csv", 4, LANDED),
    ]
    stored = loads.stored_trades(spark.createDataFrame(rows, TRADE_SCHEMA), inst).collect()
    assert len(stored) == 1
    assert stored[0].execution_time == "" and stored[0].execution_size == 1


def test_prefix_digit_of_negative_id(spark):
    df = spark.createDataFrame([(-17,), (10,)], "customer_id bigint")
    assert [r.d for r in df.select(last_digit().alias("d")).collect()] == ["7", "0"]


def test_repeated_prefix_digit_repeats_rows(spark):
    inst = instruments(spark)
    stored = loads.stored_trades(trades(spark, inst), inst)
    perf = pf.portfolio_performance(stored, prices(spark, inst), inst, ordered=False)
    twice = prefixes(spark).unionByName(spark.createDataFrame([("0", "CHF")], "last_digit string, currency string"))
    out = pf.portfolio_in_currency(perf, twice, rates(spark))
    assert out.filter("customer_id = 10").count() == 4


def test_bad_payloads_are_rejected_not_fatal(spark):
    rows = [
        (1, dt.datetime(2020, 1, 1), None),
        (2, dt.datetime(2020, 1, 2), "<html>bad gateway</html>"),
        (3, dt.datetime(2020, 1, 3), '{"message": "quota"}'),
        (4, dt.datetime(2020, 1, 4), '{"data": {"2020-01-02": {"USD": "n/a", "GBP": null, "CHF": "1.1", "TOOLONG": 1}}}'),
        (5, dt.datetime(2020, 1, 5), '{"data": {"2020-01-03": {"USD": 1.2'),
    ]
    payloads = spark.createDataFrame(rows, "payload_id bigint, requested_at timestamp, body string")
    rejects = {(r.payload_id, r.currency, r.reason) for r in fx.fx_rejects(payloads).collect()}
    assert rejects == {
        (1, None, "body_missing"),
        (2, None, "body_not_json"),
        (3, None, "no_data_member"),
        (5, None, "body_not_json"),
        (4, "USD", "rate_not_numeric"),
        (4, "GBP", "rate_missing"),
        (4, "TOOLONG", "currency_too_long"),
    }
    stored = fx.stored_rates(fx.rate_candidates(payloads)).collect()
    assert [(r.currency, r.price) for r in stored] == [("CHF", D("1.1"))]


def test_report_plan_has_no_python_or_cartesian_product(spark):
    inst = instruments(spark)
    stored = loads.stored_trades(trades(spark, inst), inst)
    perf = pf.portfolio_performance(stored, prices(spark, inst), inst)
    plan = perf._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Cartesian" not in plan and "BroadcastNestedLoop" not in plan


def test_results_do_not_depend_on_partitioning(spark):
    inst = instruments(spark)
    landed = trades(spark, inst)
    a = {tuple(r) for r in loads.stored_trades(landed, inst).collect()}
    b = {tuple(r) for r in loads.stored_trades(landed.repartition(7), inst).collect()}
    assert a == b


def test_large_quantities_are_valued_exactly(spark):
    made_up = ["0", "-3.5", "9999999999999.999999", "10000000000000", "70000000000001.000001", "-123456789012345678.654321", None]
    quantities = [(None if q is None else D(q),) for q in made_up]
    table = spark.createDataFrame(quantities, "qty decimal(38,6)").selectExpr("qty", "cast(123456.789012 as decimal(18,6)) price")
    with decimal.localcontext(prec=60):
        for qty, price, value in table.select("qty", "price", valued(F.col("qty"), F.col("price"))).collect():
            assert value == (None if qty is None else qty * price)


def test_positions_of_trillions_have_daily_values(spark):
    size = D(999_999_999_999)
    bought = [(1, f"2020-01-02 10:00:00.{k:06d}", "BUY", size, D(1), 1) for k in range(20)]
    trades = spark.createDataFrame(bought, TRADES.schema)
    priced = spark.createDataFrame([("20200103", D(10), 1)], PRICES.schema)
    (day,) = timeseries.daily_portfolio_value(trades, priced).collect()
    (position,) = pf.valued_positions(trades, priced).collect()
    assert day.market_value == position.current_value == size * 200
