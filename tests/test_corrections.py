"""Quarantine, restatements, risk and shared holdings on small cases worked out by hand.  All rows are made up for the tests."""

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

import pytest

from portfolake.jobs import reports
from portfolake.plans import holdings, ingest, quarantine
from portfolake.plans.restatements import restatements
from portfolake.schemas import TRADE_LANDINGS
from portfolake.session import new_run_folder
from portfolake.sources.store import TableStore

LANDED = TRADE_LANDINGS.schema
TRADES = (
    "customer_id bigint, execution_time string, direction string, execution_size decimal(18,6), "
    "execution_price decimal(18,6), instrument_id bigint"
)


def trade(customer, time, instrument, landed, size=1, direction="BUY", line=1):
    return (customer, time, direction, size and D(size), D(10), instrument, f"f{landed}", line, dt.datetime.fromisoformat(landed))


@pytest.fixture
def store(spark):
    found = TableStore(spark, new_run_folder(spark, "corrections-test"))
    found.create_missing()
    return found


def instruments(spark, *ids):
    rows = [(i, None, None, None, "Stock", "a", n) for n, i in enumerate(ids)]
    return spark.createDataFrame(
        rows, "instrument_id bigint, sector_name string, country_name string, index_name string, instrument_type string, source_file string, line_no bigint"
    )


def test_replay_recovers_each_trade_once(spark, store):
    rows = [
        trade(1, "t1", 5, "2020-01-01"),
        trade(1, "t2", 6, "2020-01-01"),
        trade(1, "t2", 6, "2020-01-02", size=7),
        trade(1, "t1", 6, "2020-01-03"),
        trade(2, "t1", 6, "2020-01-03", size=None),
        trade(3, "t1", 9, "2020-01-03"),
    ]
    ingest.load_instruments(store, instruments(spark, 5))
    quarantine.load_trades(store, spark.createDataFrame(rows, LANDED))
    assert store.read("trades").count() == 1 and store.read("trade_quarantine").count() == 5
    ingest.load_instruments(store, instruments(spark, 5, 6))
    found = quarantine.replay(store).collect()
    assert [(r["customer_id"], r["execution_time"], r["execution_size"], r["source_file"]) for r in found] == [(1, "t2", D(1), "f2020-01-01")]
    left = {(r["customer_id"], r["instrument_id"]): r["reasons"] for r in store.read("trade_quarantine").collect()}
    assert left == {(2, 6): ["missing_execution_size"], (3, 9): ["unknown_instrument_id"]}
    assert quarantine.replay(store).count() == 0
    assert store.read("trades").count() == 2 and store.read("trade_quarantine").count() == 2


def test_late_trades_restate_every_month_until_they_landed(spark):
    rows = [
        trade(1, "2020-01-10 00:00:00.000000", 5, "2020-01-10", size=4),
        trade(1, "2020-02-10 00:00:00.000000", 5, "2020-04-01", size=3, direction="SELL"),
        trade(1, "2020-05-10 00:00:00.000000", 5, "2020-06-02", size=1),
        trade(1, "2020-05-11 00:00:00.000000", 5, "2020-06-02", size=1, direction="SELL"),
        trade(2, "2020-12-31 23:59:59.999999", 6, "2021-02-01", size=2),
    ]
    prices = spark.createDataFrame(
        [("20200115", D(10), 5), ("20200331", D(20), 5), ("20200401", D(99), 5)], "date string, price decimal(18,6), instrument_id bigint"
    )
    found = sorted(tuple(r) for r in restatements(spark.createDataFrame(rows, LANDED), prices).collect())
    assert found == [
        ("2020-02", 1, 5, D(4), D(1), D(10), D(-30)),
        ("2020-03", 1, 5, D(4), D(1), D(20), D(-60)),
        ("2020-12", 2, 6, D(0), D(2), None, None),
    ]


def test_common_holders_of_customers_in_any_number_of_groups(spark):
    sets = {1: range(1, 40), 2: range(20, 60), 3: [5, 25], 4: [7]}
    held = spark.createDataFrame([(c, i) for c, ids in sets.items() for i in ids], "customer_id bigint, instrument_id bigint")
    wanted = {}
    for ids in sets.values():
        for a in ids:
            for b in ids:
                if a < b:
                    wanted[a, b] = wanted.get((a, b), 0) + 1
    for group in (4, 1000):
        assert {(r["a"], r["b"]): r["n_common"] for r in holdings.common_holders(held, group).collect()} == wanted


def test_equal_shares_are_ranked_by_common_holders_then_id(spark):
    # 1 and 2 share all of 2 holders, 1 and 3 as well; 4 and 5 share one of one.
    rows = [(c, f"t{i}", "BUY", D(1), D(1), i) for c in (1, 2) for i in (1, 2, 3)] + [(3, f"t{i}", "BUY", D(1), D(1), i) for i in (4, 5)]
    found = holdings.also_held(spark.createDataFrame(rows, TRADES), top=1)
    assert sorted(tuple(r) for r in found.collect()) == [(1, 1, 2, 2, 1.0), (2, 1, 1, 2, 1.0), (3, 1, 1, 2, 1.0), (4, 1, 5, 1, 1.0), (5, 1, 4, 1, 1.0)]


def test_delivered_files_are_loaded_once_whatever_their_columns_order(spark, store):
    folder = tempfile.mkdtemp(prefix="delivery-")
    files = {
        "instruments/a.csv": "line_no,instrument_type,instrument_id,source_file\n2,Stock,5,a\n3,ETF,6,a\n",
        "prices/a.csv": "instrument_id,price,date,line_no,source_file\n5,12,20200102,2,p\n5,13,20200102,3,p\n5,1\n",
        "trades/a.csv": "landed_at,line_no,source_file,instrument_id,execution_price,execution_size,direction,execution_time,customer_id\n"
        "2020-01-02 23:00:00,3,t,5,11,2,BUY,x,11\n2020-01-02 23:00:00,2,t,5,10,2,BUY,x,11\n2020-01-02 23:00:00,4,t,8,10,2,BUY,y,11\n",
        "prefixes/a.csv": "currency,last_digit\nUSD,1\n",
        "fx_payloads/2020-01-02T00-00-00-000000_7.json": '{"data": {"2020-01-02": {"USD": 2}}}',
        "fx_payloads/2020-01-01T00-00-00-000000_8.json": '{"data": {"2020-01-02": {"USD": 3}}}',
        "fx_payloads/9.json": "<html>",
    }
    for name, text in files.items():
        os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
        with open(f"{folder}/{name}", "w", encoding="utf-8") as f:
            f.write(text)
    counts = {c.table_name: c for c in ingest.load_delivery(store, folder)}
    assert (counts["trades"].rows_rejected, counts["trades"].rows_skipped, counts["trades"].rows_stored) == (1, 1, 1)
    performance, in_currency = (r.collect() for r in reports.answered_from_store(store))
    # The trade on line 2 came first, and so did the response of the earlier request.
    assert [(r["total_buys"], r["current_value"]) for r in performance] == [(D(20), D(24))]
    assert [(r["fav_currency"], r["current_value_fav_currency"]) for r in in_currency] == [("USD", D(72))]
    assert store.read_rejects("prices_lines").count() == 1
    before = {t: sorted(map(str, store.read(t).collect())) for t in store.specs}
    again = ingest.load_delivery(store, folder, feeds=("instruments", "prices", "trades", "fx_payloads"))
    assert [c.rows_stored for c in again] == [0, 0, 0, 0]
    assert {t: sorted(map(str, store.read(t).collect())) for t in store.specs} == before


def test_a_withdrawn_file_leaves_no_trace(spark, store):
    rows = [
        trade(1, "t1", 5, "2020-01-01"),
        trade(1, "t2", 5, "2020-01-02"),
        trade(1, "t1", 5, "2020-01-02", size=3),
        trade(2, "t1", 5, "2020-01-02", size=None),
        trade(1, "t2", 5, "2020-01-03", size=8),
        trade(1, "t2", 5, "2020-01-04", size=9),
        trade(4, "t1", 7, "2020-01-04"),
    ]
    landed = spark.createDataFrame(rows, LANDED)
    ingest.load_instruments(store, instruments(spark, 5))
    for file in ("f2020-01-01", "f2020-01-02", "f2020-01-03", "f2020-01-04"):
        quarantine.load_trades(store, landed.filter(f"source_file = '{file}'"))
    found = quarantine.withdraw_file(store, "f2020-01-02", landed).collect()
    assert sorted((r["change"], r["execution_time"], r["execution_size"]) for r in found) == [("removed", "t2", D(1)), ("stored", "t2", D(8))]
    assert sorted((r["execution_time"], r["execution_size"]) for r in store.read("trades").collect()) == [("t1", D(1)), ("t2", D(8))]
    assert [r["customer_id"] for r in store.read("trade_quarantine").collect()] == [4]
    assert quarantine.withdraw_file(store, "f2020-01-02", landed).count() == 0


def test_what_a_withdrawal_returns_is_not_looked_up_again(spark, store):
    landed = spark.createDataFrame([trade(1, "t1", 5, "2020-01-01"), trade(1, "t1", 5, "2020-01-02", size=2)], LANDED)
    ingest.load_instruments(store, instruments(spark, 5))
    quarantine.load_trades(store, landed)
    found = quarantine.withdraw_file(store, "f2020-01-01", landed)
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert sorted((r["change"], r["execution_size"]) for r in found.collect()) == [("removed", D(1)), ("stored", D(2))]


def test_stored_tables_are_packed_tightly(spark, store):
    ingest.load_instruments(store, instruments(spark, 5))
    assert all(".zstd." in f for f in store.read("instruments").inputFiles())


def test_a_delivery_reads_only_stored_keys_of_its_time(spark, store):
    ingest.load_instruments(store, instruments(spark, 5))
    first = [trade(1, f"2020-01-{d:02d} 10:00:00.000000", 5, "2020-01-31") for d in range(1, 31)] + [trade(1, "", 5, "2020-01-31")]
    ingest.load_trades(store, spark.createDataFrame(first, LANDED))
    again = spark.createDataFrame([first[4], first[-1], trade(1, "2020-03-01 10:00:00.000000", 5, "2020-03-02")], LANDED)
    near = store.read_near("trades", again)
    assert near.count() == 27 and "PushedFilters: [Or(And(GreaterThanOrEqual(execution_time,2020-01-05" in near._jdf.queryExecution().toString()
    assert ingest.load_trades(store, again).rows_stored == 1


def test_statements_carry_positions_and_values_over(spark):
    from portfolake.plans.statements import monthly_statements

    trades = [(1, "2020-10-05 00:00:00.000000", "BUY", D(4), D(10), 5), (1, "2020-12-05 00:00:00.000000", "SELL", D(4), D(15), 5)]
    trades += [(1, "2020-12-06 00:00:00.000000", "BUY", D(1), D(7), 6), (1, "no time", "BUY", D(1), D(7), 5)]
    prices = spark.createDataFrame([("20201001", D(11), 5), ("20201130", D(12), 5)], "date string, price decimal(18,6), instrument_id bigint")
    found = sorted(tuple(r)[1:] for r in monthly_statements(spark.createDataFrame(trades, TRADES), prices).collect())
    assert found == [
        ("2020-10", D(0), D(40), D(0), D(4), D(44), [(5, D(4), D(11), D(44))]),
        ("2020-11", D(44), D(0), D(0), D(4), D(48), [(5, D(4), D(12), D(48))]),
        ("2020-12", D(48), D(7), D(60), D(5), D(0), [(6, D(1), None, None)]),
    ]


def test_statements_read_trades_once_and_fill_months_without_any(spark):
    from portfolake.plans.statements import monthly_statements

    trades = [(1, "2020-08-05 00:00:00.000000", "BUY", D(4), D(10), 5), (1, "2020-08-07 00:00:00.000000", "SELL", D(4), D(15), 5)]
    trades += [(1, "2020-11-06 00:00:00.000000", "BUY", D(2), D(7), 5), (1, "2020-11-06 00:00:00.000000", "SELL", D(1), D(7), 6)]
    prices = spark.createDataFrame([("20200801", D(11), 5)], "date string, price decimal(18,6), instrument_id bigint")
    found = monthly_statements(spark.createDataFrame(trades, TRADES), prices)
    assert found._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 2
    assert sorted(tuple(r)[1:] for r in found.collect()) == [
        ("2020-08", D(0), D(40), D(60), D(20), D(0), []),
        ("2020-09", D(0), D(0), D(0), D(0), D(0), []),
        ("2020-10", D(0), D(0), D(0), D(0), D(0), []),
        ("2020-11", D(0), D(14), D(0), D(8), D(22), [(5, D(2), D(11), D(22))]),
        ("2020-12", D(22), D(0), D(0), D(0), D(22), [(5, D(2), D(11), D(22))]),
    ]
