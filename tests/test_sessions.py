"""Sessions split by customer and day must equal a plain per-customer sessionization,
also for sessions that run across midnight and for one very active customer.

Trades are made up for the test.
"""

import datetime as dt
import random
from decimal import Decimal as D

from portfolake.plans.timeseries import customer_sessions, sessions_within_days

SCHEMA = (
    "customer_id bigint, execution_time string, direction string, execution_size decimal(18,6), "
    "execution_price decimal(18,6), instrument_id bigint"
)


def made_up(seed=11):
    rnd = random.Random(seed)
    rows = []
    start = dt.datetime(2020, 3, 1, 22, 0, 0)
    for c in range(6):
        t = start
        n = 900 if c == 0 else 40  # customer 0 holds most rows
        for _ in range(n):
            t += dt.timedelta(minutes=rnd.choice([1, 5, 12, 29, 30, 31, 45, 200]), microseconds=rnd.randint(0, 999999))
            d = rnd.choice(["BUY", "SELL", "HOLD"])
            rows.append((c, t.strftime("%Y-%m-%d %H:%M:%S.%f"), d, D(rnd.randint(1, 9)), D(rnd.randint(1, 50)), 1))
    rows.append((9, "", "BUY", D(1), D(1), 1))  # no time: not part of any session
    return rows


def brute_force(rows, gap=dt.timedelta(minutes=30)):
    out = {}
    by_c = {}
    for r in rows:
        if r[1]:
            by_c.setdefault(r[0], []).append(r)
    for c, rs in by_c.items():
        rs.sort(key=lambda r: r[1])
        cur = None
        for r in rs:
            ts = dt.datetime.strptime(r[1], "%Y-%m-%d %H:%M:%S.%f")
            amount = r[3] * r[4] if r[2] in ("BUY", "SELL") else D(0)
            if cur is None or ts - cur["end"] > gap:
                cur = {"start": ts, "end": ts, "n": 0, "turnover": D(0)}
                out[(c, ts)] = cur
            cur["end"], cur["n"], cur["turnover"] = ts, cur["n"] + 1, cur["turnover"] + amount
    return {k: (v["end"], v["n"], v["turnover"]) for k, v in out.items()}


def test_sessions_match_brute_force(spark):
    rows = made_up()
    got = {
        (r.customer_id, r.session_start): (r.session_end, r.n_trades, r.turnover)
        for r in customer_sessions(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    }
    expected = brute_force(rows)
    assert got == expected
    crossing = [k for k, v in expected.items() if v[0].date() != k[1].date()]
    assert crossing, "the made-up trades should contain sessions across midnight"


def test_trades_are_shuffled_once(spark):
    trades = spark.createDataFrame(made_up(), SCHEMA)
    plan = sessions_within_days(trades)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
