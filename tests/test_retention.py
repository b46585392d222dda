"""Scores of customers who may stop trading, on trades made up for the test."""

import datetime as dt

import numpy as np

from portfolake.plans.retention import fitted_curve, inactivity_scores

SCHEMA = "customer_id bigint, execution_time string, landed_at timestamp_ntz"


def trade(customer, day, landed=None):
    return customer, f"{day} 10:00:00.000000", dt.datetime.fromisoformat(landed or day) + dt.timedelta(hours=12)


def scores(spark, rows):
    return {r.customer_id: (r.last_trade_date, r.p_inactive) for r in inactivity_scores(spark.createDataFrame(rows, SCHEMA)).collect()}


def history():
    """Whoever had traded in June went on in every month; whoever had not stayed away."""
    rows = []
    for c in range(60):
        months = range(1, 10) if c % 3 else range(1, 4)
        rows += [trade(c, f"2020-{m:02d}-{1 + (c + m) % 27:02d}") for m in months]
    return rows


def test_idle_customers_score_above_active_ones(spark):
    found = scores(spark, history())
    assert len(found) == 60 and found[1] == ("2020-09-11", found[1][1])
    idle, active = ([p for c, (_, p) in found.items() if (c % 3 == 0) == gone] for gone in (True, False))
    assert min(idle) > 0.7 > 0.4 > max(active)


def test_later_knowledge_changes_no_score(spark):
    before = scores(spark, history())
    later = [trade(0, "2020-10-01"), trade(3, "2020-06-20", landed="2020-10-02"), trade(99, "2020-11-05"), (5, "no time", dt.datetime(2020, 1, 1))]
    assert scores(spark, history() + later) == before


def test_nothing_to_learn_from(spark):
    assert scores(spark, []) == {}
    assert scores(spark, [trade(1, "2020-09-30")]) == {1: ("2020-09-30", 0.5)}


def test_curve_balances_what_was_seen():
    """At the best fit, weighted misses equal the weights that hold it back."""
    idle, busy, n, left = np.array([[1, 3, 50, 2], [9, 2, 40, 10], [80, 0, 30, 21.0]]).T
    weights = np.array(fitted_curve(idle, busy, n, left))
    x = np.column_stack([np.ones(3), np.log(idle), busy])
    assert np.allclose(x.T @ (left - n / (1 + np.exp(-x @ weights))), weights)
