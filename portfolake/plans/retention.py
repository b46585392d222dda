"""How likely each customer is to stop trading.

A quarter ago the same question had an answer that is known today.  A logistic
regression learns it from the customers of that time: how long they had been idle,
how much they had traded lately, and whether they stayed away.  Spark counts the
customers of equal idle days and equal activity; these counts are few however many
customers there are, at most some dozens for each day, and the curve is fitted to
them.  As whole numbers in a fixed order they give the same scores on every run.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portfolake.functions.columns import execution_wall_clock

#: Days before a quarter whose trades count as lately made.
LATELY = 90


def _start(day: dt.date) -> Column:
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def _seen_from(quarter: dt.date, time: Column) -> list[Column]:
    """The newest trading day before ``quarter`` and the number of trades shortly before it."""
    earlier = time < _start(quarter)
    lately = earlier & (F.date_diff(F.lit(quarter), time.cast("date")) <= LATELY)
    return [F.max(F.when(earlier, time.cast("date"))), F.count(F.when(lately, 1))]


def _measures(last: str, trades: str, quarter: dt.date) -> list[Column]:
    """Days without a trade, and recent trades in steps of powers of two."""
    return [F.date_diff(F.lit(quarter), F.col(last)).alias("idle"), F.floor(F.log2(F.col(trades) + 1.0)).alias("busy")]


def fitted_curve(idle: np.ndarray, busy: np.ndarray, customers: np.ndarray, left: np.ndarray) -> list[float]:
    """Weights of 1, log(idle) and busy in a logistic regression, held back as by one customer of no tendency."""
    x = np.column_stack([np.ones(len(idle)), np.log(idle), busy])
    weights = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (left - customers * p) - weights
        step = np.linalg.solve((x.T * (customers * p * (1 - p))) @ x + np.eye(3), slope)
        weights += step
        if np.abs(step).max() < 1e-10:
            break
    return weights.tolist()


def inactivity_scores(trades: DataFrame, quarter: dt.date = dt.date(2020, 10, 1), before: dt.date = dt.date(2020, 7, 1)) -> DataFrame:
    """Probability that a customer makes no trade in the quarter that starts at ``quarter``.

    ``trades`` are stored trades with their landed_at; only those executed and
    landed before ``quarter`` are used.  What came of the customers of the quarter
    from ``before`` to ``quarter`` is what the scores are learned from.  Without
    any such customers every score is 0.5.  ``trades`` is read twice.
    """
    known, early = _start(quarter), _start(before)
    time, landed = F.col("_time"), F.col("landed_at").cast("timestamp_ntz")
    t = trades.withColumn("_time", execution_wall_clock()).filter((time < known) & (landed < known))
    then = F.when(landed < early, time)
    last, lately = _seen_from(quarter, time)
    last_then, lately_then = _seen_from(before, then)
    customers = t.groupBy("customer_id").agg(
        last.alias("last"),
        lately.alias("lately"),
        last_then.alias("last_then"),
        lately_then.alias("lately_then"),
        F.max(time >= early).alias("came_back"),
    )
    past = customers.filter("last_then IS NOT NULL").select(
        *_measures("last_then", "lately_then", before), (~F.col("came_back")).cast("int").alias("left")
    )
    counts = past.groupBy("idle", "busy").agg(F.count(F.lit(1)), F.sum("left")).collect()
    base, by_idle, by_busy = fitted_curve(*np.array(sorted(counts), float).reshape(-1, 4).T)
    today = customers.select("customer_id", "last", *_measures("last", "lately", quarter))
    tendency = F.lit(base) + F.lit(by_idle) * F.log(F.col("idle").cast("double")) + F.lit(by_busy) * F.col("busy")
    return today.select(
        "customer_id", F.date_format("last", "yyyy-MM-dd").alias("last_trade_date"), (1 / (1 + F.exp(-tendency))).alias("p_inactive")
    )
