"""Trades that were rejected too early, and trades that should never have been stored.

A trade in an instrument that is not known yet is no mistake: the instrument may
be in a later delivery.  Rejected trades are stored with all that fixes their
place in the order of arrival.  A replay checks them against what is stored by
then, stores those that pass under the usual rules, and leaves only those that
still fail.  It stores first and cleans up afterwards: if it stops in between, the
next replay finds the stored keys and only cleans up.

A bad file can be withdrawn.  Stored trades remember the file that they came from,
so only the batches that hold its trades are written anew, and only keys that it
had taken are looked up in the other deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portfolake.operators.keys import first_per_key, insert_if_absent
from portfolake.plans import loads
from portfolake.plans.ingest import run_label
from portfolake.schemas import ARRIVAL_ORDER, TRADE_LANDINGS, TRADES
from portfolake.session import computed_once
from portfolake.sources.store import REPLACING, TableStore


def _new_trades(store: TableStore, validated: DataFrame) -> DataFrame:
    valid = loads.text_as_empty(validated.filter(loads.is_valid()), TRADES)
    return insert_if_absent(valid, store.read("trades"), TRADES.key, ARRIVAL_ORDER["trades"])


def load_trades(store: TableStore, landed: DataFrame) -> None:
    """Loads trades and puts those that fail a check into quarantine, with their reasons.

    What is stored is also kept with its file, line and landing time.
    """
    label = run_label()
    validated = loads.validate_trades(landed, store.read("instruments"))
    store.commit("trade_quarantine", validated.filter(~loads.is_valid()), label)
    store.commit("trade_landings", _new_trades(store, validated), label)
    store.commit("trades", store.read("trade_landings", label), label)


def replay(store: TableStore) -> DataFrame:
    """Loads the quarantined trades again and returns those stored now, with where they came from.

    Trades whose key is stored already, or came earlier in the replay, leave the
    quarantine without being stored.
    """
    label = run_label()
    waiting = store.read("trade_quarantine").drop("reasons")
    validated = loads.validate_trades(waiting, store.read("instruments"))
    store.commit("trade_landings", _new_trades(store, validated), label)
    recovered = store.read("trade_landings", label)
    store.commit("trades", recovered, label)
    store.replace("trade_quarantine", validated.filter(~loads.is_valid()), label)
    return recovered.select(*[F.col(c) for c in TRADE_LANDINGS.columns if c != "landed_at"])


def withdraw_file(store: TableStore, source_file: str, landed: DataFrame) -> DataFrame:
    """Leaves the stored trades and the quarantine as if ``source_file`` had never come.

    ``landed`` are all deliveries.  Where the file had taken a key, the first
    valid trade of another file gets it.  Returns what was removed and what was
    stored instead, told apart by ``change``.
    """
    label, bad = run_label(), F.col("source_file") == source_file
    batches = store.batches_with("trade_landings", bad)
    affected = store.read("trade_landings", *batches) if batches else store.read("trade_landings").limit(0)
    removed = affected.filter(bad)
    rivals = landed.filter(~bad).withColumn("execution_time", F.coalesce("execution_time", F.lit("")))
    rivals = rivals.join(removed.select(*TRADES.key), list(TRADES.key), "left_semi")
    valid = loads.valid_trades(rivals, store.read("instruments"))
    instead = first_per_key(valid, TRADES.key, ARRIVAL_ORDER["trades"]).select(*TRADE_LANDINGS.columns)
    # Few rows, found by going through all deliveries: once for the tables and the caller.
    instead = computed_once(instead, "stored-instead")
    if batches:
        store.replace("trade_landings", affected.filter(~bad).unionByName(instead), label, batches)
        store.replace("trades", store.read("trade_landings", label + REPLACING), label, batches)
    waiting = store.batches_with("trade_quarantine", bad)
    if waiting:
        store.replace("trade_quarantine", store.read("trade_quarantine", *waiting).filter(~bad), label, waiting)
    columns = [c for c in TRADE_LANDINGS.columns if c != "landed_at"]
    return removed.select(F.lit("removed").alias("change"), *columns).unionByName(
        instead.select(F.lit("stored").alias("change"), *columns)
    )
